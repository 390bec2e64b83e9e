"""Update and aggregate the run log: one row of counts per run and shard, stored as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.text import first_match, is_blank, log_number, null_if_empty
from farelake.operators.joins import lookup_join
from farelake.operators.load import with_deadlines
from farelake.schemas import LOG_KEY, RUN_LOG, conform_to_schema
from farelake.vocabulary import NOT_RUN, REFUSAL_REASONS

RUN_KEY = ["run_date", "run_base"]
SHARD_SUFFIX_PATTERN = r"-shard\d+\z"
# A few timeouts per shard are normal, and failing the daily job on them would cause alert fatigue.
TOLERATED_FAILURES = 3
OUTCOME_COUNTS = ["searches", "succeeded", "failed", "skipped", "bot_blocked"]
# Source precedence for deduplicating rows with the same log key, highest first.
PRECEDENCE = ["logged", "summary", "logged placeholder", "placeholder"]


def _parse_count(name: str) -> Column:
    return log_number(F.col(name))


def with_run_base(log: DataFrame) -> DataFrame:
    """Add ``run_base``, the ``run_id`` without its shard suffix."""
    return log.withColumn(
        "run_base", F.regexp_replace("run_id", SHARD_SUFFIX_PATTERN, "")
    )


def filter_log_by_run(log: DataFrame, run_base: str) -> DataFrame:
    """Return the log rows for the given run."""
    return with_run_base(log).filter(F.col("run_base") == run_base).drop("run_base")


def to_log_columns(summaries: DataFrame) -> DataFrame:
    """Rename the columns of ``records.summarise_shard_runs`` to match the log, and round to whole seconds."""
    renamed = summaries.withColumnsRenamed(
        {"snapshot_date": "run_date", "rows_kept": "rows"}
    )
    return renamed.withColumn("seconds", F.bround("seconds").cast("bigint"))


def build_placeholder_rows(runs: DataFrame) -> DataFrame:
    """Build a 'not run' log row for each planned shard, with its run's start delay."""
    shard_index = F.explode(F.sequence(F.lit(0), F.col("shard_count") - 1))
    return (
        with_deadlines(runs)
        .withColumn("index", shard_index)
        .select(
            F.col("run_date").cast("string"),
            F.concat_ws("-shard", "run_base", "index").alias("run_id"),
            F.concat_ws("/", "index", "shard_count").alias("shard"),
            F.lit(NOT_RUN).alias("error_types"),
            F.col("start_delay_min").cast("string"),
        )
    )


def merge_summaries(log: DataFrame, summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge new summaries into the log, adding a placeholder for each planned shard that has no row.

    A summary replaces a placeholder but never a real row. Duplicate summaries for a shard are resolved
    by the smallest ``path``. ``change`` indicates whether a row was 'appended', 'replaced' or 'kept'.
    """
    value_columns = [name for name in RUN_LOG.names if name not in LOG_KEY]
    source_rank = {source: position for position, source in enumerate(PRECEDENCE)}
    logged_rank = F.when(
        F.col("error_types") == NOT_RUN, source_rank["logged placeholder"]
    ).otherwise(source_rank["logged"])
    candidates = conform_to_schema(log, RUN_LOG).withColumn("rank", logged_rank)
    for source, df in (
        ("summary", summaries),
        ("placeholder", build_placeholder_rows(runs)),
    ):
        ranked = df.withColumn("rank", F.lit(source_rank[source]))
        candidates = candidates.unionByName(ranked, allowMissingColumns=True)
    is_from_log = F.col("rank").isin(
        source_rank["logged"], source_rank["logged placeholder"]
    )
    deduplicated = (
        candidates.groupBy(*LOG_KEY)
        .agg(
            F.min(F.struct("rank", "path", *value_columns)).alias("winner"),
            F.bool_or(is_from_log).alias("was_logged"),
            F.min(
                F.when(
                    F.col("rank") == source_rank["placeholder"],
                    F.col("start_delay_min"),
                )
            ).alias("planned_delay"),
        )
        .select(*LOG_KEY, "winner.*", "was_logged", "planned_delay")
        .withColumn(
            "start_delay_min",
            F.when(is_from_log, F.col("start_delay_min")).otherwise(
                F.col("planned_delay")
            ),
        )
    )
    change_type = first_match(
        {"kept": is_from_log, "replaced": F.col("was_logged")}, "appended"
    )
    return deduplicated.select(
        *(null_if_empty(F.col(name)).alias(name) for name in RUN_LOG.names),
        change_type.alias("change"),
    )


def run_totals(log: DataFrame) -> DataFrame:
    """Sum shard counts per run, including the number of shards that never ran and the stop reasons."""
    delay = F.col("start_delay_min")
    first_delay = F.min(
        F.when(
            ~is_blank(delay),
            F.struct("run_id", "shard", log_number(delay).alias("minutes")),
        )
    )
    stop_reasons = F.sort_array(F.collect_set(null_if_empty(F.col("stopped"))))
    return (
        with_run_base(log)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("shards"),
            F.count_if(F.col("error_types") == NOT_RUN).alias("shards_not_run"),
            *(
                F.sum(_parse_count(name)).alias(name)
                for name in (*OUTCOME_COUNTS, "partial")
            ),
            F.sum(_parse_count("rows")).alias("row_count"),
            null_if_empty(F.array_join(stop_reasons, ",")).alias("stops"),
            first_delay["minutes"].alias("start_delay_min"),
        )
    )


def daily_throughput(log: DataFrame) -> DataFrame:
    """Compute daily collection volume and speed. A drop in rows per search may indicate truncated pages."""
    daily_totals = log.groupBy("run_date").agg(
        F.count("*").alias("shards"),
        F.sum(_parse_count("succeeded") + _parse_count("failed")).alias("attempted"),
        F.sum(_parse_count("succeeded")).alias("succeeded"),
        F.sum(_parse_count("rows")).alias("row_count"),
        F.sum(_parse_count("seconds")).alias("seconds"),
    )
    return daily_totals.withColumns(
        {
            "success_rate": F.try_divide("succeeded", "attempted"),
            "rows_per_search": F.try_divide("row_count", "succeeded"),
            "seconds_per_search": F.try_divide("seconds", "attempted"),
        }
    )


def shard_verdict(tolerated_failures: int = TOLERATED_FAILURES) -> Column:
    """Return a log row's verdict: the first matching failure, or 'ok'. Even one bot block is a failure."""
    failure_conditions = {
        "not_run": F.col("error_types") == NOT_RUN,
        "stopped": ~is_blank(F.col("stopped")),
        "blocked": _parse_count("bot_blocked") > 0,
        "too_many_failures": _parse_count("failed") > tolerated_failures,
    }
    return first_match(failure_conditions, "ok")


def _parse_shard_index() -> Column:
    return log_number(F.substring_index("shard", "/", 1))


def first_refused_shard() -> Column:
    """Aggregate a run's log rows to the lowest index of a shard that stopped on a refusal, or null if none did."""
    return F.min(F.when(F.col("stopped").isin(*REFUSAL_REASONS), _parse_shard_index()))


def compute_shard_verdicts(
    log: DataFrame, tolerated_failures: int = TOLERATED_FAILURES
) -> DataFrame:
    """Return each shard's verdict, whether an earlier shard in its run was refused, and the run's verdict."""
    shards = with_run_base(log).withColumn("verdict", shard_verdict(tolerated_failures))
    runs = shards.groupBy(*RUN_KEY).agg(
        first_refused_shard().alias("first_refused"),
        F.bool_and(F.col("verdict") == "ok").alias("run_ok"),
    )
    upstream_tripped = (F.col("first_refused") < _parse_shard_index()).eqNullSafe(True)
    return lookup_join(shards, runs, RUN_KEY).select(
        *LOG_KEY, "verdict", upstream_tripped.alias("upstream_tripped"), "run_ok"
    )


def refusal_alerts(log: DataFrame) -> DataFrame:
    """Build a one-line, counts-only alert for each shard refused by a site. ``log`` may be a streaming DataFrame."""
    stop_reason = F.col("stopped")
    reasons = {
        "captcha": stop_reason == "captcha",
        "breaker": stop_reason == "breaker",
        "bot_pages": _parse_count("bot_blocked") > 0,
    }
    message = F.format_string(
        "Collection was refused (%s): %d of %d searches succeeded, %d blocked.",
        "reason",
        "succeeded",
        "searches",
        "bot_blocked",
    )
    return (
        log.select(
            *LOG_KEY,
            first_match(reasons).alias("reason"),
            *(_parse_count(name).alias(name) for name in OUTCOME_COUNTS),
        )
        .filter(F.col("reason").isNotNull())
        .withColumn("message", message)
    )
