"""Derive each run's end time and stop reason from its search records.

A run with unreached searches stopped early, even if all other searches succeeded. Searches skipped because
a metered site's API quota was exhausted don't count as unreached: the run continued without that site.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import hours, seconds_between
from farelake.functions.text import first_match
from farelake.operators.breaker import (
    BREAKER_FAILURE_THRESHOLD,
    MAX_RUN_HOURS,
    find_failure_streaks,
)
from farelake.operators.joins import lookup_join
from farelake.operators.load import LoadLimits
from farelake.operators.records import (
    SUMMARY_INPUT_COLUMNS,
    deduplicate_by_seq,
    build_summary_aggregates,
)
from farelake.operators.run_log import (
    RUN_KEY,
    TOLERATED_FAILURES,
    to_log_columns,
    with_run_base,
)
from farelake.schemas import SHARD_RUN_KEY
from farelake.vocabulary import (
    BOT_BLOCKED_ERROR,
    CAPTCHA_ERROR,
    REFUSAL_REASONS,
    SOURCE_UNAVAILABLE_ERROR,
)


def compute_shard_outcomes(
    records: DataFrame, breaker_threshold: int = BREAKER_FAILURE_THRESHOLD
) -> DataFrame:
    """Aggregate counts, start and end times, and refusal flags per shard run, using the run log's column names."""
    error_type = F.col("error_type")
    shard_site_key = [*SHARD_RUN_KEY, "site"]
    exhausted_sites = (
        records.filter(error_type == SOURCE_UNAVAILABLE_ERROR)
        .groupBy(*shard_site_key)
        .agg(F.min("seq").alias("dry"))
    )
    is_unreached = (F.col("outcome") == "skipped") & ~(
        F.col("seq") > F.col("dry")
    ).eqNullSafe(True)
    finished_at = F.try_add(
        "started_at",
        F.make_dt_interval(secs=F.floor("seconds").try_cast("decimal(18,6)")),
    )
    tripped_shards = (
        find_failure_streaks(records, breaker_threshold)
        .select(*SHARD_RUN_KEY, F.lit(True).alias("tripped"))
        .distinct()
    )
    shard_outcomes = (
        lookup_join(
            deduplicate_by_seq(records, *SUMMARY_INPUT_COLUMNS, "site", "started_at"),
            exhausted_sites,
            shard_site_key,
            "left",
        )
        .groupBy(*SHARD_RUN_KEY)
        .agg(
            *build_summary_aggregates(),
            F.count_if(is_unreached).alias("unreached"),
            F.min("started_at").alias("started_at"),
            F.max(finished_at).alias("finished_at"),
            F.bool_or(error_type.eqNullSafe(CAPTCHA_ERROR)).alias("challenged"),
            F.bool_or(error_type.eqNullSafe(BOT_BLOCKED_ERROR)).alias("blocked"),
        )
        .join(tripped_shards, SHARD_RUN_KEY, "left")
        .fillna({"tripped": False})
    )
    return with_run_base(to_log_columns(shard_outcomes))


def compute_run_outcomes(
    shard_outcomes: DataFrame,
    tolerated_failures: int = TOLERATED_FAILURES,
    limits: LoadLimits = LoadLimits(),
) -> DataFrame:
    """Roll up ``compute_shard_outcomes`` into each run's totals, times, stop reason, verdict and cooldown."""
    started_at = F.min("started_at")
    finished_at = F.max("finished_at")
    stopped_early = F.sum("unreached") > 0
    stop_reason = first_match(
        {
            "captcha": F.bool_or("challenged"),
            "breaker": stopped_early & F.bool_or("tripped"),
            "deadline": stopped_early
            & (seconds_between(started_at, finished_at) >= MAX_RUN_HOURS * 3600),
            "interrupted": stopped_early,
        }
    )
    return shard_outcomes.groupBy(*RUN_KEY).agg(
        F.count("*").cast("int").alias("shard_count"),
        *(F.sum(name).alias(name) for name in ("searches", "failed", "unreached")),
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        stop_reason.alias("stopped"),
        (
            stop_reason.isNull()
            & ~F.bool_or("blocked")
            & (F.max("failed") <= tolerated_failures)
        ).alias("ok"),
        F.when(
            stop_reason.isin(*REFUSAL_REASONS),
            finished_at + hours(limits.cooldown_hours),
        ).alias("cooldown_until"),
    )


def build_shard_summaries(shard_outcomes: DataFrame) -> DataFrame:
    """Add the stop reason, ``stopped``, to each row of ``compute_shard_outcomes``.

    A shard that stopped early without being refused itself inherits its run's stop reason.
    """
    stopped_early = F.col("unreached") > 0
    run_stop_reason = F.col("run_stopped")
    shard_reasons = {
        "captcha": F.col("challenged"),
        "breaker": stopped_early & F.col("tripped"),
        "upstream-breaker": stopped_early & run_stop_reason.isin(*REFUSAL_REASONS),
    }
    stopped_runs = (
        compute_run_outcomes(shard_outcomes)
        .select(*RUN_KEY, F.col("stopped").alias("run_stopped"))
        .dropna()
    )
    stop_reason = F.coalesce(
        first_match(shard_reasons), F.when(stopped_early, run_stop_reason)
    )
    return lookup_join(shard_outcomes, stopped_runs, RUN_KEY, "left").withColumn(
        "stopped", stop_reason
    )
