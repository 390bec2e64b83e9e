"""Jobs that maintain run metadata: shard summaries, the run log and connection status."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import to_naive_utc, timestamp_ntz_lit
from farelake.jobs.result import JobResult, finish_job
from farelake.operators.load import LoadLimits, get_connection_status
from farelake.operators.records import summarise_shard_runs
from farelake.operators.run_log import (
    TOLERATED_FAILURES,
    first_refused_shard,
    merge_summaries,
    compute_shard_verdicts,
    filter_log_by_run,
)
from farelake.sources.locations import validate_paths
from farelake.sources.store import save_table, quarantine_rows
from farelake.sources.summaries import parse_summaries, get_run_log_store
from farelake.workspace import materialise_with_metrics, run_concurrently


def summarise_runs(records: DataFrame, output: str) -> JobResult:
    """Write the counts-only summary of every shard run as JSON."""
    return finish_job(
        "summarise", save_table(summarise_shard_runs(records), output, "json")
    )


def update_run_log(
    summary_files: DataFrame,
    runs: DataFrame,
    log: str,
    rejects: str,
    seed: DataFrame | None = None,
) -> JobResult:
    """Merge shard summaries (see ``sources.text_files``) and the shards planned by ``runs`` into the CSV run log.

    An empty log is initialised from ``seed``. Unparseable summaries are listed in ``rejects``. The result is not ok
    if no seed was applied and no valid summary was found, as this means the shard reports are missing.
    """
    spark = runs.sparkSession
    validate_paths(spark, [], [log, rejects])
    store = get_run_log_store(spark, log)
    store.recover()
    use_seed = seed is not None and store.is_empty()
    existing_log = seed if use_seed else store.read()
    is_valid = F.col("error").isNull()
    summaries, summary_counts = materialise_with_metrics(
        parse_summaries(summary_files), summaries=F.count_if(is_valid)
    )
    change_metrics = {
        change_type: F.count_if(F.col("change") == change_type)
        for change_type in ("appended", "replaced")
    }
    (merged_log, change_counts), rejected_count = run_concurrently(
        spark,
        lambda: materialise_with_metrics(
            merge_summaries(
                existing_log, summaries.filter(is_valid).drop("error"), runs
            ),
            **change_metrics
        ),
        lambda: quarantine_rows(
            summaries.filter(~is_valid).select("path", "error"), rejects
        ),
    )
    if store.is_empty() or any(change_counts.values()):
        store.replace_all(merged_log)
    has_input = use_seed or summary_counts["summaries"] > 0
    return finish_job(
        "run log",
        store.read(),
        ok=has_input,
        **summary_counts,
        summaries_unreadable=rejected_count,
        **change_counts
    )


def check_run(
    log: DataFrame, run_base: str, tolerated_failures: int = TOLERATED_FAILURES
) -> JobResult:
    """Compute the verdict for each shard of a run. The result is ok if the run is logged and every shard is ok."""
    verdicts, counts = materialise_with_metrics(
        compute_shard_verdicts(filter_log_by_run(log, run_base), tolerated_failures),
        shards=F.count("*"),
        shards_ok=F.count_if(F.col("verdict") == "ok"),
    )
    return finish_job(
        "check run", verdicts, ok=0 < counts["shards"] == counts["shards_ok"], **counts
    )


def admit_shard(log: DataFrame, run_base: str, shard_index: int) -> JobResult:
    """Check whether a shard may start. The result is not ok if a site refused an earlier shard of the same run."""
    refusal = filter_log_by_run(log, run_base).agg(
        first_refused_shard().alias("first_refused")
    )
    first_refused = refusal.first().first_refused
    return finish_job(
        "admit shard",
        refusal,
        ok=first_refused is None or first_refused >= shard_index,
        refused=first_refused,
    )


def load_status(
    runs: DataFrame,
    tiers: DataFrame,
    state_path: str,
    now: datetime | None = None,
    limits: LoadLimits = LoadLimits(),
) -> JobResult:
    """Write each connection's ramp level and cooldown to ``state_path`` for the next run to read.

    A naive ``now`` is treated as UTC. It defaults to the latest ``finished_at`` in ``runs``.
    """
    as_of = (
        runs.select(F.max("finished_at")).scalar()
        if now is None
        else timestamp_ntz_lit(to_naive_utc(now))
    )
    return finish_job(
        "load status",
        save_table(get_connection_status(runs, tiers, as_of, limits), state_path),
    )
