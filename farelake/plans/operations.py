"""Operational queries for fare collection: failures, latency, the run log and rate limits."""

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.redaction import DEMO_SALT
from farelake.jobs import operations
from farelake.jobs.forecasts import forecast_search_seconds
from farelake.jobs.runs import close_runs
from farelake.operators import allowance, breaker, load, records, run_log
from farelake.sources.tables import read_table
from farelake.sources.text_files import read_input_files
from farelake.workspace import new_workspace_path


def failures_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches that did not fully succeed, by route and error type."""
    return records.count_failures_by_route(
        read_table(spark, data_dir, "search_records")
    )


def first_page_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th percentile of first-page latency per day."""
    return records.compute_first_page_latency(
        read_table(spark, data_dir, "search_records")
    )


def approx_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of first-page latency per site and day."""
    return records.compute_approx_latency(read_table(spark, data_dir, "search_records"))


def page_cap_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare available and fetched result page counts per route."""
    return records.compute_page_cap_gap(read_table(spark, data_dir, "search_records"))


def format_drift_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible format drift per site and day when timeouts and unrecognised polls both increase."""
    return records.detect_format_drift(read_table(spark, data_dir, "search_records"))


def redacted_failure_log(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Return failed searches with salted labels and masked errors, suitable for a public log."""
    return records.redact_failures(read_table(spark, data_dir, "search_records"), salt)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a counts-only JSON summary of each shard run and return the summaries."""
    search_records = read_table(spark, data_dir, "search_records")
    return operations.summarise_runs(
        search_records, new_workspace_path(spark, "summaries")
    ).table


def close_tracked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each run in the search records and return its end time, stop reason and success status."""
    search_records = read_table(spark, data_dir, "search_records")
    workspace = new_workspace_path(spark, "close-runs")
    return close_runs(
        search_records, f"{workspace}/runs", f"{workspace}/summaries", connection_id=1
    ).table


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive failed searches."""
    return breaker.find_failure_streaks(read_table(spark, data_dir, "search_records"))


def run_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each shard run should have stopped and count the searches after that point."""
    return breaker.find_stop_points(read_table(spark, data_dir, "search_records"))


def hourly_cap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches that started too soon after the previous one for a rate limit of 15 per hour."""
    return load.hourly_cap_violations(read_table(spark, data_dir, "search_records"))


def learned_search_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last week's actual search durations with the fixed default and the model's predictions."""
    return forecast_search_seconds(read_table(spark, data_dir, "search_records")).table


def run_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shard summaries into the run log and flag shards that never reported."""
    workspace = new_workspace_path(spark, "run-log")
    return operations.update_run_log(
        read_input_files(spark, data_dir, "run_summary"),
        read_table(spark, data_dir, "runs"),
        log=f"{workspace}/log",
        rejects=f"{workspace}/rejects",
        seed=read_table(spark, data_dir, "run_log"),
    ).table


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each logged run's totals across its shards."""
    return run_log.run_totals(read_table(spark, data_dir, "run_log"))


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log by day: searches, fares, runtime in seconds, success rate and fares per search."""
    return run_log.daily_throughput(read_table(spark, data_dir, "run_log"))


def shard_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged shard's verdict and whether it should have been skipped after an earlier shard was refused."""
    return run_log.compute_shard_verdicts(read_table(spark, data_dir, "run_log"))


def run_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's start delay, deadline and target end time for pacing."""
    runs_with_deadlines = load.with_deadlines(read_table(spark, data_dir, "runs"))
    return runs_with_deadlines.select(
        "run_base", "scheduled_at", "start_delay_min", "deadline", "pace_until"
    )


def cooldown_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started within 36 hours after their connection was refused."""
    return load.cooldown_violations(read_table(spark, data_dir, "runs"))


def ramp_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ramp level used by each finished run and the resulting level."""
    runs = read_table(spark, data_dir, "runs")
    tiers = read_table(spark, data_dir, "tiers")
    return load.compute_ramp_levels(runs, tiers).drop("started_at")


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's ramp level and cooldown as of the end of the latest run."""
    runs = read_table(spark, data_dir, "runs")
    tiers = read_table(spark, data_dir, "tiers")
    return operations.load_status(
        runs, tiers, new_workspace_path(spark, "load-status")
    ).table


def daily_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily search allowance from each usage reading of a metered account."""
    return allowance.daily_allowance(read_input_files(spark, data_dir, "account_usage"))
