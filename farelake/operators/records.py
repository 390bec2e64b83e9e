"""Collection health metrics, computed from the single record logged for each search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.redaction import redact_error, route_label
from farelake.operators.days import build_date_range_window
from farelake.operators.quantiles import build_histogram, quantile
from farelake.schemas import ROUTE_KEY, SHARD_RUN_KEY
from farelake.vocabulary import BLOCKING_ERRORS, SUCCESSFUL_OUTCOMES, TIMEOUT_ERROR

BASELINE_DAYS = 7
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SUM_COLUMNS = ["rows_kept", "in_page_clicks", "seconds"]
SUMMARY_INPUT_COLUMNS = [*SHARD_RUN_KEY, "outcome", "error_type", *SUM_COLUMNS]


def deduplicate_by_seq(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``seq`` and ``columns`` once per record. Retries send exact duplicates, so a distinct on these suffices."""
    return records.select("seq", *columns).distinct()


def has_failed() -> Column:
    """Return whether the record's search failed."""
    return F.col("outcome") == "failed"


def was_blocked() -> Column:
    """Return whether a search failed because of the site's bot detection."""
    return has_failed() & F.col("error_type").isin(*BLOCKING_ERRORS)


def count_failures_by_route(records: DataFrame) -> DataFrame:
    """Count searches with an outcome other than ``ok``, by route and error type."""
    group_by = [*ROUTE_KEY, "error_type"]
    failures_df = deduplicate_by_seq(
        records.filter(F.col("outcome") != "ok"), *group_by
    )
    return failures_df.groupBy(*group_by).agg(F.count("*").alias("searches"))


def compute_first_page_latency(records: DataFrame) -> DataFrame:
    """Compute the exact daily median and p95 of first-page latency, which tends to rise before failures."""
    latency_column = "first_page_seconds"
    return (
        build_histogram(
            deduplicate_by_seq(records, "snapshot_date", latency_column),
            ["snapshot_date"],
            latency_column,
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("times").alias("timed"),
            quantile(latency_column, 0.5).alias("median_seconds"),
            quantile(latency_column, 0.95).alias("p95_seconds"),
        )
    )


def compute_approx_latency(records: DataFrame) -> DataFrame:
    """Compute approximate first-page latency quantiles per site and day, using sketches of bounded size."""
    group_by = ["site", "snapshot_date"]
    latency_column = "first_page_seconds"
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        deduplicate_by_seq(
            records.filter(F.col(latency_column).isNotNull()), *group_by, latency_column
        )
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("timed"),
            F.percentile_approx(
                latency_column, list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            *group_by,
            "timed",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(percentiles)
            )
        )
    )


def compute_page_cap_gap(records: DataFrame) -> DataFrame:
    """Compare the number of available and fetched result pages per route."""
    return (
        deduplicate_by_seq(records, *ROUTE_KEY, "pages_available", "pages_fetched")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("searches"),
            F.avg("pages_available").alias("avg_available"),
            F.avg("pages_fetched").alias("avg_fetched"),
            F.count_if(F.col("pages_available") > F.col("pages_fetched")).alias(
                "capped"
            ),
        )
    )


def detect_format_drift(
    records: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Flag each site and day whose timeout and unrecognised poll rates both exceed the trailing baseline.

    When a site changes its format, results arrive but aren't recognised, so both rates rise together.
    """
    attempted_df = deduplicate_by_seq(
        records.filter(F.col("outcome") != "skipped"),
        "site",
        "snapshot_date",
        (F.col("error_type") == TIMEOUT_ERROR).alias("timed_out"),
        (F.col("ignored_polls").cast("bigint") + F.col("unreadable_polls")).alias(
            "odd_polls"
        ),
    )
    daily_df = attempted_df.groupBy("site", "snapshot_date").agg(
        F.count("*").alias("searches"),
        F.count_if("timed_out").alias("timeouts"),
        F.sum("odd_polls").alias("odd_polls"),
    )
    baseline_window = build_date_range_window(["site"], -baseline_days, -1)
    rates = {"base_timeout_rate": "timeouts", "base_odd_poll_rate": "odd_polls"}
    with_baseline_df = daily_df.withColumns(
        {
            rate: F.sum(count).over(baseline_window)
            / F.sum("searches").over(baseline_window)
            for rate, count in rates.items()
        }
    )
    timeouts_rising, polls_rising = (
        F.col(count) / F.col("searches") > F.col(rate) for rate, count in rates.items()
    )
    return with_baseline_df.withColumn(
        "rising", (timeouts_rising & polls_rising).eqNullSafe(True)
    )


def redact_failures(records: DataFrame, salt: str) -> DataFrame:
    """Return failed searches, redacted for public logs."""
    return deduplicate_by_seq(
        records.filter(has_failed()),
        "snapshot_date",
        route_label(salt, F.col("nonstop_only")).alias("route_label"),
        redact_error(F.col("error_type"), F.col("error_message")).alias("error"),
    )


def build_summary_aggregates() -> list[Column]:
    """Build aggregates over ``SUMMARY_INPUT_COLUMNS``: only counts and error type names, which are safe to publish."""
    outcome = F.col("outcome")
    error_types = F.collect_set(F.when(has_failed(), F.col("error_type")))
    return [
        F.count("*").alias("searches"),
        F.count_if(outcome.isin(*SUCCESSFUL_OUTCOMES)).alias("succeeded"),
        *(
            F.count_if(outcome == name).alias(name)
            for name in ("partial", "failed", "skipped")
        ),
        F.count_if(was_blocked()).alias("bot_blocked"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUM_COLUMNS),
        F.array_join(F.sort_array(error_types), " ").alias("error_types"),
    ]


def summarise_shard_runs(records: DataFrame) -> DataFrame:
    """Deduplicate records and apply ``build_summary_aggregates`` to each shard run."""
    return (
        deduplicate_by_seq(records, *SUMMARY_INPUT_COLUMNS)
        .groupBy(*SHARD_RUN_KEY)
        .agg(*build_summary_aggregates())
    )
