"""Completeness checks that reconcile collected data with expected data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.redaction import route_label
from farelake.functions.text import first_match
from farelake.operators.days import filter_snapshot_dates
from farelake.operators.records import deduplicate_by_seq
from farelake.operators.schedule import (
    Schedule,
    build_calendar_from_dates,
    due_searches,
)
from farelake.operators.snapshots import with_matching_row_count
from farelake.schemas import ROUTE_KEY, ROUTE_DAY_KEY, TRAVEL_DATES

# An incomplete day cannot be backfilled, so the weekly audit covers only the last week and checks each day once.
AUDIT_WINDOW_DAYS = 7
# A few searches fail every day. A shortfall is serious only if it exceeds both thresholds.
TOLERATED_MISSING = 2
TOLERATED_ONE_IN = 20


def get_due_searches(schedule: Schedule, dates: list[date]) -> DataFrame:
    """Return the searches due on ``dates``, with the search date renamed to ``snapshot_date`` to match their fares."""
    return due_searches(
        schedule, build_calendar_from_dates(schedule.spark, dates)
    ).withColumnRenamed("search_date", "snapshot_date")


def select_audit_days(
    dates: list[date],
    window_days: int | None = AUDIT_WINDOW_DAYS,
    since: date | None = None,
) -> list[date]:
    """Return the dates in the ``window_days`` calendar days ending on the latest date, and not before ``since``."""
    latest = max(dates, default=None)
    return [
        day
        for day in dates
        if (window_days is None or (latest - day).days < window_days)
        and (since is None or day >= since)
    ]


def compare_due_and_found(
    schedule: Schedule, fares: DataFrame, dates: list[date]
) -> DataFrame:
    """Return each route-day on ``dates`` that was ``due``, ``found`` or both. Other dates are not scanned."""
    expected = get_due_searches(schedule, dates).select(
        *ROUTE_DAY_KEY, F.lit(True).alias("due")
    )
    return (
        expected.unionByName(
            filter_snapshot_dates(fares, dates).select(
                *ROUTE_DAY_KEY, F.lit(False).alias("due")
            )
        )
        .groupBy(*ROUTE_DAY_KEY)
        .agg(F.bool_or("due").alias("due"), (~F.bool_and("due")).alias("found"))
    )


def find_missing_searches(comparison: DataFrame) -> DataFrame:
    """Return the route-days from ``compare_due_and_found`` that have no fares."""
    return comparison.filter(~F.col("found")).select(*ROUTE_DAY_KEY)


def compute_daily_coverage(comparison: DataFrame, audit_dates: list[date]) -> DataFrame:
    """Aggregate ``compare_due_and_found`` into daily counts, flagging serious shortfalls and audited dates."""
    is_due, is_found = F.col("due"), F.col("found")
    proportional_tolerance = F.bround(F.count_if(is_due) / TOLERATED_ONE_IN).cast(
        "bigint"
    )
    daily_counts = comparison.groupBy("snapshot_date").agg(
        F.count_if(is_due).alias("expected"),
        F.count_if(is_found).alias("found"),
        F.count_if(~is_found).alias("missing"),
        F.count_if(~is_due).alias("extra"),
        F.greatest(proportional_tolerance, F.lit(TOLERATED_MISSING)).alias("allowed"),
    )
    return daily_counts.withColumns(
        {
            "serious": F.col("missing") > F.col("allowed"),
            "audited": F.col("snapshot_date").isin(audit_dates),
        }
    )


def sample_missing_searches(missing: DataFrame, salt: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` missing searches per day, with routes redacted for public logs."""
    departure_window = Window.partitionBy("snapshot_date").orderBy(
        *TRAVEL_DATES, "site", *ROUTE_KEY
    )
    return (
        missing.withColumn("missing_rank", F.row_number().over(departure_window))
        .filter(F.col("missing_rank") <= limit)
        .select(
            "snapshot_date",
            "missing_rank",
            route_label(salt, nonstop_only=F.lit(False)).alias("route_label"),
            *TRAVEL_DATES,
            F.datediff("depart_date", "snapshot_date").alias("days_out"),
        )
    )


def get_due_search_progress(
    schedule: Schedule, fares: DataFrame, dates: list[date]
) -> DataFrame:
    """Return the searches due on ``dates``, flagged as ``recorded`` if they already have fares for that date."""
    with_counts = with_matching_row_count(
        get_due_searches(schedule, dates),
        filter_snapshot_dates(fares, dates),
        "fare_rows",
    )
    return with_counts.withColumn("recorded", F.col("fare_rows") > 0).drop("fare_rows")


def reconcile_row_counts(records: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the route-days whose recorded row count differs from the published row count."""
    deduplicated = deduplicate_by_seq(records, *ROUTE_DAY_KEY, "rows_kept")
    combined = deduplicated.unionByName(
        fares.select(*ROUTE_DAY_KEY), allowMissingColumns=True
    )
    counts = combined.groupBy(*ROUTE_DAY_KEY).agg(
        F.count("seq").alias("records"),
        F.coalesce(F.sum("rows_kept"), F.lit(0)).alias("rows_recorded"),
        F.count_if(F.col("seq").isNull()).alias("rows_published"),
    )
    recorded = F.col("rows_recorded")
    published = F.col("rows_published")
    statuses = {
        "unrecorded": F.col("records") == 0,
        "lost": published == 0,
        "short": published < recorded,
    }
    return counts.filter(recorded != published).withColumn(
        "status", first_match(statuses, "excess")
    )
