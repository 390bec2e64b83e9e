"""Data profiling and data quality queries for the fare history."""

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.redaction import DEMO_SALT
from farelake.jobs.audit import audit, check_coverage
from farelake.operators import airports, coverage, inventory, quality
from farelake.operators.days import collect_distinct_dates
from farelake.sources.tables import read_schedule, read_table, get_table_path
from farelake.workspace import new_workspace_path


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each snapshot's rows, searches, routes, departures and horizon."""
    return inventory.summarise_snapshots(read_table(spark, data_dir, "fares"))


def approx_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct search, trip and itinerary counts per snapshot and overall."""
    return inventory.estimate_distinct_counts(read_table(spark, data_dir, "fares"))


def itinerary_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listings per itinerary and the nonstop share across the full history."""
    return inventory.summarise_itineraries(read_table(spark, data_dir, "fares"))


def top_cabins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six cabin labels by fare count."""
    return inventory.top_cabins(read_table(spark, data_dir, "fares"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null rate and completeness verdict for the latest snapshot."""
    return quality.column_completeness(read_table(spark, data_dir, "fares"))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fares with anomalous prices, durations, timestamps, stops or layovers."""
    return quality.anomaly_counts(read_table(spark, data_dir, "fares"))


def site_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest snapshot's fill rate with the previous week's, per site and column."""
    return quality.detect_column_drift(read_table(spark, data_dir, "fares"))


def anomalies_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fare anomalies by site and type, with the date each was first seen."""
    return quality.count_anomalies_by_site(read_table(spark, data_dir, "fares"))


def off_route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fares whose airports do not match the search, per site and route."""
    return airports.off_route_fares(
        read_table(spark, data_dir, "fares"),
        read_table(spark, data_dir, "metro_airports"),
    )


def metro_airport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which airports of each searched metro code appear in its fares."""
    return airports.compute_metro_coverage(
        read_table(spark, data_dir, "fares"),
        read_table(spark, data_dir, "metro_airports"),
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's searches with the schedule and write out all missing searches."""
    fares_path = get_table_path(data_dir, "fares")
    return check_coverage(
        spark,
        fares_path,
        read_schedule(spark, data_dir),
        new_workspace_path(spark, "missing"),
    ).table


def missing_searches_report(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Return the first five missing searches per day for the last week, with salted labels."""
    fares = read_table(spark, data_dir, "fares")
    comparison = coverage.compare_due_and_found(
        read_schedule(spark, data_dir),
        fares,
        coverage.select_audit_days(collect_distinct_dates(fares)),
    )
    return coverage.sample_missing_searches(
        coverage.find_missing_searches(comparison), salt
    )


def records_fares_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile search records with fares to find route-days where publishing dropped or duplicated rows."""
    return coverage.reconcile_row_counts(
        read_table(spark, data_dir, "search_records"),
        read_table(spark, data_dir, "fares"),
    )


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fare history and return the check results and overall verdict."""
    fares_path = get_table_path(data_dir, "fares")
    return audit(
        spark,
        fares_path,
        new_workspace_path(spark, "audit"),
        read_schedule(spark, data_dir),
    ).table
