"""Data quality and coverage audit jobs. They never modify the data they check."""

from datetime import date

from pyspark.sql import SparkSession

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.coverage import (
    AUDIT_WINDOW_DAYS,
    select_audit_days,
    compute_daily_coverage,
    compare_due_and_found,
    find_missing_searches,
)
from farelake.operators.days import collect_distinct_dates
from farelake.operators.quality import run_audit_checks
from farelake.operators.schedule import Schedule
from farelake.sources.locations import validate_paths
from farelake.sources.published import read_fares
from farelake.sources.store import save_table, quarantine_rows
from farelake.workspace import materialise


def audit(
    spark: SparkSession,
    fares_path: str,
    report_path: str,
    schedule: Schedule | None = None,
    coverage_days: int | None = AUDIT_WINDOW_DAYS,
    coverage_since: date | None = None,
) -> JobResult:
    """Run data quality checks on a fare table or published folder and write the results to ``report_path`` as JSON.

    Coverage is checked only if a ``schedule`` is given. The result is ok if the overall verdict passes.
    """
    validate_paths(spark, [fares_path], [report_path])
    fares = read_fares(spark, fares_path)
    coverage = None
    if schedule is not None:
        audit_days = select_audit_days(
            collect_distinct_dates(fares), coverage_days, coverage_since
        )
        coverage = compute_daily_coverage(
            compare_due_and_found(schedule, fares, audit_days), audit_days
        )
    checks = save_table(run_audit_checks(fares, coverage), report_path, "json")
    check_values = {check.check_name: check.value for check in checks.collect()}
    return finish_job("audit", checks, ok=check_values["verdict"] == 0, **check_values)


def check_coverage(
    spark: SparkSession, fares_path: str, schedule: Schedule, missing_path: str
) -> JobResult:
    """Compare every snapshot with the schedule and write missing searches, with their routes, to ``missing_path``."""
    validate_paths(spark, [fares_path], [missing_path])
    fares = read_fares(spark, fares_path)
    days = collect_distinct_dates(fares)
    comparison = materialise(compare_due_and_found(schedule, fares, days))
    missing_count = quarantine_rows(find_missing_searches(comparison), missing_path)
    return finish_job(
        "coverage",
        compute_daily_coverage(comparison, select_audit_days(days)),
        missing=missing_count,
    )
