"""Data quality and query commands. None of them modify their input data."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farelake.cli.arguments import (
    DAY,
    FARES,
    OUTPUT,
    SCHEDULE,
    load_schedule_from_args,
    command,
    option,
)
from farelake.errors import InputError
from farelake.jobs.audit import audit, check_coverage
from farelake.jobs.result import JobResult, finish_job
from farelake.operators.coverage import AUDIT_WINDOW_DAYS
from farelake.plans.catalog import QUERIES, run_query
from farelake.sources.locations import validate_paths
from farelake.sources.store import FORMAT_OPTIONS, save_table
from farelake.sources.tables import register_views

DATA = option(
    "data", "folder with the input tables, a published folder or a fare store"
)
RESULT = (
    option(
        "--where", "keep only the rows that meet this SQL condition", default="true"
    ),
    option("--output", "folder to write the result to"),
    option(
        "--format", "format of the output", choices=FORMAT_OPTIONS, default="parquet"
    ),
)


def _run_user_sql(run: Callable[[str], DataFrame], text: str) -> DataFrame:
    try:
        return run(text)
    except AnalysisException as error:
        raise InputError(error.getMessage().strip()) from error


def _build_query_result(name: str, rows: DataFrame, args: Namespace) -> JobResult:
    rows = _run_user_sql(rows.where, args.where)
    if args.output:
        rows = save_table(rows, args.output, args.format)
    return finish_job(name, rows, rows=rows.count())


def _read_salt(file: Path) -> str:
    salt = file.read_text(encoding="utf-8").strip() if file.is_file() else ""
    if not salt:
        raise InputError(f"there is no salt in {file}")
    return salt


@command(
    "audit",
    FARES,
    OUTPUT,
    *SCHEDULE,
    option(
        "--coverage-days",
        "judge coverage on so many latest days; 0 for all",
        type=int,
        default=AUDIT_WINDOW_DAYS,
    ),
    option("--coverage-since", "judge no day before this one", type=date.fromisoformat),
)
def _audit(spark: SparkSession, args: Namespace) -> JobResult:
    """Check fares for gaps, columns that are no longer populated and implausible rows."""
    schedule = (
        load_schedule_from_args(spark, args)[0] if args.spec or args.tables else None
    )
    return audit(
        spark,
        args.fares,
        args.output,
        schedule,
        args.coverage_days or None,
        args.coverage_since,
    )


@command("coverage", FARES, OUTPUT, *SCHEDULE)
def _coverage(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the scheduled searches that are missing from their snapshot."""
    schedule, _ = load_schedule_from_args(spark, args)
    return check_coverage(spark, args.fares, schedule, args.output)


@command(
    "query",
    option("name", "one of: %(choices)s", choices=QUERIES, metavar="name"),
    DATA,
    *RESULT,
    DAY,
    option("--salt-file", "file with the secret salt for route labels", type=Path),
)
def _query(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a predefined query."""
    validate_paths(spark, [args.data], [args.output])
    salt = _read_salt(args.salt_file) if args.salt_file else None
    return _build_query_result(
        args.name, run_query(spark, args.name, args.data, day=args.day, salt=salt), args
    )


@command(
    "sql",
    option("statement", "a Spark SQL query over the tables, such as fares"),
    DATA,
    *RESULT,
)
def _sql(spark: SparkSession, args: Namespace) -> JobResult:
    """Run an ad hoc Spark SQL query."""
    validate_paths(spark, [args.data], [args.output])
    register_views(spark, args.data)
    return _build_query_result("sql", _run_user_sql(spark.sql, args.statement), args)


COMMANDS = (_audit, _coverage, _query, _sql)
