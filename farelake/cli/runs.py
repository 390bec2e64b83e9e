"""Commands for run logging, status checks and admission control."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from farelake.cli.arguments import (
    DAY,
    NOW,
    OUTPUT,
    ROUTES,
    SHARD_LIMIT,
    TOLERATE_FAILURES,
    load_runs_from_args,
    load_schedule_from_args,
    command,
    option,
)
from farelake.jobs import operations
from farelake.jobs.result import JobResult
from farelake.jobs.runs import close_runs, plan_next_runs
from farelake.operators.days import filter_snapshot_dates
from farelake.operators.offers.polled import DEFAULT_PAGE_CAP
from farelake.operators.run_log import filter_log_by_run
from farelake.sources.published import read_records
from farelake.sources.summaries import read_run_log, read_summaries

HISTORY = option("runs", "table of runs")
LOG = option("log", "folder of the CSV log")
RUN = option("run", "name of the run, without its shard")


@command(
    "next-runs",
    HISTORY,
    OUTPUT,
    *ROUTES,
    NOW,
    SHARD_LIMIT,
    option("--limit", "only the day's first few searches, for a smoke test", type=int),
)
def _next_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the connections eligible to start a run, with each run's ramp level, deadline and work list."""
    schedule, limits = load_schedule_from_args(spark, args)
    now = args.now or datetime.now(UTC)
    return plan_next_runs(
        load_runs_from_args(spark, args),
        schedule,
        now,
        args.output,
        limits,
        args.shard_size,
        args.limit,
    )


@command(
    "close-runs",
    option("records", "search record table or published folder"),
    HISTORY,
    option("summaries", "folder for the shard summaries"),
    option(
        "--connection",
        "number of the connection that the runs used",
        type=int,
        required=True,
    ),
    DAY,
    option("--run", "only the run of this name"),
    option(
        "--max-pages", "page cap that the runs used", type=int, default=DEFAULT_PAGE_CAP
    ),
    option("--cron", "when the runs are due, as a cron line in UTC"),
    TOLERATE_FAILURES,
)
def _close_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Record finished runs and their stop reasons in the run history, and fail unless all succeeded."""
    records = read_records(spark, args.records)
    if args.day:
        records = filter_snapshot_dates(records, [args.day])
    if args.run:
        records = filter_log_by_run(records, args.run)
    run_settings = (args.connection, args.max_pages, args.cron, args.tolerate_failures)
    return close_runs(records, args.runs, args.summaries, *run_settings)


@command("load-status", HISTORY, OUTPUT, *ROUTES, NOW)
def _load_status(spark: SparkSession, args: Namespace) -> JobResult:
    """Write each connection's ramp level and cooldown."""
    schedule, limits = load_schedule_from_args(spark, args)
    now = args.now or datetime.now(UTC)
    return operations.load_status(
        load_runs_from_args(spark, args),
        schedule.listed_tiers,
        args.output,
        now,
        limits,
    )


@command(
    "admit-shard",
    LOG,
    RUN,
    option("index", "index of the shard about to start", type=int),
)
def _admit_shard(spark: SparkSession, args: Namespace) -> JobResult:
    """Check that no earlier shard of a run was blocked."""
    return operations.admit_shard(read_run_log(spark, args.log), args.run, args.index)


@command(
    "run-log",
    option("summaries", "folder of shard summaries as JSON"),
    LOG,
    option("rejects", "folder for the list of unreadable summaries"),
    option("--runs", "table of runs, to mark planned shards that never reported"),
    option("--seed", "CSV file that a new log starts from"),
)
def _run_log(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge shard summaries into the run log."""
    summaries = read_summaries(spark, args.summaries)
    seed_log = read_run_log(spark, args.seed) if args.seed else None
    return operations.update_run_log(
        summaries, load_runs_from_args(spark, args), args.log, args.rejects, seed_log
    )


@command("check-run", LOG, RUN, TOLERATE_FAILURES)
def _check_run(spark: SparkSession, args: Namespace) -> JobResult:
    """Check that every shard of a run executed without being blocked or exceeding the failure threshold."""
    return operations.check_run(
        read_run_log(spark, args.log), args.run, args.tolerate_failures
    )


COMMANDS = (_next_runs, _close_runs, _load_status, _admit_shard, _run_log, _check_run)
