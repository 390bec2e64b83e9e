"""Commands for planning and scheduling searches."""

from argparse import Namespace
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from farelake.cli.arguments import (
    DAY,
    FARES,
    NOW,
    OUTPUT,
    SCHEDULE,
    SHARD_LIMIT,
    SITES,
    load_runs_from_args,
    load_schedule_from_args,
    command,
    option,
)
from farelake.errors import InputError
from farelake.functions.clock import SNAPSHOT_ZONE
from farelake.jobs import intake, planning
from farelake.jobs.result import JobResult
from farelake.jobs.runs import plan_connection_day
from farelake.operators.budget import DAILY_LIMIT, TARGET_HOURS
from farelake.sources.text_files import read_text_files

DAYS = option("--days", "number of days to lay out", type=int, default=365)
CONFIGS = option("configs", "a CSV search list, or a folder of them")
PACING = (
    option("--records", "search records to calibrate costs from"),
    option(
        "--target-hours",
        "hours that a day is paced to",
        type=float,
        default=TARGET_HOURS,
    ),
)


def _shard(text: str) -> tuple[int, int]:
    index, count = text.split("/")
    return int(index), int(count)


def _today() -> date:
    return datetime.now(ZoneInfo(SNAPSHOT_ZONE)).date()


@command(
    "check-specs", option("specs", "a JSON route spec, or a folder of them"), OUTPUT
)
def _check_specs(spark: SparkSession, args: Namespace) -> JobResult:
    """Validate draft route specs."""
    return intake.check_specs(read_text_files(spark, args.specs, ".json"), args.output)


@command("load-configs", CONFIGS, OUTPUT)
def _load_configs(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse CSV search lists into a work list and quarantine invalid lines."""
    return intake.load_route_configs(
        read_text_files(spark, args.configs, ".csv"), args.output
    )


@command(
    "budget",
    OUTPUT,
    *SCHEDULE,
    DAY,
    DAYS,
    option(
        "--limit", "most searches that any day may have", type=int, default=DAILY_LIMIT
    ),
    *PACING,
)
def _budget(spark: SparkSession, args: Namespace) -> JobResult:
    """Check a schedule's daily load against a limit."""
    schedule, limits = load_schedule_from_args(spark, args)
    start = args.day or _today()
    return planning.budget(
        schedule,
        start,
        args.output,
        args.days,
        args.limit,
        args.records,
        limits,
        args.target_hours,
    )


@command("breakdown", OUTPUT, *SCHEDULE, DAY, DAYS)
def _breakdown(spark: SparkSession, args: Namespace) -> JobResult:
    """Break down a schedule's load by route, tier, ramp level and weekday."""
    schedule, _ = load_schedule_from_args(spark, args)
    return planning.break_down_load(
        schedule, args.day or _today(), args.output, args.days
    )


@command(
    "plan",
    OUTPUT,
    *SCHEDULE,
    DAY,
    SHARD_LIMIT,
    option("--shard", "only this shard, as index/count", type=_shard),
    option(
        "--limit",
        "only the first few searches of the day or of --shard, for a smoke test",
        type=int,
    ),
    option(
        "--runs",
        "table of runs, to plan at the level of --connection and not during its cooldown",
    ),
    option("--connection", "number of the connection that will search", type=int),
    NOW,
)
def _plan(spark: SparkSession, args: Namespace) -> JobResult:
    """Write a day's scheduled searches with their shard assignments."""
    if (args.runs is None) != (args.connection is None) or (
        args.now and args.runs is None
    ):
        raise InputError("--runs and --connection go together, and --now needs both")
    schedule, limits = load_schedule_from_args(spark, args)
    shard_kwargs = {
        "shard_size": args.shard_size,
        "shard": args.shard,
        "limit": args.limit,
    }
    if args.runs is None:
        return planning.plan_day(
            schedule, args.day or _today(), args.output, **shard_kwargs
        )
    runs = load_runs_from_args(spark, args)
    now = args.now or datetime.now(UTC)
    return plan_connection_day(
        runs,
        args.connection,
        schedule,
        now,
        args.output,
        limits,
        day=args.day,
        **shard_kwargs,
    )


@command("timetable", OUTPUT, *SCHEDULE, DAY, SHARD_LIMIT, *PACING)
def _timetable(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the size, pause, start time and end time of each shard for a day."""
    schedule, _ = load_schedule_from_args(spark, args)
    day = args.day or _today()
    return planning.plan_timetable(
        schedule, day, args.output, args.shard_size, args.records, args.target_hours
    )


@command("resume", FARES, OUTPUT, *SCHEDULE, DAY)
def _resume(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the scheduled searches that have no fares yet for a given day (default: latest)."""
    schedule, _ = load_schedule_from_args(spark, args)
    return planning.resume_day(schedule, args.fares, args.output, args.day)


@command("plan-configs", CONFIGS, FARES, OUTPUT, DAY, SITES)
def _plan_configs(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the searches from CSV lists that have no fares yet for a given day (default: today)."""
    config_files = read_text_files(spark, args.configs, ".csv")
    return planning.plan_search_lists(
        config_files, args.fares, args.output, args.day or _today(), args.sites
    )


COMMANDS = (
    _check_specs,
    _load_configs,
    _budget,
    _breakdown,
    _plan,
    _timetable,
    _resume,
    _plan_configs,
)
