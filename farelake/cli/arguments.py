"""Command definition helpers and shared CLI arguments."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import InputError
from farelake.jobs.result import JobResult
from farelake.operators.load import LoadLimits
from farelake.operators.run_log import TOLERATED_FAILURES
from farelake.operators.schedule import Schedule
from farelake.operators.shards import SHARD_SIZE
from farelake.schemas import RUNS, create_empty_df
from farelake.sources.locations import validate_paths
from farelake.sources.route_spec import load_spec
from farelake.sources.store import Store
from farelake.sources.tables import read_schedule
from farelake.sources.text_files import read_text_files

Handler = Callable[[SparkSession, Namespace], JobResult | None]
Option = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The handler's docstring is used as its help text."""

    name: str
    options: tuple[Option, ...]
    handler: Handler


def command(name: str, *options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a ``Command``."""
    return lambda handler: Command(name, options, handler)


def option(name: str, text: str, **kwargs) -> Option:
    """Define a CLI argument as a name and the keyword arguments for ``ArgumentParser.add_argument``."""
    return name, {"help": text, **kwargs}


def comma_separated(text: str) -> tuple[str, ...]:
    """Split a comma-separated argument such as ``csv,json`` into trimmed values."""
    return tuple(value.strip() for value in text.split(","))


FARES = option("fares", "fare table or published folder")
STORE = option("store", "folder of the fare store")
PUBLISHED = option("published", "published folder")
OUTPUT = option("output", "folder to write to")
SEED = option("--seed", "fare table that a new store starts from")
DAY = option("--day", "day as yyyy-mm-dd", type=date.fromisoformat)
NOW = option(
    "--now",
    "current time as ISO text; UTC unless it has an offset",
    type=datetime.fromisoformat,
)
TOLERATE_FAILURES = option(
    "--tolerate-failures",
    "failed searches that a shard may have",
    type=int,
    default=TOLERATED_FAILURES,
)
SHARD_LIMIT = option(
    "--shard-size", "most searches in a shard", type=int, default=SHARD_SIZE
)
SITES = option(
    "--sites", "only the searches of these sites, comma-separated", type=comma_separated
)
ROUTES = (
    option("--spec", "route spec as JSON"),
    option("--tables", "folder with the tables routes and tiers, in place of --spec"),
    SITES,
)
SCHEDULE = (
    *ROUTES,
    option("--level", "ramp level whose tiers replace the schedule's own"),
)


def load_runs_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the run history from ``args.runs``, or return an empty DataFrame if it is not set."""
    validate_paths(spark, [args.runs])
    return (
        create_empty_df(spark, RUNS)
        if args.runs is None
        else Store(spark, args.runs, RUNS, day=None).read()
    )


def load_schedule_from_args(
    spark: SparkSession, args: Namespace
) -> tuple[Schedule, LoadLimits]:
    """Return the schedule and load limits specified by the ``ROUTES`` or ``SCHEDULE`` arguments."""
    if bool(args.spec) == bool(args.tables):
        raise InputError("give either --spec or --tables")
    if args.spec:
        schedule, limits = load_spec(read_text_files(spark, args.spec, ".json"))
    else:
        schedule = read_schedule(spark, args.tables)
        limits = LoadLimits()
    return replace(schedule, sites=args.sites, level=vars(args).get("level")), limits
