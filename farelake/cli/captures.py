"""Commands for processing raw data captured by the collectors."""

from argparse import Namespace

from pyspark.sql import SparkSession

from farelake.cli.arguments import (
    OUTPUT,
    PUBLISHED,
    SEED,
    STORE,
    TOLERATE_FAILURES,
    comma_separated,
    command,
    option,
)
from farelake.jobs import inspection
from farelake.jobs.export import export_offers
from farelake.jobs.result import JobResult
from farelake.jobs.track import track
from farelake.operators.breaker import BREAKER_FAILURE_THRESHOLD
from farelake.sources.tables import read_capture

CAPTURE = option(
    "capture", "folder with the tables searches, responses, metro_airports and fx_rates"
)


@command("follow-ups", CAPTURE, OUTPUT)
def _follow_ups(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the outstanding follow-up requests for a capture's searches."""
    return inspection.list_follow_ups(read_capture(spark, args.capture), args.output)


@command("triage", CAPTURE, OUTPUT)
def _triage(spark: SparkSession, args: Namespace) -> JobResult:
    """Classify a capture's responses and quarantine those that match no rule."""
    capture = read_capture(spark, args.capture)
    return inspection.triage_responses(capture.searches, capture.responses, args.output)


@command(
    "track",
    CAPTURE,
    STORE,
    PUBLISHED,
    SEED,
    TOLERATE_FAILURES,
    option(
        "--breaker-after",
        "failed searches in a row that mean a block",
        type=int,
        default=BREAKER_FAILURE_THRESHOLD,
    ),
)
def _track(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse raw responses into fares, then store and publish them."""
    return track(
        spark,
        args.capture,
        args.store,
        args.published,
        args.seed,
        args.tolerate_failures,
        args.breaker_after,
    )


@command(
    "export",
    CAPTURE,
    OUTPUT,
    option("--format", "csv, json or csv,json", type=comma_separated, default="csv"),
)
def _export(spark: SparkSession, args: Namespace) -> JobResult:
    """Export a capture's offers, sorted by ascending price."""
    return export_offers(spark, args.capture, args.output, args.format)


COMMANDS = (_follow_ups, _triage, _track, _export)
