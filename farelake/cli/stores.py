"""Commands for publishing, syncing and maintaining fare stores."""

from argparse import Namespace

from pyspark.sql import SparkSession

from farelake.cli.arguments import (
    DAY,
    FARES,
    OUTPUT,
    PUBLISHED,
    SEED,
    STORE,
    command,
    option,
)
from farelake.jobs import maintenance, publish
from farelake.jobs.result import JobResult
from farelake.sources.text_files import read_text_files

RECORDS = option("records", "search record table or published folder")


@command("publish", FARES, RECORDS, PUBLISHED, DAY)
def _publish(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish fares and search records for a given day (default: all days)."""
    return publish.publish_days(
        spark, args.fares, args.records, args.published, args.day
    )


@command("drain-queue", FARES, RECORDS, PUBLISHED)
def _drain_queue(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish pending searches as named parts."""
    return publish.drain_queue(spark, args.fares, args.records, args.published)


@command("pull", PUBLISHED, STORE)
def _pull(spark: SparkSession, args: Namespace) -> JobResult:
    """Import the published route-days that are missing from a store."""
    return maintenance.pull(spark, args.published, args.store)


@command(
    "replace",
    FARES,
    STORE,
    option("name", "name of the batch; a name is applied only once"),
    SEED,
)
def _replace(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert a batch of fares into a store, replacing matching route-days."""
    return maintenance.replace_snapshots(
        spark, args.fares, args.store, args.name, args.seed
    )


@command(
    "backfill",
    option("exports", "an old CSV export, or a folder of them"),
    STORE,
    option("rejects", "folder for the list of rejected files"),
    SEED,
)
def _backfill(spark: SparkSession, args: Namespace) -> JobResult:
    """Backfill snapshots from historical CSV exports, dated by file modification time."""
    return maintenance.backfill(
        read_text_files(spark, args.exports, ".csv"),
        args.store,
        args.rejects,
        args.seed,
    )


@command(
    "migrate",
    option("table", "fare table"),
    option("--to", "write a copy here instead of changing the table"),
)
def _migrate(spark: SparkSession, args: Namespace) -> JobResult:
    """Migrate a fare table to the current schema."""
    return maintenance.migrate(spark, args.table, args.to)


@command("compact", FARES, OUTPUT)
def _compact(spark: SparkSession, args: Namespace) -> JobResult:
    """Write a compacted copy containing only the latest run for each route-day."""
    return maintenance.compact(spark, args.fares, args.output)


COMMANDS = (_publish, _drain_queue, _pull, _replace, _backfill, _migrate, _compact)
