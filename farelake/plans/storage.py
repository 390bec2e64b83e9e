"""Queries that run each fare storage job in a new workspace and summarise its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import maintenance, publish
from farelake.jobs.track import track
from farelake.operators.snapshots import (
    compute_route_day_totals,
    with_matching_row_count,
)
from farelake.schemas import ROUTE_DAY_KEY, SEARCH_KEY
from farelake.sources import published
from farelake.sources.tables import read_table, get_table_path
from farelake.sources.text_files import read_input_files
from farelake.workspace import materialise, new_workspace_path


def track_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert captured searches into the fare history. Return each route-day's totals and the search selected for it."""
    workspace = new_workspace_path(spark, "track")
    store_path = f"{workspace}/store"
    latest_searches = track(
        spark,
        data_dir,
        store_path,
        f"{workspace}/published",
        seed=get_table_path(data_dir, "fares"),
    ).table
    return compute_route_day_totals(published.read_fares(spark, store_path)).join(
        latest_searches.drop("finished_at"), ROUTE_DAY_KEY, "left"
    )


def pull_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge published fares into the local table. Return each route-day's totals and whether it was pulled."""
    local_path = get_table_path(data_dir, "local_fares")
    merged = maintenance.pull(
        spark,
        get_table_path(data_dir, "fares"),
        local_path,
        new_workspace_path(spark, "pull"),
    ).table
    totals = compute_route_day_totals(
        merged, F.count("outbound_from").alias("with_airport")
    )
    return with_matching_row_count(
        totals, published.read_fares(spark, local_path), "local_rows"
    ).select(
        *ROUTE_DAY_KEY,
        (F.col("local_rows") == 0).alias("pulled"),
        "row_count",
        "cheapest",
        "newest",
        "with_airport",
    )


def replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the local fares into the fare history. Return each route-day's totals and replaced row count."""
    batch_path = get_table_path(data_dir, "local_fares")
    history_path = get_table_path(data_dir, "fares")
    stored_fares = maintenance.replace_snapshots(
        spark,
        batch_path,
        new_workspace_path(spark, "replace"),
        "local",
        seed=history_path,
    ).table
    batch_fares = published.read_fares(spark, batch_path)
    batch_counts = with_matching_row_count(
        batch_fares.select(*ROUTE_DAY_KEY).distinct(),
        batch_fares,
        "batch_rows",
        distinct=True,
    )
    changes = materialise(
        with_matching_row_count(
            batch_counts,
            read_table(spark, data_dir, "fares"),
            "earlier_rows",
            distinct=True,
        )
    )
    # Aggregate the change rows together with each route-day's stored rows, so the totals need only one shuffle.
    is_change = F.col("batch_rows").isNotNull()
    totals = compute_route_day_totals(
        stored_fares.unionByName(changes, allowMissingColumns=True),
        F.bool_or(is_change).alias("incoming"),
        F.count_if(~is_change).alias("stored_rows"),
        F.coalesce(F.max("earlier_rows"), F.lit(0)).alias("rows_replaced"),
    )
    return totals.select(
        *ROUTE_DAY_KEY,
        "incoming",
        F.col("stored_rows").alias("row_count"),
        "rows_replaced",
        "cheapest",
        "newest",
    )


def backfill_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the local fares from legacy CSV exports. Return totals per route-day and outbound airline."""
    workspace = new_workspace_path(spark, "backfill")
    exports = read_input_files(spark, data_dir, "legacy_export")
    local_path = get_table_path(data_dir, "local_fares")
    fares = maintenance.backfill(
        exports, f"{workspace}/store", f"{workspace}/rejects", seed=local_path
    ).table
    return compute_route_day_totals(
        fares,
        F.count_distinct("booking_provider").alias("sellers"),
        by=("outbound_airline",),
    )


def migrate_local_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local fare table migrated to the current schema."""
    return maintenance.migrate(
        spark,
        get_table_path(data_dir, "local_fares"),
        new_workspace_path(spark, "migrate"),
    ).table


def compact_newest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fare history to its latest runs. Return retained and superseded counts per route-day."""
    return maintenance.compact(
        spark, get_table_path(data_dir, "fares"), new_workspace_path(spark, "compact")
    ).table


def _compute_folder_totals(
    rows: DataFrame, part: str, timestamp_column: str
) -> DataFrame:
    partition_path = F.concat(F.lit(f"{part}/snapshot_date="), "snapshot_date").alias(
        "folder"
    )
    daily_totals = rows.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*SEARCH_KEY).alias("searches"),
        F.min(timestamp_column).alias("first_at"),
        F.max(timestamp_column).alias("last_at"),
    )
    return daily_totals.select(partition_path, "*")


def publish_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all fares and search records partitioned by date. Return totals per partition."""
    output_path = new_workspace_path(spark, "publish")
    publish.publish_days(
        spark,
        get_table_path(data_dir, "fares"),
        get_table_path(data_dir, "search_records"),
        output_path,
    )
    fares = published.get_published_fare_store(spark, output_path).read()
    records = published.get_published_record_store(spark, output_path).read()
    snapshot_totals = _compute_folder_totals(
        fares, published.SNAPSHOTS_DIR, "snapshot_datetime"
    )
    return snapshot_totals.unionByName(
        _compute_folder_totals(records, published.DIAGNOSTICS_DIR, "started_at")
    )


def publish_queue_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the search records as a publish queue. Return every part, including rejected ones."""
    fares_path = get_table_path(data_dir, "fares")
    records_path = get_table_path(data_dir, "search_records")
    return publish.drain_queue(
        spark, fares_path, records_path, new_workspace_path(spark, "queue")
    ).table


def read_mixed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both fare tables under one directory, each with its own schema. Return daily totals across both."""
    archive_path = new_workspace_path(spark, "archive")
    for name in ("local_fares", "fares"):
        published.archive_snapshots(
            spark.read.parquet(get_table_path(data_dir, name)), archive_path, name
        )
    columns_by_alias = {
        "with_airport": "outbound_from",
        "with_booking_url": "booking_url",
        "with_cabin": "cabin_class",
    }
    return (
        published.read_all_versions(spark, archive_path)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("price").alias("cheapest"),
            *(F.count(column).alias(name) for name, column in columns_by_alias.items()),
        )
    )
