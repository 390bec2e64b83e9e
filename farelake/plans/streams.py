"""Queries that run each stream over a table's available files and read back its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.records import has_failed
from farelake.operators.snapshots import compute_route_day_totals
from farelake.schemas import ROUTE_DAY_KEY, SHARD_RUN_KEY
from farelake.sources.published import get_published_record_store, read_fares
from farelake.sources.tables import get_table_path
from farelake.streaming import fares, operations
from farelake.workspace import new_workspace_path


def _run_stream_to_completion(
    spark: SparkSession, stream: Callable[..., StreamingQuery], source: str
) -> tuple[str, str]:
    """Run a stream until all available input is processed, and return its output and state paths."""
    workspace = new_workspace_path(spark, stream.__name__)
    output_path = f"{workspace}/output"
    state_path = f"{workspace}/state"
    stream(spark, source, output_path, state_path).awaitTermination()
    return output_path, state_path


def stream_track_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captured searches into the fare store. Return each route-day's totals and the search selected for it."""
    store_path, state_path = _run_stream_to_completion(
        spark, fares.track_searches, data_dir
    )
    totals = compute_route_day_totals(read_fares(spark, store_path)).join(
        fares.get_latest_search_store(spark, state_path).read(), ROUTE_DAY_KEY
    )
    return totals.select(*ROUTE_DAY_KEY, "search_id", "newest", "row_count", "cheapest")


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream published fares into the fare store, keeping only the latest runs. Return totals per route-day."""
    store_path, _ = _run_stream_to_completion(
        spark, fares.ingest_snapshots, get_table_path(data_dir, "fares")
    )
    return compute_route_day_totals(read_fares(spark, store_path)).select(
        *ROUTE_DAY_KEY, "newest", "row_count", "cheapest"
    )


def stream_trip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip price stream and return each trip's latest and lowest fare."""
    output_path, _ = _run_stream_to_completion(
        spark, fares.watch_trip_prices, get_table_path(data_dir, "fares")
    )
    return fares.get_trip_price_store(spark, output_path).read()


def stream_publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish search records as they arrive. Return published totals per shard run."""
    output_path, _ = _run_stream_to_completion(
        spark, operations.publish_records, get_table_path(data_dir, "search_records")
    )
    return (
        get_published_record_store(spark, output_path)
        .read()
        .groupBy(*SHARD_RUN_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_if(has_failed()).alias("failed"),
            F.coalesce(F.sum("rows_kept"), F.lit(0)).alias("rows_kept"),
        )
    )


def stream_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the circuit breaker stream and return each shard run's breaker state."""
    output_path, _ = _run_stream_to_completion(
        spark, operations.watch_breakers, get_table_path(data_dir, "search_records")
    )
    return operations.get_breaker_store(spark, output_path).read()


def stream_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cooldown stream and return each connection's cooldown state."""
    output_path, _ = _run_stream_to_completion(
        spark, operations.watch_cooldowns, get_table_path(data_dir, "runs")
    )
    return spark.read.parquet(output_path)


def refusal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over the run log and return one alert per refused shard."""
    output_path, _ = _run_stream_to_completion(
        spark, operations.raise_alerts, get_table_path(data_dir, "run_log")
    )
    return operations.get_alert_store(spark, output_path).read()
