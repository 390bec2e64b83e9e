"""Helpers for streaming Parquet files from a directory and passing each micro-batch to a writer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.sources.locations import Location
from farelake.sources.store import PARTITION_COLUMN, Store
from farelake.workspace import materialise


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings.

    A batch reads at most ``files_per_batch`` files. If ``every`` is set, e.g. to "30 minutes", the stream
    keeps running with that trigger interval. Otherwise it stops after processing all available data.
    """

    files_per_batch: int = 1000
    every: str | None = None


def _build_file_stream(
    spark: SparkSession, source: str, schema: StructType, batch_config: MicroBatchConfig
) -> DataFrame:
    location = Location(spark, source)
    # The file source requires a directory or a glob, so a single file is given as a glob matching only that file.
    parent_dir, file_name = location.pattern().rsplit("/", 1)
    path = f"{parent_dir}/{{{file_name}}}" if location.is_file() else location.url
    # Spark puts the partition column last and matches batch columns by position, even if partitions only appear later.
    read_schema = StructType(
        sorted(schema, key=lambda field: field.name == PARTITION_COLUMN)
    )
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", batch_config.files_per_batch
    )
    # By default, Spark ignores files a week older than the newest one, which would skip backfilled data.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_parquet_stream(
    spark: SparkSession, source: str, schema: StructType, batch_config: MicroBatchConfig
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    return _build_file_stream(spark, source, schema, batch_config).select(*schema.names)


def read_key_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    key_columns: list[str],
    batch_config: MicroBatchConfig,
) -> DataFrame:
    """Like ``read_parquet_stream``, but select only ``key_columns`` and each row's source ``file``.

    Every pass over a micro-batch decodes all of the stream's columns, even unused ones. Writers of wide
    rows therefore plan their changes on this narrow stream and then read the batch's files once.
    """
    return _build_file_stream(spark, source, schema, batch_config).select(
        *key_columns, F.col("_metadata.file_path").alias("file")
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    state_dir: str,
    batch_config: MicroBatchConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a name that is stable across replays."""

    def process_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if batch_config.every is None
        else {"processingTime": batch_config.every}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{state_dir}/progress"
    )
    return writer.trigger(**trigger).foreachBatch(process_named_batch).start()


def start_upsert_stream(
    aggregate_df: DataFrame,
    key_columns: list[str],
    target_store: Store,
    state_dir: str,
    batch_config: MicroBatchConfig,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregate into ``target_store``."""
    # Spark commits the aggregation state as a batch is read, so materialise each batch to read it exactly once.
    return start(
        aggregate_df,
        lambda updates_df, _batch_name: target_store.upsert(
            materialise(updates_df), key_columns
        ),
        state_dir,
        batch_config,
        "update",
    )
