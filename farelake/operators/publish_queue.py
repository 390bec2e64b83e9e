"""Batch the queue of completed searches into named parts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.evaluation import repartition_for_fan_out
from farelake.operators.joins import lookup_join
from farelake.operators.ordering import (
    BLOCK_COLUMN,
    assign_sequence_blocks,
    with_preceding_aggregates,
)
from farelake.operators.records import deduplicate_by_seq
from farelake.schemas import ROUTE_DAY_KEY
from farelake.workspace import materialise

PART_SIZE = 25
QUEUE_KEY = ["snapshot_date", "run_id"]
PART_KEY = ["first_seq", *QUEUE_KEY]
UNSAFE_CHARACTER_PATTERN = r"[^A-Za-z0-9._-]"
# Approximate number of full records that each task sorts, regardless of queue length.
RECORDS_PER_TASK = 50_000


def object_key() -> Column:
    """Build a part's object key. It depends only on the run and first record, so it is stable across retries."""
    file_stem = F.regexp_replace(
        F.format_string("%s-%06d", "run_id", "first_seq"), UNSAFE_CHARACTER_PATTERN, "-"
    )
    return F.format_string(
        "snapshots/snapshot_date=%s/%s.parquet",
        F.col("snapshot_date").cast("string"),
        file_stem,
    )


def is_unsafe(key: Column) -> Column:
    """Return whether an object key could allow path traversal."""
    return key.contains("..") | key.contains("//") | key.startswith("/")


def assign_parts(records: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Assign each queued search to a part: consecutive records of one day and run, identified by ``first_seq``."""
    # Records compress far better when co-located by run. Row numbering scans them twice.
    blocks_df = repartition_for_fan_out(
        assign_sequence_blocks(records, "seq"), *QUEUE_KEY, BLOCK_COLUMN
    )
    queued_df = materialise(
        deduplicate_by_seq(blocks_df, "run_id", *ROUTE_DAY_KEY, BLOCK_COLUMN)
    )
    # Spark sizes tasks by compressed bytes, so without repartitioning each task would have too many rows to sort.
    numbered_df = with_preceding_aggregates(
        repartition_for_fan_out(queued_df, *QUEUE_KEY, BLOCK_COLUMN),
        QUEUE_KEY,
        ["seq"],
        sums={"ahead": F.lit(1)},
    )
    part_window = Window.partitionBy(*QUEUE_KEY, F.floor(F.col("ahead") / part_size))
    return numbered_df.select(
        "seq",
        "run_id",
        *ROUTE_DAY_KEY,
        F.min("seq").over(part_window).alias("first_seq"),
    )


def summarise_parts(assignments: DataFrame, fares: DataFrame) -> DataFrame:
    """Return one row per part from ``assign_parts``, with its size, object key and whether that key is unsafe."""
    fare_counts_df = fares.groupBy(*ROUTE_DAY_KEY).agg(F.count("*").alias("fare_rows"))
    # A large lookup join scans the searches twice. They also compress better when co-located by part.
    searches_df = materialise(
        repartition_for_fan_out(assignments, *PART_KEY)
        .groupBy("first_seq", "run_id", *ROUTE_DAY_KEY)
        .agg(F.max("seq").alias("last_seq"), F.count("*").alias("records"))
    )
    return (
        lookup_join(searches_df, fare_counts_df, ROUTE_DAY_KEY, "left")
        .groupBy(*PART_KEY)
        .agg(
            F.max("last_seq").alias("last_seq"),
            F.sum("records").alias("records"),
            F.coalesce(F.sum("fare_rows"), F.lit(0)).alias("fare_rows"),
        )
        .withColumn("object_key", object_key())
        .withColumn("unsafe", is_unsafe(F.col("object_key")))
    )


def get_records_for_searches(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one record per ``seq`` in ``searches``, range-partitioned so that each task holds few dates.

    A join on ``seq`` would scatter dates across partitions, and the write would shuffle the wide rows again. Instead,
    a marker row for each search is sorted ahead of its record's duplicates, and the row after each marker is kept.
    """
    key = ["snapshot_date", "seq"]
    num_partitions = records.count() // RECORDS_PER_TASK + 1
    search_keys_df = (
        repartition_for_fan_out(searches, "seq")
        .groupBy("seq")
        .agg(F.min("snapshot_date").alias("snapshot_date"))
    )
    markers_df = search_keys_df.withColumn("mark", F.lit(True))
    combined_df = records.unionByName(
        markers_df, allowMissingColumns=True
    ).repartitionByRange(num_partitions, *key)
    follows_marker = F.lag("mark").over(
        Window.partitionBy(*key).orderBy(F.desc_nulls_last("mark"))
    )
    return (
        combined_df.withColumn("wanted", follows_marker)
        .filter("wanted")
        .select(*records.columns)
    )
