"""Running aggregates and row numbers that stay parallel under data skew.

A plain window sends each group to one task. Here each group is split into ordered *blocks* instead. Windows
run within a block, and the aggregates of preceding blocks are joined from a table with one row per block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.workspace import materialise, materialise_with_metrics

BLOCK_COLUMN = "order_block"
SEQUENCE_BLOCK_BITS = 16
BLOCKS_PER_LOG_UNIT = 256


def assign_sequence_blocks(df: DataFrame, column: str) -> DataFrame:
    """Assign rows to blocks of at most 65,536 by a unique integer column."""
    return df.withColumn(BLOCK_COLUMN, F.shiftright(column, SEQUENCE_BLOCK_BITS))


def assign_value_blocks(df: DataFrame, column: str) -> DataFrame:
    """Assign distinct values to log-scale blocks, each spanning 0.4 percent of their magnitude. Nulls sort last."""
    value = F.col(column)
    block = F.signum(value) * F.floor(F.log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT)
    return df.withColumn(BLOCK_COLUMN, F.coalesce(block, F.lit(float("inf"))))


def assign_range_blocks(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size. ``order_by`` must start with the group columns.

    Spark samples the range boundaries, so the result is checkpointed to keep them stable across task retries.
    """
    return materialise(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    *,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows preceding each row in its group.

    ``df`` must come from an ``assign_*_blocks`` function and have no nulls in its ``group_by`` columns.
    For a group's first row, ``sums`` are 0 and ``maxima`` are null. ``totals`` are sums over the whole group.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    block_key = [*group_by, BLOCK_COLUMN]
    group_window = Window.partitionBy(*group_by)
    preceding_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_stats_df = df.groupBy(*block_key).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    cumulative_df = block_stats_df.select(
        *block_key,
        *(F.sum(name).over(preceding_blocks).alias(name) for name in sums),
        *(F.max(name).over(preceding_blocks).alias(name) for name in maxima),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    zero = F.lit(0)
    running_aggregates = {
        name: F.coalesce(name, zero)
        + F.coalesce(F.sum(value).over(preceding_rows), zero)
        for name, value in sums.items()
    } | {
        name: F.greatest(name, F.max(value).over(preceding_rows))
        for name, value in maxima.items()
    }
    # Force a sort-merge join: both sides grow with the input, but Spark would broadcast one whose files compress
    # well. The window requires a shuffle on this key anyway.
    return df.join(cumulative_df.hint("merge"), block_key).withColumns(
        running_aggregates
    )


def with_global_row_number(
    df: DataFrame, order_by: list[Column | str], name: str, total: str | None = None
) -> DataFrame:
    """Add a 1-based global row number in the given order. If ``total`` is set, add the row count under that name.

    After one distributed sort, each partition is numbered independently and then shifted by an offset.
    """
    numbered_df, metrics = materialise_with_metrics(
        df.orderBy(*order_by).withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        ),
        rows=F.count("*"),
    )
    # This table has only one row per partition.
    block_stats_df = numbered_df.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.max(name).alias("last")
    )
    offsets_df = block_stats_df.select(
        BLOCK_COLUMN,
        (F.sum("size").over(Window.orderBy(BLOCK_COLUMN)) - F.col("last")).alias(
            "offset"
        ),
    )
    result_df = numbered_df.join(F.broadcast(offsets_df), BLOCK_COLUMN).withColumn(
        name, F.col(name) + F.col("offset")
    )
    return result_df.drop(BLOCK_COLUMN, "offset").withColumns(
        {total: F.lit(metrics["rows"])} if total else {}
    )
