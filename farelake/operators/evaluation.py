"""Helpers for controlling Spark expression evaluation and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark pushes predicates through projections by inlining the expression, but not through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_rebalance(df: DataFrame) -> bool:
    """Check whether rebalance hints apply. They require adaptive query execution, which is off in stateful streams."""
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def get_bypass_merge_threshold(df: DataFrame) -> int:
    """Return the maximum partition count for direct shuffle file writes. Above it, tasks buffer and spill rows."""
    return int(
        df.sparkSession.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. For file sources, this is the size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_fan_out(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to the full ``get_shuffle_partitions`` count before a step that multiplies rows.

    Spark sizes tasks by input bytes, so it would otherwise expand a small table in a single task.
    """
    return df.repartition(get_shuffle_partitions(df), *partition_cols)
