"""Exact ranks and quantiles from a distributed histogram.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory. These
functions don't, so they also handle skewed groups, such as a day or site that makes up much of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import lookup_join
from farelake.operators.ordering import (
    BLOCK_COLUMN,
    assign_value_blocks,
    with_preceding_aggregates,
)


def build_histogram(df: DataFrame, group_by: list[str], value_column: str) -> DataFrame:
    """Build a histogram with one row per group and distinct value.

    ``times`` is the value's frequency, ``below`` the number of lower values in the group, and
    ``size`` the group's value count. Null gets its own row, which sorts last and has a frequency of 0.
    """
    counts_df = df.groupBy(*group_by, value_column).agg(
        F.count(value_column).alias("times")
    )
    frequency = F.col("times")
    histogram_df = with_preceding_aggregates(
        assign_value_blocks(counts_df, value_column),
        group_by,
        [value_column],
        sums={"below": frequency},
        totals={"size": frequency},
    )
    return histogram_df.drop(BLOCK_COLUMN)


def quantile(value_column: str, probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile over ``build_histogram`` rows."""
    position = (F.col("size") - 1) * probability
    first_index = F.col("below")
    last_index = F.col("below") + F.col("times") - 1

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(index.between(first_index, last_index), F.col(value_column))
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def sum_frequency_where(condition: Column) -> Column:
    """Return an aggregate expression for the total frequency of ``build_histogram`` rows matching ``condition``."""
    return F.sum(F.when(condition, F.col("times")).otherwise(0))


def with_rank(df: DataFrame, value_column: str, rank_column: str) -> DataFrame:
    """Add a rank column: 1 plus the number of rows with a lower value. Nulls rank last."""
    ranks_df = build_histogram(df, [], value_column).select(
        value_column, (F.col("below") + 1).alias(rank_column)
    )
    return lookup_join(df, ranks_df, [value_column], nulls_match=True)
