"""Filters and windows over snapshot dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Collect the distinct non-null dates in ascending order. The result size is bounded by the date range."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def filter_snapshot_dates(df: DataFrame, dates: list[date]) -> DataFrame:
    """Filter to the given snapshot dates. The predicate is pushed down, so the scan skips all other dates."""
    return df.filter(F.col("snapshot_date").isin(dates))


def get_latest_snapshot_date(df: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery, which Spark also uses for partition pruning."""
    return df.select(F.max("snapshot_date")).scalar()


def filter_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return df.filter(F.col("snapshot_date") == get_latest_snapshot_date(df))


def build_date_range_window(
    partition_cols: list[str], start: int, end: int | None = None
) -> WindowSpec:
    """Build a range window from ``start`` to ``end`` calendar days after each row (negative offsets look back).

    Intended for tables with one row per partition key and day, where the date range bounds the window size.
    """
    date_window = Window.partitionBy(*partition_cols).orderBy(
        F.unix_date("snapshot_date")
    )
    return date_window.rangeBetween(start, start if end is None else end)
