"""Queries over historical data for tuning the search schedule."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import tuning
from farelake.sources.tables import read_schedule, read_table


def failures_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by search position within a shard, to tune the shard size."""
    return tuning.failures_by_position(read_table(spark, data_dir, "search_records"))


def refusals_by_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refusal rate by a connection's daily search count, to tune the daily limit."""
    return tuning.refusals_by_daily_load(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_log")
    )


def volatility_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare volatility between observations per tier, to tune each tier's search interval."""
    return tuning.volatility_by_tier(
        read_schedule(spark, data_dir), read_table(spark, data_dir, "fares")
    )


def date_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute savings per route from nearby departure or return dates, to tune each tier's date grid."""
    return tuning.date_shift_savings(
        read_schedule(spark, data_dir), read_table(spark, data_dir, "fares")
    )
