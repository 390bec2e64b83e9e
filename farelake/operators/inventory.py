"""Summary statistics for the fare history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.hashing import fingerprint
from farelake.operators.prices import is_nonstop
from farelake.schemas import (
    ITINERARY_KEY,
    ROUTE_KEY,
    ROUTE_DAY_KEY,
    SEARCH_KEY,
    TRIP_KEY,
)

# Sketches retain 2**14 hashes. They are exact up to that cardinality, with about 0.8% error above it.
SKETCH_SIZE_LOG2 = 14


def summarise_snapshots(fares: DataFrame) -> DataFrame:
    """Return each snapshot's row count, distinct search, route and departure counts, and departure horizon."""
    searches = fares.groupBy(*ROUTE_DAY_KEY).agg(F.count("*").alias("rows"))
    daily_stats = searches.groupBy("snapshot_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("searches"),
        F.count_distinct(*ROUTE_KEY).alias("routes"),
        F.count_distinct("depart_date").alias("departures"),
        F.min("depart_date").alias("first_departure"),
        F.max("depart_date").alias("last_departure"),
    )
    return daily_stats.withColumn(
        "horizon_days", F.datediff("last_departure", "snapshot_date")
    )


def estimate_distinct_counts(fares: DataFrame) -> DataFrame:
    """Estimate distinct searches, trips and itineraries per snapshot and in total (null date).

    Only fixed-size theta sketches are shuffled, and the total is the union of the daily sketches. Estimates
    depend only on the set of values, not on ordering or duplicates.
    """
    keys = {"searches": SEARCH_KEY, "trips": TRIP_KEY, "itineraries": ITINERARY_KEY}
    hashed = fares.select(
        "snapshot_date", *(fingerprint(key).alias(name) for name, key in keys.items())
    )
    daily_sketches = hashed.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"),
        *(F.theta_sketch_agg(name, SKETCH_SIZE_LOG2).alias(name) for name in keys),
    )
    rollup_rows = daily_sketches.withColumn(
        "snapshot_date", F.explode(F.array("snapshot_date", F.lit(None)))
    )
    zero_total = fares.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("row_count")
    )
    return (
        rollup_rows.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, SKETCH_SIZE_LOG2)
                ).alias(name)
                for name in keys
            ),
        )
    )


def summarise_itineraries(fares: DataFrame) -> DataFrame:
    """Return one row with the number of listings per distinct itinerary and the share that are nonstop."""
    itineraries = fares.groupBy("snapshot_date", *ITINERARY_KEY).agg(
        F.count("*").alias("rows"), F.count_if(is_nonstop()).alias("nonstop")
    )
    row_count, nonstop_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("rows", "nonstop")
    )
    return itineraries.agg(
        row_count.alias("row_count"),
        F.count("*").alias("itineraries"),
        F.try_divide(row_count, F.count("*")).alias("rows_per_itinerary"),
        nonstop_count.alias("nonstop_rows"),
        F.try_divide(nonstop_count, row_count).alias("nonstop_share"),
    )


def top_cabins(fares: DataFrame, limit: int = 6) -> DataFrame:
    """Return the most common cabin labels, with missing values shown as ``(null)``."""
    sort_order = [F.desc("row_count"), F.asc("cabin")]
    cabin = F.coalesce("cabin_class", F.lit("(null)")).alias("cabin")
    top_cabins = (
        fares.groupBy(cabin)
        .agg(F.count("*").alias("row_count"))
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_cabins.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("cabin_rank"),
        "cabin",
        "row_count",
    )
