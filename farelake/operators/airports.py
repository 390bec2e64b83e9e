"""Operators for resolving metro codes to airports.

A metro code resolves to the airports in its metro area. Any other code resolves to itself.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.operators.prices import min_price_where
from farelake.schemas import ROUTE_KEY

# Maps each round-trip endpoint to the route column it should match.
ENDPOINT_TO_ROUTE_COLUMN = {
    "outbound_from": "origin",
    "outbound_to": "destination",
    "return_from": "destination",
    "return_to": "origin",
}


def with_route_airports(df: DataFrame, metro_airports: DataFrame) -> DataFrame:
    """Add the ``origin_airports`` and ``destination_airports`` array columns."""
    metros = metro_airports.groupBy("metro").agg(
        F.sort_array(F.collect_set("airport")).alias("airports")
    )
    for route_col in ROUTE_KEY:
        df = (
            df.join(metros.withColumnRenamed("metro", route_col), route_col, "left")
            .withColumn(
                f"{route_col}_airports", F.coalesce("airports", F.array(route_col))
            )
            .drop("airports")
        )
    return df


def is_on_route() -> Column:
    """Check whether all endpoints are on the route. Requires the columns added by ``with_route_airports``.

    Evaluates to false if any endpoint is off route, otherwise to null if any endpoint is unknown.
    """
    return reduce(
        and_,
        (
            F.array_contains(f"{route_col}_airports", F.col(endpoint))
            for endpoint, route_col in ENDPOINT_TO_ROUTE_COLUMN.items()
        ),
    )


def expand_airport_pairs(routes: DataFrame, metro_airports: DataFrame) -> DataFrame:
    """Explode each route into its airport pairs, for sites that do not support metro codes.

    ``requests`` is the cost of one search of the route, at one request per pair.
    """
    return (
        with_route_airports(routes, metro_airports)
        .withColumn(
            "requests", F.size("origin_airports") * F.size("destination_airports")
        )
        .withColumn("from_airport", F.explode("origin_airports"))
        .withColumn("to_airport", F.explode("destination_airports"))
        .select(
            "route_id", "from_airport", "to_airport", "site", *ROUTE_KEY, "requests"
        )
    )


def off_route_fares(fares: DataFrame, metro_airports: DataFrame) -> DataFrame:
    """Return on-route and off-route fare counts and minimum prices per site and route.

    A fare is off route if it uses an airport outside the searched origin or destination.
    """
    endpoint_stats = fares.groupBy("site", *ROUTE_KEY, *ENDPOINT_TO_ROUTE_COLUMN).agg(
        F.count("*").alias("rows"), F.min("price").alias("price")
    )
    on_route = F.col("stays")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        with_route_airports(endpoint_stats, metro_airports)
        .withColumn("stays", is_on_route())
        .groupBy("site", *ROUTE_KEY)
        .agg(
            count_rows_where(on_route).alias("on_route"),
            count_rows_where(~on_route).alias("off_route"),
            count_rows_where(on_route.isNull()).alias("unknown_ends"),
            min_price_where(on_route).alias("cheapest_on_route"),
            min_price_where(~on_route).alias("cheapest_off_route"),
        )
    )


def compute_metro_coverage(fares: DataFrame, metro_airports: DataFrame) -> DataFrame:
    """Count how often each airport of a searched metro code appears in the route's fares.

    Search results are sorted by price and truncated, so an expensive airport may never appear. Such an
    airport has a row count of 0 and needs a dedicated route to be tracked.
    """
    daily_stats = fares.groupBy(
        *ROUTE_KEY, "outbound_from", "outbound_to", "snapshot_date"
    ).agg(F.count("*").alias("rows"), F.min("price").alias("price"))
    sides = F.array(
        named_struct(
            side=F.lit("origin"), metro=F.col("origin"), flown=F.col("outbound_from")
        ),
        named_struct(
            side=F.lit("destination"),
            metro=F.col("destination"),
            flown=F.col("outbound_to"),
        ),
    )
    matches_airport = F.col("flown") == F.col("airport")
    matched_date = F.when(matches_airport, F.col("snapshot_date"))
    return (
        daily_stats.select(
            *ROUTE_KEY, "snapshot_date", "rows", "price", F.inline(sides)
        )
        .join(metro_airports, "metro")
        .groupBy(*ROUTE_KEY, "side", "airport")
        .agg(
            F.sum(F.when(matches_airport, F.col("rows")).otherwise(0)).alias(
                "row_count"
            ),
            F.count_distinct(matched_date).alias("days_seen"),
            F.max(matched_date).alias("last_seen"),
            min_price_where(matches_airport).alias("cheapest"),
        )
    )
