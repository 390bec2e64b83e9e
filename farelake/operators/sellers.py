"""Compare the sellers and sites that offer the same trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.text import null_if_empty
from farelake.operators.prices import get_min_price_by, min_price_where
from farelake.operators.quantiles import build_histogram, quantile, sum_frequency_where
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY, ROUTE_DAY_KEY, TRIP_KEY


def get_cheapest_sellers(fares: DataFrame) -> DataFrame:
    """Return the listing count, price range and cheapest named seller per itinerary and day."""
    group_key = ["snapshot_date", *ITINERARY_KEY]
    seller_stats = fares.groupBy(
        *group_key, null_if_empty(F.col("booking_provider")).alias("seller")
    ).agg(
        F.count("*").alias("listings"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    min_price, seller = F.col("low"), F.col("seller")
    best_offer = F.min(
        F.when(min_price.isNotNull(), F.struct(min_price, seller.isNull(), seller))
    )
    return seller_stats.groupBy(*group_key).agg(
        F.sum("listings").alias("listings"),
        F.count(seller).alias("sellers"),
        F.min(min_price).alias("cheapest"),
        F.max("high").alias("dearest"),
        best_offer["seller"].alias("best_seller"),
    )


def compute_site_price_gaps(fares: DataFrame) -> DataFrame:
    """Compare the cheapest USD fares per route and site pair, for trips both sites priced on the same day.

    A gap is ``site_b``'s price minus ``site_a``'s. Fares are aggregated to one price per site before the
    self-join, so the rows per trip are bounded by the number of sites, regardless of the number of fares.
    """
    join_key = ["snapshot_date", *TRIP_KEY]
    prices = get_min_price_by(
        fares.filter((F.col("currency") == "USD") & F.col("price").isNotNull()),
        ROUTE_DAY_KEY,
    )
    prices_a, prices_b = (
        prices.withColumnsRenamed({"site": f"site_{side}", "cheapest": f"price_{side}"})
        for side in "ab"
    )
    gaps = (
        prices_a.join(prices_b, join_key)
        .filter(F.col("site_a") < F.col("site_b"))
        .withColumn("gap", F.col("price_b") - F.col("price_a"))
    )
    group_key = [*ROUTE_KEY, "site_a", "site_b"]
    gap = F.col("gap")
    return (
        build_histogram(gaps, group_key, "gap")
        .groupBy(*group_key)
        .agg(
            F.sum("times").alias("comparisons"),
            sum_frequency_where(gap > 0).alias("a_cheaper"),
            sum_frequency_where(gap < 0).alias("b_cheaper"),
            quantile("gap", 0.5).alias("median_gap"),
            F.max(F.abs(gap)).alias("max_abs_gap"),
        )
    )


def compute_airline_coverage(fares: DataFrame) -> DataFrame:
    """Report which airlines each site sells on each route, with the lowest USD fare.

    ``trip_days`` is 0 where a site lacks an airline that another site has.
    """
    route_airline_key = [*ROUTE_KEY, "outbound_airline"]
    site_stats = (
        fares.groupBy(*ROUTE_DAY_KEY, "outbound_airline")
        .agg(min_price_where(F.col("currency") == "USD").alias("cheapest"))
        .groupBy(*route_airline_key, "site")
        .agg(
            F.struct(
                F.count("*").alias("trip_days"), F.min("cheapest").alias("cheapest")
            ).alias("sales")
        )
    )
    # After this aggregation, a route has one row per airline, each with at most one map entry per site.
    airline_stats = site_stats.groupBy(*route_airline_key).agg(
        F.map_from_entries(F.collect_list(F.struct("site", "sales"))).alias("by_site"),
        F.min("sales.cheapest").alias("market_cheapest"),
    )
    site_lists = F.collect_set(F.array_sort(F.map_keys("by_site"))).over(
        Window.partitionBy(*ROUTE_KEY)
    )
    site_entry = F.col("by_site")[F.col("site")]
    return (
        airline_stats.withColumn("sites", F.array_distinct(F.flatten(site_lists)))
        .filter(F.col("outbound_airline").isNotNull())
        .withColumn("site", F.explode("sites"))
        .select(
            *route_airline_key,
            "site",
            F.coalesce(site_entry["trip_days"], F.lit(0)).alias("trip_days"),
            site_entry["cheapest"].alias("cheapest"),
            "market_cheapest",
        )
    )
