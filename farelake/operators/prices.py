"""Trip price aggregations and trends.

Many sellers list the same flights, so averaging fare rows would weight each flight by its number of resellers.
Every query here therefore starts from a minimum price, which also reduces the data before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.money import all_in_price, convert_currency, is_plausible
from farelake.operators.currency import with_euro_rate
from farelake.operators.days import build_date_range_window, filter_latest_snapshot
from farelake.schemas import (
    ROUTE_KEY,
    ROUTE_DAY_KEY,
    SEARCH_KEY,
    SEARCH_RUN_KEY,
    TRAVEL_DATES,
    TRIP_KEY,
)


def is_nonstop() -> Column:
    """Return whether both legs of a fare are known to have no stops."""
    return (F.col("outbound_stops") == 0) & (F.col("return_stops") == 0)


def min_price_where(condition: Column) -> Column:
    """Return an aggregate expression for the minimum price of rows matching ``condition``."""
    return F.min(F.when(condition, F.col("price")))


def get_min_price_by(fares: DataFrame, group_by: list[str]) -> DataFrame:
    """Return the minimum price per group as ``cheapest``."""
    return fares.groupBy(*group_by).agg(F.min("price").alias("cheapest"))


def cheapest_daily(fares: DataFrame) -> DataFrame:
    """Return the minimum price per trip and snapshot date, across all sites and runs."""
    return get_min_price_by(fares, ["snapshot_date", *TRIP_KEY])


def dollar_prices(fares: DataFrame) -> DataFrame:
    """Return the minimum plausible price per route-day among fares priced in USD."""
    return get_min_price_by(
        fares.filter((F.col("currency") == "USD") & is_plausible(F.col("price"))),
        ROUTE_DAY_KEY,
    )


def price_moves(fares: DataFrame) -> DataFrame:
    """Compute the change in each trip's cheapest fare since its previous snapshot, regardless of the gap."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("snapshot_date")
    return cheapest_daily(fares).select(
        *TRIP_KEY,
        "snapshot_date",
        "cheapest",
        F.lag("snapshot_date").over(trip_window).alias("previous_date"),
        (F.col("cheapest") - F.lag("cheapest").over(trip_window)).alias("change"),
    )


def cheapest_variants(
    fares: DataFrame, cabin: str = "Economy", leg_hours: int = 18
) -> DataFrame:
    """Return a cabin's cheapest fares in the latest snapshot: nonstop, with no leg over ``leg_hours``, and overall.

    The result has one row per trip, plus an all-routes subtotal row (with a null route) per date pair.
    """
    max_minutes = leg_hours * 60
    within_limit = (F.col("outbound_duration_min") <= max_minutes) & (
        F.col("return_duration_min") <= max_minutes
    )
    variants = {
        "cheapest_nonstop": min_price_where(is_nonstop()),
        f"cheapest_under_{leg_hours}h": min_price_where(within_limit),
        "cheapest_any": F.min("price"),
    }
    latest_df = filter_latest_snapshot(fares).filter(F.col("cabin_class") == cabin)
    return latest_df.groupingSets([TRIP_KEY, TRAVEL_DATES], *TRIP_KEY).agg(
        *(price.alias(name) for name, price in variants.items())
    )


def cheapest_trips(fares: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cheapest date pairs per route in the latest snapshot."""
    rank_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        F.asc_nulls_last("cheapest"), *TRAVEL_DATES
    )
    ranked_df = get_min_price_by(filter_latest_snapshot(fares), TRIP_KEY).withColumn(
        "trip_rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("trip_rank") <= top_n).select(
        *ROUTE_KEY, "trip_rank", *TRAVEL_DATES, "cheapest"
    )


def cheapest_all_in(fares: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the latest snapshot's ``top_n`` cheapest route, departure date and airline groups, including bag fees."""
    group_by = [*ROUTE_KEY, "depart_date", "outbound_airline"]
    order_by = [F.asc_nulls_last(name) for name in ("all_in", *group_by)]
    min_prices_df = (
        filter_latest_snapshot(fares)
        .groupBy(*group_by)
        .agg(F.min(all_in_price()).alias("all_in"))
    )
    rank = F.row_number().over(Window.orderBy(*order_by))
    return (
        min_prices_df.orderBy(*order_by)
        .limit(top_n)
        .select(rank.alias("price_rank"), *group_by, "all_in")
    )


def build_usd_price_history(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a daily price history per trip with the cheapest fare in USD, its site and the running minimum.

    Only the latest run of each route-day is used. ``unconverted`` counts priced rows that have no USD price
    because the exchange rate is missing or the currency is unknown.
    """
    currency = F.col("currency")
    has_price = F.col("price").isNotNull()
    # Conversion preserves price order, so only each run's minimum EUR price needs converting.
    runs_df = fares.groupBy(*SEARCH_RUN_KEY).agg(
        min_price_where(currency == "USD").alias("dollars"),
        min_price_where(currency == "EUR").alias("euros"),
        F.count_if(has_price & (currency == "EUR")).alias("euro_rows"),
        F.count_if(has_price & ~currency.eqNullSafe("USD")).alias("foreign_rows"),
    )
    metric_columns = [name for name in runs_df.columns if name not in SEARCH_RUN_KEY]
    latest_runs_df = runs_df.groupBy(*ROUTE_DAY_KEY).agg(
        *(F.max_by(name, "snapshot_datetime").alias(name) for name in metric_columns)
    )
    # A trip now has one row per site and day, so a single shuffle by trip serves all downstream steps.
    with_rates_df = with_euro_rate(latest_runs_df, rates).repartition(*TRIP_KEY)

    rate, usd = F.col("usd_per_eur"), F.col("usd")
    daily_df = (
        with_rates_df.withColumn(
            "usd", F.least("dollars", convert_currency(F.col("euros"), rate))
        )
        .groupBy(*TRIP_KEY, "snapshot_date")
        .agg(
            F.min(usd).alias("cheapest_usd"),
            F.min(F.when(usd.isNotNull(), F.struct(usd, "site")))["site"].alias("site"),
            F.sum(
                F.col("foreign_rows")
                - F.when(rate.isNull(), 0).otherwise(F.col("euro_rows"))
            ).alias("unconverted"),
        )
    )
    running_window = Window.partitionBy(*TRIP_KEY).orderBy("snapshot_date")
    return daily_df.withColumn(
        "lowest_so_far", F.min("cheapest_usd").over(running_window)
    )


def booking_curve(fares: DataFrame) -> DataFrame:
    """Compare daily minimum prices with each trip's all-time low, by route and days before departure.

    A group has one observation per snapshot date and length of stay, regardless of the route's fare count,
    so Spark's built-in median is safe here.
    """
    observations_df = cheapest_daily(fares.filter(is_plausible(F.col("price"))))
    price = F.col("cheapest")
    all_time_low = F.col("low")
    return (
        observations_df.withColumn(
            "low", F.min(price).over(Window.partitionBy(*TRIP_KEY))
        )
        .groupBy(
            *ROUTE_KEY, F.datediff("depart_date", "snapshot_date").alias("days_out")
        )
        .agg(
            F.count("*").alias("observations"),
            F.median(price).alias("median_price"),
            F.avg(price / all_time_low).alias("avg_ratio"),
            F.count_if(price == all_time_low).alias("at_low"),
        )
    )


def search_weekday_effect(fares: DataFrame) -> DataFrame:
    """Summarise day-over-day changes in the cheapest USD fare by site and weekday of the later search (Monday is 0)."""
    price = F.col("cheapest")
    previous_price = F.col("day_before")
    return (
        dollar_prices(fares)
        .withColumn(
            "day_before", F.min(price).over(build_date_range_window(SEARCH_KEY, -1))
        )
        .filter(previous_price.isNotNull())
        .groupBy("site", F.weekday("snapshot_date").alias("weekday"))
        .agg(
            F.count("*").alias("moves"),
            F.count_if(price > previous_price).alias("rises"),
            F.count_if(price < previous_price).alias("falls"),
            F.avg(price / previous_price).alias("avg_ratio"),
        )
    )


def summarise_trip_prices(fares: DataFrame) -> DataFrame:
    """Return each priced trip's latest minimum price and all-time low. ``fares`` may be a streaming DataFrame."""
    latest_price = F.min(F.struct(-F.unix_date("snapshot_date"), "price"))["price"]
    lowest_fare = F.min(F.struct("price", "snapshot_date"))
    return (
        fares.filter(F.col("price").isNotNull())
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("latest_date"),
            latest_price.alias("latest_price"),
            lowest_fare["price"].alias("lowest_price"),
            lowest_fare["snapshot_date"].alias("lowest_date"),
            (latest_price == lowest_fare["price"]).alias("at_low"),
        )
    )
