"""Price analysis queries: cheapest fares, price changes and seller coverage."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.forecasts import forecast_prices
from farelake.operators import changes, forecasts, predictions, prices, sellers
from farelake.sources.tables import read_table


def cheapest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum fare per trip and snapshot date."""
    return prices.cheapest_daily(read_table(spark, data_dir, "fares"))


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each trip's minimum fare between observations."""
    return prices.price_moves(read_table(spark, data_dir, "fares"))


def cheapest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cheapest economy fares by variant: nonstop, at most 18 hours per leg, and unrestricted."""
    return prices.cheapest_variants(read_table(spark, data_dir, "fares"))


def cheapest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest travel date pairs per route in the latest snapshot."""
    return prices.cheapest_trips(read_table(spark, data_dir, "fares"))


def cheapest_all_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty cheapest fares in the latest snapshot, including bag fees."""
    return prices.cheapest_all_in(read_table(spark, data_dir, "fares"))


def current_cheapest_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trip's USD price history from the latest runs only, with the cheapest site and running minimum."""
    return prices.build_usd_price_history(
        read_table(spark, data_dir, "fares"), read_table(spark, data_dir, "fx_rates")
    )


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route prices by days before departure, relative to each trip's minimum price."""
    return prices.booking_curve(read_table(spark, data_dir, "fares"))


def search_weekday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate day-over-day price changes by site and search weekday."""
    return prices.search_weekday_effect(read_table(spark, data_dir, "fares"))


def prediction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare changes in the week after each type of price prediction."""
    return predictions.prediction_score(read_table(spark, data_dir, "fares"))


def prediction_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each site's price predictions after one week."""
    return predictions.prediction_hit_rates(read_table(spark, data_dir, "fares"))


def itinerary_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each itinerary's listing count, price spread and cheapest seller."""
    return sellers.get_cheapest_sellers(read_table(spark, data_dir, "fares"))


def itinerary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect itineraries added, removed or repriced between consecutive snapshots of each search."""
    return changes.itinerary_changes(
        read_table(spark, data_dir, "fares"), read_table(spark, data_dir, "fx_rates")
    )


def cross_source_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise price gaps between sites per route, to assess whether one can substitute for another."""
    return sellers.compute_site_price_gaps(read_table(spark, data_dir, "fares"))


def airline_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of a route's airlines are available or missing on each site."""
    return sellers.compute_airline_coverage(read_table(spark, data_dir, "fares"))


def learned_price_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict last week's fares using a model trained on earlier weeks, with buy-or-wait advice."""
    return forecast_prices(read_table(spark, data_dir, "fares")).table.drop(
        "baseline", "examples"
    )


def learned_price_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast prices one week ahead for the latest snapshot's searches, with buy-or-wait advice."""
    return forecasts.generate_price_advice(read_table(spark, data_dir, "fares"))
