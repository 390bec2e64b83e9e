"""Evaluate the sites' price predictions against actual fare changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.days import build_date_range_window
from farelake.operators.prices import get_min_price_by
from farelake.operators.quantiles import build_histogram, quantile, sum_frequency_where
from farelake.schemas import ROUTE_DAY_KEY, SEARCH_KEY, TRAVEL_DATES

RISE_PREDICTIONS = ("BUY", "low")
FALL_PREDICTIONS = ("WAIT", "high")


def prediction_score(fares: DataFrame, days: int = 7) -> DataFrame:
    """Compute the average change in the cheapest fare over the following ``days``, per prediction type.

    Fares are grouped by travel dates across routes and sites. Each group takes its cheapest fare's prediction.
    """
    daily_key = ["snapshot_date", *TRAVEL_DATES]
    price = F.col("cheapest")
    per_prediction_df = get_min_price_by(
        fares.filter(F.col("price_prediction").isNotNull()),
        [*daily_key, "price_prediction"],
    )
    cheapest_fare = F.min(F.struct(price.isNull(), price, "price_prediction"))
    daily_df = per_prediction_df.groupBy(*daily_key).agg(
        cheapest_fare["price_prediction"].alias("called"),
        F.min(price).alias("cheapest"),
    )
    lookahead_window = build_date_range_window(TRAVEL_DATES, days)
    return (
        daily_df.withColumns(
            {
                "seen_later": F.count("*").over(lookahead_window) > 0,
                "move": F.min(price).over(lookahead_window) - price,
            }
        )
        .filter("seen_later")
        .groupBy("called")
        .agg(F.count("*").alias("calls"), F.avg("move").alias("avg_move_after"))
    )


def prediction_hit_rates(fares: DataFrame, days: int = 7) -> DataFrame:
    """Compute how often the same search's price was higher or lower exactly ``days`` later, per site and prediction."""
    price = F.col("cheapest")
    price_change = F.col("move")
    prediction = F.col("called")
    # Group by prediction first so the full scan uses a hash aggregate; min() on a string needs a sort aggregate.
    route_days_df = (
        get_min_price_by(fares, [*ROUTE_DAY_KEY, "price_prediction"])
        .repartition(*SEARCH_KEY)
        .groupBy(*ROUTE_DAY_KEY)
        .agg(F.min(price).alias("cheapest"), F.min("price_prediction").alias("called"))
    )
    changes_df = route_days_df.withColumn(
        "move", F.min(price).over(build_date_range_window(SEARCH_KEY, days)) - price
    )
    scores_df = (
        build_histogram(
            changes_df.dropna(subset=["called", "move"]), ["site", "called"], "move"
        )
        .groupBy("site", "called")
        .agg(
            F.sum("times").alias("calls"),
            sum_frequency_where(price_change > 0).alias("rose"),
            sum_frequency_where(price_change < 0).alias("fell"),
            sum_frequency_where(price_change == 0).alias("unchanged"),
            quantile("move", 0.5).alias("median_move"),
        )
    )
    hits = F.when(prediction.isin(*RISE_PREDICTIONS), F.col("rose")).when(
        prediction.isin(*FALL_PREDICTIONS), F.col("fell")
    )
    return scores_df.withColumn("hit_rate", hits / F.col("calls"))
