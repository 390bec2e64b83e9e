"""Forecasts of next week's fares and of search durations, trained on historical data.

``backtest_price_forecast`` and ``predict_search_durations`` hold out the last week. They train only on earlier
data and return holdout predictions alongside the actual values, so their error is out of sample.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.money import is_plausible
from farelake.operators.budget import DEFAULT_SECONDS, get_default_cost
from farelake.operators.days import (
    build_date_range_window,
    get_latest_snapshot_date,
    filter_latest_snapshot,
)
from farelake.operators.joins import lookup_join
from farelake.operators.predictions import FALL_PREDICTIONS, RISE_PREDICTIONS
from farelake.operators.records import deduplicate_by_seq
from farelake.schemas import ROUTE_KEY, ROUTE_DAY_KEY, SEARCH_KEY, TRIP_KEY
from farelake.vocabulary import SUCCESSFUL_OUTCOMES
from farelake.workspace import materialise

HOLDOUT_DAYS = 7
# Clip log ratios to this magnitude so that outliers such as mistake fares cannot skew the least-squares fit.
MAX_ABS_LOG_RATIO = 0.7
# Number of training examples at which the data and the baseline are weighted equally.
PRIOR_EXAMPLES = 20
MIN_VARIANCE = 1e-6
# Number of searches at which a route's duration ratio gets half weight.
ROUTE_PRIOR_SEARCHES = 50
PREDICTION_FEATURES = {
    f"called_{prediction}": prediction
    for prediction in RISE_PREDICTIONS + FALL_PREDICTIONS
}


def _clip_log_ratio(log_ratio: Column) -> Column:
    return F.greatest(
        F.least(F.coalesce(log_ratio, F.lit(0.0)), F.lit(MAX_ABS_LOG_RATIO)),
        F.lit(-MAX_ABS_LOG_RATIO),
    )


def _build_price_features() -> dict[str, Column]:
    """Build the price model's features for a route-day. No window reads future dates, which avoids leakage."""
    log_price = F.log("price_now")
    days_out = F.greatest(F.datediff("depart_date", "snapshot_date"), F.lit(1))
    history_window = Window.partitionBy(*SEARCH_KEY).orderBy(
        F.unix_date("snapshot_date")
    )
    cross_site_window = Window.partitionBy(*TRIP_KEY, "snapshot_date")
    return {
        "log_days_out": F.log(days_out),
        "last_month": F.greatest(1 - days_out / 30, F.lit(0.0)),
        "above_own_average": _clip_log_ratio(
            log_price - F.avg(log_price).over(history_window)
        ),
        "above_other_sites": _clip_log_ratio(
            log_price - F.avg(log_price).over(cross_site_window)
        ),
        "called_change": _clip_log_ratio(F.col("called_change") / F.col("price_now")),
    }


def _build_route_day_features(fares: DataFrame, horizon_days: int) -> DataFrame:
    """Return each route-day's cheapest USD fare with its features and, if known, its price ``horizon_days`` later."""
    prediction_equals = F.col("price_prediction").eqNullSafe
    return materialise(
        fares.filter((F.col("currency") == "USD") & is_plausible(F.col("price")))
        .groupBy(*ROUTE_DAY_KEY)
        .agg(
            F.min("price").alias("price_now"),
            F.max("price_prediction_change").alias("called_change"),
            *(
                F.max(prediction_equals(prediction).cast("double")).alias(name)
                for name, prediction in PREDICTION_FEATURES.items()
            ),
        )
        .repartition(*TRIP_KEY)
        .withColumns(
            {
                **_build_price_features(),
                "price_later": F.min("price_now").over(
                    build_date_range_window(SEARCH_KEY, horizon_days)
                ),
            }
        )
    )


def _fit_price_model(examples: DataFrame) -> dict[str, Column]:
    """Fit on route-days with a later price and return ``predicted``, ``advice``, ``baseline`` and ``examples`` columns.

    A ridge regression predicts the log price ratio from the time to departure, the site's own prediction, and
    the price relative to its history and to other sites. It is shrunk toward the baseline (the median ratio) by a
    fixed number of pseudo-observations, so it suits both short and long histories. Means and covariances are
    computed in a single pass, and only aggregates are collected to the driver.
    """
    current_price = F.col("price_now")
    price_ratio = F.col("price_later") / current_price
    columns = [*PREDICTION_FEATURES, *_build_price_features(), "label"]
    count, median_ratio, means, covariances = (
        examples.withColumn("label", _clip_log_ratio(F.log(price_ratio)))
        .agg(
            F.count("*"),
            F.coalesce(F.percentile_approx(price_ratio, 0.5), F.lit(1.0)),
            F.array(*map(F.avg, columns)),
            F.array(
                *(
                    F.covar_pop(*sorted([col_a, col_b]))
                    for col_a in columns
                    for col_b in columns
                )
            ),
        )
        .first()
    )
    means = np.nan_to_num(np.array(means, float))
    covariances = np.nan_to_num(np.array(covariances, float)).reshape(len(columns), -1)
    penalty = np.diag(
        PRIOR_EXAMPLES * np.maximum(covariances.diagonal()[:-1], MIN_VARIANCE)
    )
    weights = np.linalg.solve(
        count * covariances[:-1, :-1] + penalty, count * covariances[:-1, -1]
    )
    smoothed_mean = (count * means[-1] + PRIOR_EXAMPLES * np.log(median_ratio)) / (
        count + PRIOR_EXAMPLES
    )

    terms = (F.col(name) * weight for name, weight in zip(columns, weights.tolist()))
    predicted = current_price * F.exp(
        _clip_log_ratio(sum(terms, F.lit(float(smoothed_mean - weights @ means[:-1]))))
    )
    return {
        "predicted": predicted,
        "advice": F.when(predicted > current_price, "BUY").otherwise("WAIT"),
        "baseline": current_price * median_ratio,
        "examples": F.lit(count).cast("bigint"),
    }


def backtest_price_forecast(
    fares: DataFrame, horizon_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Hold out and predict the route-days whose price ``horizon_days`` later falls in the last ``horizon_days`` days."""
    examples = _build_route_day_features(fares, horizon_days).dropna(
        subset="price_later"
    )
    latest_date = fares.agg(F.max("snapshot_date")).first()[0]
    is_holdout = F.datediff(F.lit(latest_date), "snapshot_date") < 2 * horizon_days
    prediction_cols = _fit_price_model(examples.filter(~is_holdout))
    return (
        examples.filter(is_holdout)
        .withColumns(prediction_cols)
        .select(*ROUTE_DAY_KEY, "price_now", "price_later", *prediction_cols)
    )


def generate_price_advice(
    fares: DataFrame, horizon_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on the full history and return buy or wait advice for the searches in the latest priced snapshot.

    ``examples`` is the number of training examples. If there are none, the advice is null.
    """
    route_days = _build_route_day_features(fares, horizon_days)
    prediction_cols = _fit_price_model(route_days.dropna(subset="price_later"))
    advice = F.when(F.col("examples") > 0, F.col("advice")).alias("advice")
    predictions = filter_latest_snapshot(route_days).withColumns(prediction_cols)
    return predictions.select(
        *ROUTE_DAY_KEY, "price_now", "predicted", advice, "examples"
    )


def compute_price_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of ``backtest_price_forecast`` and of its baseline."""
    return predictions.agg(
        F.count("*").alias("held_out"),
        F.max("examples").alias("examples"),
        F.avg(F.abs(F.log(F.col("predicted") / F.col("price_later")))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.log(F.col("baseline") / F.col("price_later")))).alias(
            "baseline_error"
        ),
    )


def predict_search_durations(
    records: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict the duration of each successful search in the last ``holdout_days`` days, using only earlier data.

    The estimate is the median duration per site and nonstop setting, scaled by the route's duration relative to
    that median. Medians are used because occasional retries take many times longer. Routes with few searches are
    scaled less, unseen routes are not scaled, and unseen sites fall back to the median across all sites.
    """
    site_key = ["site", "nonstop_only"]
    is_holdout = (
        F.datediff(get_latest_snapshot_date(records), "snapshot_date") < holdout_days
    ).alias("held_out")
    successful = records.filter(F.col("outcome").isin(*SUCCESSFUL_OUTCOMES))
    durations = materialise(
        deduplicate_by_seq(successful, *site_key, *ROUTE_KEY, "seconds", is_holdout)
    )
    training = durations.filter(~F.col("held_out"))

    median = F.percentile_approx("seconds", 0.5)
    with_site_median = lookup_join(
        durations,
        training.groupBy(*site_key).agg(median.alias("site_seconds")),
        site_key,
        "left",
    )
    duration_ratio = F.percentile_approx(F.try_divide("seconds", "site_seconds"), 0.5)
    route_weight = F.count("*") / (F.count("*") + ROUTE_PRIOR_SEARCHES)
    route_factors = (
        with_site_median.filter(~F.col("held_out"))
        .groupBy(*ROUTE_KEY)
        .agg((1 + route_weight * (duration_ratio - 1)).alias("route_pace"))
    )
    global_medians = training.groupBy("nonstop_only").agg(median.alias("usual_seconds"))
    with_route_factor = lookup_join(
        with_site_median.filter("held_out"), route_factors, ROUTE_KEY, "left"
    )

    default_seconds = get_default_cost(DEFAULT_SECONDS)
    estimate = F.coalesce(
        "site_seconds", "usual_seconds", default_seconds
    ) * F.coalesce("route_pace", F.lit(1.0))
    return lookup_join(
        with_route_factor, global_medians, ["nonstop_only"], "left"
    ).select(
        "seq",
        "seconds",
        default_seconds.alias("default_seconds"),
        F.greatest(estimate, F.lit(0.0)).alias("predicted_seconds"),
    )


def compute_duration_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of ``predict_search_durations`` and of the fixed defaults."""
    return predictions.agg(
        F.count("*").alias("held_out"),
        F.avg(F.abs(F.col("predicted_seconds") - F.col("seconds"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("default_seconds") - F.col("seconds"))).alias(
            "baseline_error"
        ),
    )
