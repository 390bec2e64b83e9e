"""Jobs that fit the price and search duration forecasts and compare their holdout error with a baseline."""

from pyspark.sql import DataFrame

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.forecasts import (
    compute_price_forecast_errors,
    backtest_price_forecast,
    predict_search_durations,
    compute_duration_errors,
)
from farelake.workspace import materialise


def forecast_prices(fares: DataFrame) -> JobResult:
    """Backtest the price forecast on the last week of fares, training on earlier weeks."""
    predictions = backtest_price_forecast(fares)
    return finish_job(
        "price outlook",
        predictions,
        **compute_price_forecast_errors(predictions).first().asDict()
    )


def forecast_search_seconds(records: DataFrame) -> JobResult:
    """Backtest the search duration forecast on the last week of records, training on earlier weeks."""
    predictions = materialise(predict_search_durations(records))
    return finish_job(
        "search seconds",
        predictions,
        **compute_duration_errors(predictions).first().asDict()
    )
