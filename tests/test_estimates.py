"""Tests that approximate aggregates stay within error bounds and forecasts beat their baselines on held-out days."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from farelake.jobs.forecasts import forecast_prices, forecast_search_seconds
from farelake.operators.forecasts import (
    generate_price_advice,
    backtest_price_forecast,
    predict_search_durations,
)
from farelake.operators.inventory import estimate_distinct_counts
from farelake.plans import render_sql
from farelake.plans.operations import approx_latency
from farelake.plans.quality import approx_snapshot_counts
from farelake.schemas import FARES, ROUTE_DAY_KEY, SEARCH_RECORDS
from farelake.sources.tables import read_table
from tests.builders import DAY, NOON, make_fare, make_df, search_record
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def large(data_root):
    return data_root / "sf0.1"


def after_cutoff(df):
    return F.col("snapshot_date") > df.agg(F.max("snapshot_date")).first()[
        0
    ] - timedelta(7)


def test_distinct_estimates_are_within_five_percent(spark, large):
    trip_key = "origin, destination, depart_date, return_date"
    _, exact_counts = run_sql(
        large,
        f"""SELECT snapshot_date, count(*), count(DISTINCT (site, {trip_key})), count(DISTINCT ({trip_key})),
                   count(DISTINCT ({trip_key}, outbound_depart, return_depart, outbound_airline))
            FROM fares GROUP BY ROLLUP (snapshot_date)""",
    )
    estimates = {
        day: counts
        for day, *counts in approx_snapshot_counts(spark, str(large)).collect()
    }
    assert len(estimates) == len(exact_counts)
    for day, row_count, *distinct_counts in exact_counts:
        assert estimates[day][0] == row_count
        assert estimates[day][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, large):
    fares_df = read_table(spark, str(large), "fares")
    actual_df = estimate_distinct_counts(fares_df.union(fares_df).repartition(5)).drop(
        "row_count"
    )
    assert_same_rows(
        actual_df, collect_rows(estimate_distinct_counts(fares_df).drop("row_count"))
    )


def test_distinct_estimates_distinguish_nulls_in_different_columns(spark):
    rows = [
        make_fare(outbound_depart=NOON),
        make_fare(return_depart=NOON),
        make_fare(),
        make_fare(),
    ]
    assert (
        estimate_distinct_counts(make_df(spark, rows, FARES)).first().itineraries == 3
    )
    assert estimate_distinct_counts(make_df(spark, [], FARES)).collect() == [
        (None, 0, 0, 0, 0)
    ]


def test_latency_quantile_rank_error_is_within_one_percent(spark, large):
    _, groups = run_sql(
        large,
        f"""SELECT site, snapshot_date, list(first_page_seconds ORDER BY first_page_seconds)
            FROM ({render_sql("distinct_records")}) WHERE first_page_seconds IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (site, day): metrics
        for site, day, *metrics in approx_latency(spark, str(large)).collect()
    }
    assert len(estimates) == len(groups)
    for site, day, latencies in groups:
        count, *quantiles = estimates[site, day]
        assert count == len(latencies)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            lower = max(math.floor((probability - 0.01) * count) - 1, 0)
            upper = math.ceil((probability + 0.01) * count)
            assert value in latencies[lower : upper + 1]


def test_price_forecast_beats_median_ratio_baseline(spark, large):
    result = forecast_prices(read_table(spark, str(large), "fares"))
    _, expected_rows = run_sql(
        large,
        f"""WITH prices AS ({render_sql("dollar_prices")})
            SELECT earlier.*, later.price
            FROM prices AS earlier JOIN prices AS later USING (site, origin, destination, depart_date, return_date)
            WHERE later.snapshot_date = earlier.snapshot_date + 7
              AND later.snapshot_date > (SELECT max(snapshot_date) - 7 FROM fares)""",
    )
    assert_same_rows(
        result.table.select(*ROUTE_DAY_KEY, "price_now", "price_later"), expected_rows
    )
    assert result.report["model_error"] < 0.9 * result.report["baseline_error"]


def test_prices_after_cutoff_do_not_leak_into_forecast(spark, data_root):
    fares_df = read_table(spark, str(data_root / "sf0.01"), "fares")
    price = F.col("price")
    modified_df = fares_df.withColumn(
        "price",
        F.when(after_cutoff(fares_df) & price.between(20, 20000), 777.0).otherwise(
            price
        ),
    )
    columns = [*ROUTE_DAY_KEY, "predicted", "advice"]
    assert_same_rows(
        backtest_price_forecast(modified_df).select(*columns),
        collect_rows(backtest_price_forecast(fares_df).select(*columns)),
    )


def test_price_advice_at_cutoff_matches_backtest(spark, data_root):
    fares_df = read_table(spark, str(data_root / "sf0.01"), "fares")
    advice_df = generate_price_advice(fares_df.filter(~after_cutoff(fares_df)))
    backtest_df = (
        backtest_price_forecast(fares_df)
        .join(advice_df, ROUTE_DAY_KEY, "left_semi")
        .select(*advice_df.columns)
    )
    assert not backtest_df.isEmpty()
    assert_same_rows(
        advice_df.join(backtest_df, ROUTE_DAY_KEY, "left_semi"),
        collect_rows(backtest_df),
    )
    assert generate_price_advice(fares_df.limit(0)).isEmpty()


@pytest.mark.parametrize("days", [8, 40])
def test_short_or_constant_history_predicts_no_change(spark, days):
    constant_price_df = make_df(
        spark,
        [make_fare(snapshot_date=DAY + timedelta(day)) for day in range(days)],
        FARES,
    )
    predictions = [
        row.predicted for row in backtest_price_forecast(constant_price_df).collect()
    ]
    assert predictions and predictions == pytest.approx([100] * len(predictions))


@pytest.mark.parametrize("examples", [0, 1, 9, 10, 60])
def test_price_advice_handles_any_training_size_and_reports_example_count(
    spark, examples
):
    days = range(examples + 7)
    rising_fares = [
        make_fare(snapshot_date=DAY - timedelta(day), price=100 * 1.01**-day)
        for day in days
    ]
    (row,) = generate_price_advice(make_df(spark, rising_fares, FARES)).collect()
    assert (row.examples, row.advice) == (examples, "BUY" if examples else None)
    assert row.predicted == pytest.approx(100 * 1.01**7 if examples else 100)


def test_duration_forecast_beats_defaults_without_data_leakage(spark, data_root):
    records_df = read_table(spark, str(data_root / "sf0.01"), "search_records")
    result = forecast_search_seconds(records_df)
    assert result.report["model_error"] <= 0.6 * result.report["baseline_error"]

    modified_df = records_df.withColumn(
        "seconds", F.when(after_cutoff(records_df), 1e6).otherwise(F.col("seconds"))
    )
    assert_same_rows(
        predict_search_durations(modified_df).drop("seconds"),
        collect_rows(result.table.drop("seconds")),
    )


def test_duration_forecast_uses_fallbacks_for_unseen_routes_and_sites(spark):
    holdout_fields = {"snapshot_date": DAY + timedelta(7)}
    unseen_records = [
        search_record(2, origin="NEW", **holdout_fields),
        search_record(3, site="new", **holdout_fields),
        search_record(4, nonstop_only=True, **holdout_fields),
    ]
    predictions_df = predict_search_durations(
        make_df(
            spark, [search_record(1, seconds=12.0), *unseen_records], SEARCH_RECORDS
        )
    )
    assert dict(predictions_df.select("seq", "predicted_seconds").collect()) == {
        2: 12,
        3: 12,
        4: 30,
    }


def test_forecasts_handle_empty_input(spark):
    assert forecast_prices(make_df(spark, [], FARES)).report["held_out"] == 0
    assert (
        forecast_search_seconds(make_df(spark, [], SEARCH_RECORDS)).report["held_out"]
        == 0
    )
