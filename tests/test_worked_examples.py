"""Query tests on small datasets with hand-computed results, covering ties, nulls and boundary values."""

import json
from datetime import date, timedelta

import pytest

from farelake.plans.catalog import QUERIES
from farelake.schemas import FARES
from tests.builders import (
    DAY,
    NOON,
    make_combo_body,
    make_fare,
    make_response,
    make_route,
    run,
    make_search,
    search_record,
    make_tier,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def make_fare_snapshot(offset: int, price: float | None, **overrides) -> dict:
    return make_fare(snapshot_date=day(offset), price=price, **overrides)


def make_run_log_row(run_id: str, **overrides) -> dict:
    return {"run_date": str(DAY), "run_id": run_id, "shard": "0/1", **overrides}


@pytest.fixture
def check(spark, tmp_path):
    def assert_result(
        query_name: str, columns: str, expected: list[tuple], session=spark, **tables
    ) -> None:
        result_df = QUERIES[query_name](
            session, write_tables(tmp_path / query_name, **tables)
        )
        assert_same_rows(result_df.select(columns.split()), expected)

    return assert_result


def test_price_changes_skip_missing_dates_but_not_null_prices(check):
    fares = [
        make_fare_snapshot(0, 100),
        make_fare_snapshot(0, 90, site="flat"),
        make_fare_snapshot(5, 95),
        make_fare_snapshot(6, None),
        make_fare_snapshot(7, 80),
    ]
    expected = [
        (90, None, None),
        (95, day(0), 5),
        (None, day(5), None),
        (80, day(6), None),
    ]
    check("price_moves", "cheapest previous_date change", expected, fares=fares)


def test_replace_snapshots_handles_duplicates_and_nulls(check, tmp_path):
    existing_fares = [make_fare(price=1)] * 3 + [
        make_fare(origin="CCC", price=2),
        make_fare(origin=None, price=3),
        make_fare(origin="", price=4),
    ]
    batch = [make_fare(price=5)] * 2 + [
        make_fare(origin="DDD", price=None),
        make_fare(origin=None, price=6),
    ]
    columns = "origin incoming row_count rows_replaced cheapest"
    expected_unaffected = [("CCC", False, 1, 0, 2), ("", False, 1, 0, 4)]
    expected_with_batch = [
        ("AAA", True, 2, 3, 5),
        ("DDD", True, 1, 0, None),
        (None, True, 2, 1, 3),
    ]
    expected_with_empty_batch = [("AAA", False, 3, 0, 1), (None, False, 1, 0, 3)]
    for incoming_fares, expected in (
        (batch, expected_with_batch),
        ([], expected_with_empty_batch),
    ):
        write_rows(
            tmp_path / "replace_snapshots" / "local_fares.parquet",
            incoming_fares,
            FARES,
        )
        check(
            "replace_snapshots",
            columns,
            expected_unaffected + expected,
            fares=existing_fares,
        )


def test_cheapest_trips_break_ties_by_date_and_rank_null_prices_last(check):
    fares = [make_fare_snapshot(1, 50, depart_date=day(20 - i)) for i in range(11)] + [
        make_fare_snapshot(0, 1)
    ]
    fares += [
        make_fare_snapshot(1, None, origin="CCC", depart_date=day(1)),
        make_fare_snapshot(1, 70, origin="CCC", depart_date=day(2)),
    ]
    expected = [("AAA", rank, day(9 + rank)) for rank in range(1, 11)] + [
        ("CCC", 1, day(2)),
        ("CCC", 2, day(1)),
    ]
    check("cheapest_trips", "origin trip_rank depart_date", expected, fares=fares)


def test_eighteen_hour_leg_duration_limit_is_inclusive(check):
    def make_economy_fare(price, return_stops, *durations_min, **overrides):
        legs = {
            "outbound_duration_min": durations_min[0],
            "return_duration_min": durations_min[1],
            "outbound_stops": 0,
        }
        return make_fare_snapshot(
            0,
            price,
            **{
                "cabin_class": "Economy",
                **legs,
                "return_stops": return_stops,
                **overrides,
            },
        )

    fares = [
        make_economy_fare(90, 0, 60, 60),
        make_economy_fare(80, 1, 1080, 1080),
        make_economy_fare(70, 1, 60, 1081),
        make_economy_fare(60, None, None, 60),
    ]
    fares += [
        make_economy_fare(1, 0, 60, 60, cabin_class="economy"),
        make_economy_fare(85, 0, 60, 60, origin="CCC"),
    ]
    expected = [("AAA", 90, 80, 60), ("CCC", 85, 85, 85), (None, 85, 80, 60)]
    check(
        "cheapest_variants",
        "origin cheapest_nonstop cheapest_under_18h cheapest_any",
        expected,
        fares=fares,
    )


def test_price_with_bags_includes_one_checked_bag_and_one_carry_on(check):
    fares = [
        make_fare_snapshot(
            0,
            60,
            outbound_airline="a",
            checked_bag_fee=30,
            carry_on_fee=10,
            second_checked_bag_fee=99,
        ),
        make_fare_snapshot(0, 100, outbound_airline="Z"),
        make_fare_snapshot(0, 100),
        make_fare_snapshot(0, None, outbound_airline="A", carry_on_fee=1),
    ]
    expected = [(1, "Z", 100), (2, "a", 100), (3, None, 100), (4, "A", None)]
    check(
        "cheapest_all_in", "price_rank outbound_airline all_in", expected, fares=fares
    )


def test_booking_curve_price_bounds_are_inclusive(check):
    longer_trip = {"return_date": date(2026, 4, 9)}
    fares = [
        make_fare_snapshot(0, 19.99),
        make_fare_snapshot(0, 20),
        make_fare_snapshot(0, 20),
        make_fare_snapshot(1, 30),
        make_fare_snapshot(1, 20000, **longer_trip),
        make_fare_snapshot(2, 20000.01),
    ]
    expected = [(32, 1, 20, 1, 1), (31, 2, 10015, 1.25, 1)]
    check(
        "booking_curve",
        "days_out observations median_price avg_ratio at_low",
        expected,
        fares=fares,
    )


def test_weekday_effect_uses_only_day_over_day_usd_changes(check):
    fares = [
        make_fare_snapshot(0, 100),
        make_fare_snapshot(1, 150),
        make_fare_snapshot(2, 50, currency="EUR"),
        make_fare_snapshot(3, 70),
        make_fare_snapshot(7, 100),
        make_fare_snapshot(8, 100),
    ]
    check(
        "search_weekday_effect",
        "weekday moves rises falls avg_ratio",
        [(1, 2, 1, 0, 1.25)],
        fares=fares,
    )


def test_predictions_are_scored_against_price_exactly_seven_days_later(check):
    def make_fare_with_prediction(offset, price, prediction, **overrides):
        return make_fare_snapshot(
            offset, price, price_prediction=prediction, **overrides
        )

    fares = [
        make_fare_with_prediction(0, 100, "WAIT"),
        make_fare_with_prediction(0, 100, "low"),
        make_fare_with_prediction(0, 120, "BUY"),
        make_fare_with_prediction(7, 90, "high"),
        make_fare_snapshot(7, 70),
    ]
    fares += [
        make_fare_with_prediction(1, 100, "BUY"),
        make_fare_snapshot(8, 110),
        make_fare_with_prediction(15, 10, "BUY"),
    ]
    check(
        "prediction_score",
        "called calls avg_move_after",
        [("WAIT", 1, -10)],
        fares=fares,
    )
    expected = [("BUY", 2, 1, 1, 0, -10, 0.5)]
    check(
        "prediction_hit_rates",
        "called calls rose fell unchanged median_move hit_rate",
        expected,
        fares=fares,
    )


def test_best_seller_breaks_lowest_price_ties_by_non_empty_name(check):
    offers = [
        (50, ""),
        (50, None),
        (50, "b"),
        (50, "b"),
        (50, "C"),
        (60, "A"),
        (None, "A "),
    ]
    fares = [
        make_fare_snapshot(0, price, booking_provider=seller)
        for price, seller in offers
    ]
    check(
        "itinerary_best_seller",
        "listings sellers cheapest dearest best_seller",
        [(7, 4, 50, 60, "C")],
        fares=fares,
    )


def test_sites_are_compared_on_minimum_usd_price(check):
    flat_site = {"site": "flat", "outbound_airline": "Air"}
    fares = [
        make_fare_snapshot(0, 100),
        make_fare_snapshot(0, 500),
        make_fare_snapshot(0, 110, **flat_site),
        make_fare_snapshot(1, 100),
        make_fare_snapshot(1, 70, **flat_site),
    ]
    fares += [
        make_fare_snapshot(2, 100),
        make_fare_snapshot(2, 5, currency="EUR", **flat_site),
    ]
    columns = "site_a site_b comparisons a_cheaper b_cheaper median_gap max_abs_gap"
    check(
        "cross_source_gap", columns, [("combo", "flat", 2, 1, 1, -10, 30)], fares=fares
    )
    expected = [("flat", 3, 70, 70), ("combo", 0, None, 70)]
    check(
        "airline_source_coverage",
        "site trip_days cheapest market_cheapest",
        expected,
        fares=fares,
    )


def test_itinerary_changes_compare_latest_runs_across_date_gaps(check):
    earlier_run = {"snapshot_datetime": NOON - timedelta(hours=1)}
    other_airline = {"outbound_airline": "Air"}
    fares = [
        make_fare_snapshot(0, 100),
        make_fare_snapshot(0, 50, currency="EUR", **other_airline),
        make_fare_snapshot(3, 100),
        make_fare_snapshot(3, 1, **earlier_run, **other_airline),
    ]
    fares += [
        make_fare_snapshot(4, None),
        make_fare_snapshot(4, 50, currency="EUR", **other_airline),
        make_fare_snapshot(9, None),
        make_fare_snapshot(9, 60, **other_airline),
    ]
    expected = [
        (day(0), None, None, "new", 100, None),
        (day(0), "Air", None, "new", None, None),
        (day(3), "Air", day(0), "gone", None, None),
        (day(4), None, day(3), "repriced", None, 100),
        (day(4), "Air", day(3), "new", 55.01, None),
        (day(9), "Air", day(4), "repriced", 60, 55.01),
    ]
    columns = "snapshot_date outbound_airline previous_date change price previous_price"
    check(
        "itinerary_changes",
        columns,
        expected,
        fares=fares,
        fx_rates=[{"rate_date": day(1), "usd_per_eur": 1.1001}],
    )


def test_off_route_airport_takes_precedence_over_null_endpoints(check):
    endpoints = {
        "outbound_from": "AAX",
        "outbound_to": "BBB",
        "return_from": "BBB",
        "return_to": "AAX",
    }
    fares = [
        make_fare_snapshot(0, 90, **endpoints),
        make_fare_snapshot(0, 80, **endpoints | {"return_to": "AAA"}),
    ]
    fares += [make_fare_snapshot(0, 70, outbound_to="bbb"), make_fare_snapshot(0, 60)]
    columns = "on_route off_route unknown_ends cheapest_on_route cheapest_off_route"
    metro_airports = [{"airport": "AAX", "metro": "AAA"}]
    check(
        "off_route_fares",
        columns,
        [(1, 2, 1, 90, 70)],
        fares=fares,
        metro_airports=metro_airports,
    )


def test_reconciliation_classifies_row_count_mismatches(check):
    row_counts = {
        "fine": (2, 2),
        "empty": (None, 0),
        "lost": (2, 0),
        "short": (2, 1),
        "excess": (None, 1),
    }
    records = [
        search_record(seq, origin=scenario, rows_kept=row_counts[scenario][0])
        for seq, scenario in enumerate(row_counts)
    ]
    fares = [
        make_fare(origin=scenario)
        for scenario, (_, fare_count) in row_counts.items()
        for _ in range(fare_count)
    ] + [make_fare(origin="unrecorded")]
    expected = [
        (scenario, scenario) for scenario in ("lost", "short", "excess", "unrecorded")
    ]
    check(
        "records_fares_reconcile",
        "origin status",
        expected,
        fares=fares,
        search_records=records * 2,
    )


def test_hourly_cap_allows_gap_of_exactly_four_minutes(check):
    start_seconds_by_seq = {5: 0, 1: 240, 2: 479.5, 3: 479.5, 6: 719.5}
    records = [
        search_record(seq, started_at=NOON + timedelta(seconds=start_seconds))
        for seq, start_seconds in start_seconds_by_seq.items()
    ]
    records += [
        search_record(4, site="flat", started_at=NOON + timedelta(seconds=700)),
        search_record(7),
    ]
    expected = [(2, 1, 239.5), (3, 2, 0)]
    check(
        "hourly_cap_violations",
        "seq previous_seq gap_seconds",
        expected,
        search_records=records * 2,
    )


def test_run_stop_point_is_twenty_hour_deadline_unless_refused_first(check):
    ends_at_deadline = {"started_at": NOON, "seconds": 72_000}
    records = [
        search_record(1, started_at=NOON, seconds=71_999.9),
        search_record(2, **ends_at_deadline),
    ]
    records += [search_record(3, "skipped"), search_record(4)]
    records += [
        search_record(
            5, "failed", run_id="other", error_type="CaptchaError", **ends_at_deadline
        )
    ]
    expected = [(2, "deadline", 2, 1), (5, "captcha", 0, 0)]
    check(
        "run_stop_points",
        "stop_seq reason records_after attempted_after",
        expected,
        search_records=records,
    )


def test_format_drift_requires_both_rates_to_exceed_prior_week_baseline(check):
    def make_timeout_record(seq, offset, ignored_polls):
        overrides = {
            "snapshot_date": day(offset),
            "error_type": "SearchTimeoutError",
            "ignored_polls": ignored_polls,
        }
        return search_record(seq, "failed", **overrides)

    records = [
        make_timeout_record(1, 0, 2),
        search_record(2),
        search_record(3, "skipped"),
        make_timeout_record(4, 7, 2),
        make_timeout_record(5, 8, 9),
    ]
    expected = [
        (day(0), None, None, False),
        (day(7), 0.5, 1, True),
        (day(8), 1, 2, False),
    ]
    columns = "snapshot_date base_timeout_rate base_odd_poll_rate rising"
    check("format_drift_watch", columns, expected, search_records=records)


def test_late_start_shortens_time_to_deadline(check):
    cron_schedules = {
        "on time": "0 12 * * *",
        "late": "1\t12",
        "unusable": "60 12 * * *",
    }
    default_deadlines = (NOON + timedelta(hours=20), NOON + timedelta(hours=14))
    late_start_deadlines = (NOON - timedelta(minutes=29), NOON - timedelta(minutes=89))
    expected = [
        ("on time", 0, *default_deadlines),
        ("late", 1439, *late_start_deadlines),
        ("unusable", None, *default_deadlines),
    ]
    runs = [
        run(0, run_base=scenario, cron=cron)
        for scenario, cron in cron_schedules.items()
    ]
    check(
        "run_deadlines",
        "run_base start_delay_min deadline pace_until",
        expected,
        runs=runs,
    )


def test_run_log_strings_are_aggregated_as_integers(check):
    run_log = [
        make_run_log_row(
            "r0000-shard0",
            searches=" 99.9 ",
            succeeded="6",
            failed="n/a",
            rows="30",
            start_delay_min=" ",
        ),
        make_run_log_row(
            "r0000-shard1",
            searches="1",
            failed="2",
            seconds="80",
            start_delay_min="7",
            stopped="captcha",
        ),
        make_run_log_row(
            "r0000-shard2", error_types="NotRun", start_delay_min="9", stopped="breaker"
        ),
        make_run_log_row("r-shardy", searches="99"),
    ]
    expected = [
        ("r0000", 3, 1, 100, "breaker,captcha", 7),
        ("r-shardy", 1, 0, 99, None, None),
    ]
    check(
        "run_totals",
        "run_base shards shards_not_run searches stops start_delay_min",
        expected,
        run_log=run_log,
    )
    columns = "attempted success_rate rows_per_search seconds_per_search"
    check("daily_throughput", columns, [(8, 0.75, 5, 10)], run_log=run_log)
    runs = [
        run(0, "captcha"),
        run(0, "deadline", run_base="r-shardy", connection_id=2),
        run(1, "captcha"),
    ]
    columns = "daily_searches days days_refused"
    check(
        "refusals_by_daily_load",
        columns,
        [(100, 1, 1), (0, 1, 0)],
        run_log=run_log,
        runs=runs,
    )


def test_failure_rate_by_position_counts_only_attempted_searches_on_direct_sites(check):
    records = [search_record(seq) for seq in range(9)] + [
        search_record(9, "skipped"),
        search_record(10, site="flat"),
    ]
    records += [
        search_record(11, "failed"),
        search_record(12, "failed", error_type="BotBlockedError"),
    ]
    expected = [(0, 10, 0, 0.1), (10, 1, 1, 1)]
    check(
        "failures_by_position",
        "searches_before searches bot_blocked failure_rate",
        expected,
        search_records=records,
    )


def test_price_changes_are_attributed_to_tier_of_later_snapshot(check):
    fares = [
        make_fare_snapshot(0, 100),
        make_fare_snapshot(1, 110),
        make_fare_snapshot(2, 110),
        make_fare_snapshot(5, 55),
    ]
    expected = [(2, 1, 1, 1, 0.1), (1, 2, 1, 2, 0.125)]
    tiers = [make_tier(1, 30, 1), make_tier(2, 90, 3)]
    check(
        "volatility_by_tier",
        "tier_id looks changed avg_days_between daily_move",
        expected,
        fares=fares,
        tiers=tiers,
    )


def test_date_shift_savings_use_unshifted_trip_on_same_snapshot_date_as_baseline(check):
    shifted_return = {"return_date": date(2026, 4, 6)}
    fares = [
        make_fare_snapshot(0, 100),
        make_fare_snapshot(0, 70, **shifted_return),
        make_fare_snapshot(1, 100),
        make_fare_snapshot(1, 100, **shifted_return),
        make_fare_snapshot(2, 20, **shifted_return),
    ]
    columns = "depart_shift return_shift comparisons cheaper avg_saving best_saving"
    schedule_tables = {
        "routes": [make_route(1, site="combo")],
        "tiers": [make_tier(1, 60, 1, [0, 1])],
    }
    check(
        "date_shift_savings",
        columns,
        [(0, 1, 2, 1, 15, 30)],
        fares=fares,
        **schedule_tables,
    )


def test_duplicate_json_keys_resolve_to_last_value_in_new_sessions(check, spark):
    def make_input_files(kind: str, content: str) -> list[dict]:
        return [
            {
                "file_id": 1,
                "kind": kind,
                "path": "one.json",
                "modified_at": NOON,
                "content": content,
            }
        ]

    body = json.dumps(make_combo_body(20)).replace('"price"', '"price": 99, "price"')
    check(
        "offers_combo",
        "price",
        [(20,)],
        spark.newSession(),
        searches=[make_search(1)],
        responses=[make_response(1, 1, body)],
    )
    spec_files = make_input_files(
        "route_spec",
        '{"routes": [{"origin": "AAA", "destination": "BBB", "nights": 1, "nights": 2}]}',
    )
    check(
        "route_spec_routes",
        "nights error",
        [(2, None)],
        spark.newSession(),
        input_files=spec_files,
    )
    summary_files = make_input_files(
        "run_summary",
        '{"run_date": "d", "run_id": "r", "shard": "s", "rows": 1, "rows": 2}',
    )
    check(
        "run_log_upsert",
        "rows",
        [("2",)],
        spark.newSession(),
        input_files=summary_files,
    )
    usage = {"limits": {"maxMonthlyUsageUsd": 5}, "current": {"monthlyUsageUsd": 5}}
    usage_json = json.dumps(
        usage | {"monthlyUsageCycle": {"endAt": "2026-03-05T12:00:00Z"}}
    )
    usage_files = make_input_files(
        "account_usage", f'{{"data": null, "data": {usage_json}}}'
    )
    check(
        "daily_allowance",
        "fallback days_left",
        [(False, 3)],
        spark.newSession(),
        input_files=usage_files,
    )
