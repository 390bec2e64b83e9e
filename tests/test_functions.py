"""Unit tests for scalar column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelake.functions import clock, documents, money, redaction, text, time_windows
from farelake.operators.publish_queue import is_unsafe


@pytest.fixture
def check(spark):
    def assert_results(build_expr, cases: dict, column_name: str = "value"):
        input_df = spark.range(1).select(
            F.explode(F.lit(list(cases))).alias(column_name)
        )
        assert (
            dict(input_df.select(column_name, build_expr(F.col(column_name))).collect())
            == cases
        )

    return assert_results


def test_iso_time_preserves_local_time(check):
    expected = datetime(2026, 9, 27, 3, 5)
    inputs = [
        "2026-09-27T03:05",
        "2026-09-27T03:05Z",
        "2026-09-27T03:05:00-07:00",
        "2026-09-27 03:05:00+0530",
    ]
    check(
        clock.iso_time,
        dict.fromkeys(inputs, expected)
        | dict.fromkeys(["2026-02-30T10:00", "2026", "soon", "", None]),
    )


def test_display_time_parses_12_and_24_hour_formats(check):
    times = {
        "18:05": (18, 5),
        "6:05 PM": (18, 5),
        "12:10 AM": (0, 10),
        "12:10 pm": (12, 10),
    }
    cases = {
        f"2026-01-31 {time_text}": datetime(2026, 1, 31, *hour_minute)
        for time_text, hour_minute in times.items()
    }
    check(
        clock.display_time,
        cases | dict.fromkeys(["2026-01-31 13:05 PM", "2026-01-31 24:00", "18:05"]),
    )


def test_parse_prose_time_infers_nearest_year(check):
    cases = {
        "7:05 PM on Sat, Jan 3": datetime(2026, 1, 3, 19, 5),
        "lands 12:30am on mon, dec 29 (local)": datetime(2025, 12, 29, 0, 30),
        "9:00 AM on Sun, Feb 29": datetime(2024, 2, 29, 9),
        "9:00 AM on Sun, Feb 30": None,
        "9:75 AM on Sun, Feb 3": None,
        "0:15 AM on Sun, Feb 3": None,
        "9:00 AM on Sun, Foo 3": None,
        "to be announced": None,
    }
    check(lambda value: clock.parse_prose_time(value, F.lit(date(2025, 12, 30))), cases)


def test_parses_duration_text_to_minutes(check):
    cases = {
        "13 hr 5 min": 785,
        " 2 HRS ": 120,
        "2h5min": 125,
        "45 min": 45,
        "0 min": 0,
    }
    check(
        clock.prose_minutes,
        cases | dict.fromkeys(["", "12", "5 min 2 hr", "about 2 hr", None]),
    )


def test_snapshot_time_converts_utc_to_new_york(check):
    cases = {
        "2026-09-13 01:30": datetime(2026, 9, 12, 21, 30),
        "2025-11-02 05:30": datetime(2025, 11, 2, 1, 30),
        "2025-11-02 06:30": datetime(2025, 11, 2, 1, 30),
    }
    check(lambda value: clock.to_snapshot_time(value.cast("timestamp_ntz")), cases)


def test_only_landing_windows_allow_nonzero_day_offsets(check):
    malformed_cases = dict.fromkeys(
        [
            "1700",
            "2400,2359",
            "0960,1000",
            "17:00,23:59",
            "2359,1700",
            "0600,1200,1800",
            "",
        ]
    )
    common_cases = {
        " 0530 , 1800": (330, 1080),
        "+0@0600,0600": (360, 360),
        **malformed_cases,
    }
    for column_name, expected in (
        ("outbound_takeoff", None),
        ("outbound_landing", (1080, 1560)),
    ):
        check(
            lambda _: time_windows.window_minutes(column_name),
            {**common_cases, "1800,+1@0200": expected},
            column_name,
        )


def test_log_numbers_are_truncated_toward_zero(check):
    check(
        text.log_number,
        {" 12.9": 12, "-2.9": -2, "+3": 3, "n/a": 0, "1d": 0, "NaN": 0, "": 0, None: 0},
    )


def test_strict_parsers_reject_values_that_casts_accept(check):
    check(text.strict_integer, {"1.0": 1, "-3": -3, "1.5": None, "99999999999": None})
    check(
        text.strict_date,
        {
            "2026-01-05": date(2026, 1, 5),
            "2026-1-5": None,
            "2026": None,
            "2026-02-30": None,
        },
    )
    check(text.strict_flag, {" TRUE": True, "false": False, "yes": None, "1": None})


def test_csv_fields_handles_quoted_empty_and_long_values(check):
    long_text = "word, " * 20000
    cases = {
        'a,"b,c",,"say ""hi""", d ,': ["a", "b,c", "", 'say "hi"', " d ", ""],
        'in"side,""': ['in"side', ""],
        f'"{long_text}",x': [long_text, "x"],
    }
    check(text.csv_fields, cases)


def test_lines_drops_byte_order_mark_and_empty_lines(check):
    check(text.lines, {"﻿a\r\n\r\nb\n": ["a", "b"], "": []})


def test_parse_document_rejects_malformed_json_and_trailing_content(check):
    valid_cases = dict.fromkeys(['{"a": 1}\n', "[]", "null"], True)
    invalid_cases = dict.fromkeys(
        [
            "429 Too Many Requests",
            '{"a": 1}{"a": 2}',
            "1,2",
            "[1]]",
            '{"a": ',
            "",
            None,
        ],
        False,
    )
    check(
        lambda value: documents.parse_document(value).isNotNull(),
        valid_cases | invalid_cases,
    )


def test_json_number_parsers_reject_strings_and_booleans(check):
    check(
        lambda value: documents.json_integer(F.parse_json(value)),
        {"3": 3, "3.0": None, '"3"': None, "true": None},
    )
    check(
        lambda value: documents.json_number(F.parse_json(value)),
        {"2.5": 2.5, "1e2": 100, '"3"': None, "true": None},
    )


def test_convert_currency_rounds_half_up(check):
    check(
        lambda value: money.convert_currency(value, F.lit(1.005)),
        {1.0: 1.01, 3.0: 3.02, 1e20: 1e20 * 1.005, None: None},
    )


def test_redact_error_keeps_masked_message_only_for_allowlisted_types(check):
    # The message is synthetic test data.
    message = F.lit(
        "AAA-BBB: gave up on https://site.example/AAA-BBB?x=1 (ref XAAA-BBB)"
    )
    cases = {
        " SearchTimeoutError": "SearchTimeoutError: <route>: gave up on <url> (ref XAAA-BBB)",
        "BotBlockedError": "BotBlockedError",
        " ": "error",
    }
    check(lambda error_type: redaction.redact_error(error_type, message), cases)


def test_detects_unsafe_object_keys(check):
    check(is_unsafe, {"a/b.parquet": False, "a/../b": True, "a//b": True, "/a": True})
