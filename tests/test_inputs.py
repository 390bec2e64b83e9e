"""Tests for spec validation and account usage parsing, using synthetic files and hand-written expected results."""

import json

import pytest

from farelake.operators.allowance import daily_allowance
from farelake.schemas import INPUT_FILES
from farelake.sources.route_spec import (
    parse_spec_routes,
    parse_spec_tiers,
    validate_specs,
)
from tests.builders import NOON, make_df

ROUTE_CONFIG = {"origin": "AAA", "destination": "BBB", "nights": 2}


@pytest.fixture
def files(spark):
    def make_files_df(*contents):
        texts = [
            content if isinstance(content, str) else json.dumps(content, indent=1)
            for content in contents
        ]
        rows = [
            {"file_id": i, "path": f"{i}", "modified_at": NOON, "content": text}
            for i, text in enumerate(texts)
        ]
        return make_df(spark, rows, INPUT_FILES)

    return make_files_df


def test_validate_specs_reports_first_error(files):
    valid_spec = {"routes": [ROUTE_CONFIG]}
    cases = [
        ({**valid_spec, "note": "unlisted keys are fine here", "tiers": None}, None),
        ('{"routes": [', "json"),
        ([valid_spec], "json"),
        ({"routes": [], "tiers": []}, "routes"),
        (
            {
                **valid_spec,
                "tiers": [{"max_days_out": 30, "every_days": 14}],
                "base_weekday": 7,
            },
            "tiers",
        ),
        ({**valid_spec, "base_weekday": "fr"}, "weekday"),
        ({**valid_spec, "load": {"cooldown_hours": "36"}}, "load"),
        (
            {**valid_spec, "load": {"ramp": {"levels": [{"name": "without tiers"}]}}},
            "load",
        ),
    ]
    results = (
        validate_specs(files(*(spec for spec, _ in cases))).orderBy("file_id").collect()
    )
    assert [result.error for result in results] == [error for _, error in cases]
    assert [result.horizon_days for result in results[:2]] == [365, None]


def test_routes_inherit_spec_weekday_unless_overridden(files):
    routes = [
        {**ROUTE_CONFIG, "origin": " aaa ", "nonstop": " False"},
        {**ROUTE_CONFIG, "base_weekday": 0},
        {**ROUTE_CONFIG, "nights": 2.0},
        {**ROUTE_CONFIG, "night": 2},
        "AAA-BBB",
    ]
    routes_df = parse_spec_routes(
        files({"base_weekday": "Tues", "routes": routes})
    ).orderBy("position")
    assert routes_df.select("error", "origin", "weekday", "nonstop_only").collect() == [
        (None, "AAA", 1, False),
        (None, "AAA", 0, True),
        ("nights", None, None, None),
        ("shape", None, None, None),
        ("shape", None, None, None),
    ]


def test_only_valid_tiers_are_ranked(files):
    tiers = [
        {"max_days_out": 90, "every_days": 3, "day_offsets": [1, -1]},
        {"max_days_out": 5, "every_days": 1, "combos_per_visit": True},
        {"max_days_out": 30, "every_days": 1},
    ]
    tiers_df = parse_spec_tiers(files({"tiers": tiers})).orderBy("position")
    assert tiers_df.select("error", "tier_rank", "day_offsets").collect() == [
        (None, 2, [1, -1]),
        ("combos", None, None),
        (None, 1, [0]),
    ]


def test_daily_allowance_is_exact_and_falls_back_on_invalid_usage_data(files):
    def make_usage_payload(limit_usd, usage_usd, cycle_end: str | None) -> dict:
        amounts = {
            "limits": {"maxMonthlyUsageUsd": limit_usd},
            "current": {"monthlyUsageUsd": usage_usd},
        }
        return {"data": {**amounts, "monthlyUsageCycle": {"endAt": cycle_end}}}

    usage_df = files(
        make_usage_payload("5", 4.45, "2026-03-04T12:00:01Z"),
        make_usage_payload(5, 6, "2026-01-01T00:00:00Z"),
        make_usage_payload(5, "unknown", "2026-03-04T12:00:00Z"),
        make_usage_payload(5, 1, None),
        "<html>",
    )
    assert daily_allowance(usage_df).orderBy("file_id").drop("file_id").collect() == [
        (False, 3, 50),
        (False, 1, 0),
        *[(True, None, 150)] * 3,
    ]
