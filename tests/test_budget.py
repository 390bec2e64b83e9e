"""Tests that budget operators count trips exactly without exploding them per route."""

from collections import defaultdict

import pytest

from farelake.operators import budget
from farelake.operators.schedule import Schedule, build_calendar, due_searches
from farelake.schemas import ROUTES, TIERS
from tests.builders import DAY, make_df, make_route, make_tier

DESTINATIONS = [f"B{first}{second}" for first in "ABCDEF" for second in "ABCDE"]


@pytest.fixture(scope="module")
def schedule(spark):
    """Build a schedule with one duplicate route and some routes with two trip lengths whose offset dates overlap."""
    route_specs = [(dest, 2) for dest in [*DESTINATIONS, "BAA"]] + [
        (dest, 3) for dest in DESTINATIONS[:4]
    ]
    routes = [
        make_route(index, destination=dest, nights=nights)
        for index, (dest, nights) in enumerate(route_specs)
    ]
    tier_specs = [(9, 1, [0, 1]), (60, 20, [0, 1])]
    base_tiers = [make_tier(index, *spec) for index, spec in enumerate(tier_specs)]
    ramp_tiers = [
        make_tier(index, *spec, level_no=0, level_name="light")
        for index, spec in enumerate(tier_specs, len(base_tiers))
    ]
    return Schedule(
        make_df(spark, routes, ROUTES), make_df(spark, base_tiers + ramp_tiers, TIERS)
    )


@pytest.fixture(scope="module")
def days(spark):
    return build_calendar(spark, DAY, 70)


@pytest.fixture(scope="module")
def trips(schedule, days) -> dict[tuple, list[int]]:
    """Map each trip to the weekdays of its scheduled searches, one entry per search."""
    weekdays_by_trip = defaultdict(list)
    for row in due_searches(schedule, days).collect():
        weekdays_by_trip[row.destination, row.depart_date, row.return_date].append(
            row.search_date.weekday()
        )
    return weekdays_by_trip


@pytest.fixture
def expansions(monkeypatch) -> list:
    """Spy on `budget.fan_out` and capture the DataFrames it returns."""
    captured_dfs = []
    original_fan_out = budget.fan_out

    def fan_out_spy(*args, **kwargs):
        captured_dfs.append(original_fan_out(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(budget, "fan_out", fan_out_spy)
    return captured_dfs


def is_stuck(weekdays: list[int]) -> bool:
    return len(weekdays) >= 3 and len(set(weekdays)) == 1


def test_load_by_level_counts_stuck_trips_without_per_route_fan_out(
    schedule, days, trips, expansions
):
    (level,) = budget.estimate_load_by_level(schedule, days).collect()
    assert level.stuck_trips == sum(map(is_stuck, trips.values())) > 0
    assert sum(df.count() for df in expansions) < len(trips) / 2


def test_weekday_coverage_counts_trips_without_per_route_fan_out(
    schedule, days, trips, expansions
):
    coverage_rows = budget.compute_weekday_coverage(schedule, days).collect()
    assert {row.destination for row in coverage_rows} == {*DESTINATIONS, None}
    for row in coverage_rows:
        trip_weekdays = [
            weekdays
            for trip, weekdays in trips.items()
            if row.destination in (trip[0], None)
        ]
        assert (row.trips, row.stuck_trips) == (
            len(trip_weekdays),
            sum(map(is_stuck, trip_weekdays)),
        )
        assert row.checked_often == sum(
            len(weekdays) >= 7 for weekdays in trip_weekdays
        )
        assert row.all_weekdays == sum(
            len(set(weekdays)) == 7 for weekdays in trip_weekdays
        )
    assert sum(df.count() for df in expansions) < len(trips) / 2
