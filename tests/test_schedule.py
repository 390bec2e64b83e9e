"""Tests for search schedule invariants and the planning jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.jobs.planning import (
    budget,
    plan_day,
    plan_search_lists,
    plan_timetable,
    resume_day,
)
from farelake.operators.schedule import (
    Schedule,
    generate_base_dates,
    build_calendar,
    get_due_dates,
    due_searches,
)
from farelake.schemas import FARES, INPUT_FILES, ROUTES, SEARCH_KEY, TIERS
from tests.builders import (
    DAY,
    NEXT_DAY,
    collect_sorted_values,
    make_fare,
    make_df,
    make_route,
    make_tier,
    write_rows,
)


def make_schedule(spark, routes, tiers, **settings) -> Schedule:
    return Schedule(
        make_df(spark, routes, ROUTES), make_df(spark, tiers, TIERS), **settings
    )


@pytest.fixture
def three_routes(spark):
    routes = [
        make_route(1),
        make_route(2, destination="CCC", nights=9),
        make_route(3, site="flat"),
        make_route(4, nights=-1),
    ]
    tiers = [
        make_tier(1, 60, 1, [-1, 0, 1]),
        make_tier(2, 14, 1, level_no=0, level_name="light"),
    ]
    return lambda **settings: make_schedule(spark, routes, tiers, **settings)


@pytest.mark.parametrize("interval", [2, 6, 12])
def test_base_dates_are_searched_once_per_interval_with_balanced_daily_load(
    spark, interval
):
    schedule = make_schedule(spark, [make_route(1)], [make_tier(1, 365, interval)])
    searches = due_searches(schedule, build_calendar(spark, DAY, interval)).collect()

    future_base_dates = collect_sorted_values(
        generate_base_dates(schedule, DAY).filter(f"days_out >= {interval}"),
        "base_date",
    )
    assert [
        Counter(row.base_date for row in searches)[day] for day in future_base_dates
    ] == [1] * len(future_base_dates)
    daily_counts = Counter(row.search_date for row in searches).values()
    assert max(daily_counts) - min(daily_counts) <= 1


def test_rotation_always_includes_base_trip_and_covers_date_grid(spark):
    schedule = make_schedule(
        spark,
        [make_route(1, nights=7)],
        [make_tier(1, 90, 1, [-1, 0, 1], combos_per_visit=3)],
    )
    searches = (
        due_searches(schedule, build_calendar(spark, DAY, 4))
        .filter("base_date = '2026-04-03'")
        .collect()
    )
    trip_counts = Counter(
        (row.depart_date.day, row.return_date.day) for row in searches
    )
    assert trip_counts.pop((3, 10)) == 4
    assert list(trip_counts.values()) == [1] * 8


def test_schedule_enforces_lead_time_stay_and_horizon_limits(spark):
    schedule = make_schedule(
        spark,
        [make_route(1)],
        [make_tier(1, 90, 1, [-1, 0, 1])],
        min_days_out=4,
        min_nights=2,
        horizon_days=10,
    )
    searches = due_searches(schedule, build_calendar(spark, DAY)).collect()
    assert sorted((row.depart_date.day, row.return_date.day) for row in searches) == [
        (6, 8),
        (6, 9),
        (7, 9),
    ]


def test_each_route_is_balanced_across_shards(spark, tmp_path, three_routes):
    result = plan_day(three_routes(), DAY, str(tmp_path), shard_size=30)
    work_items = result.table.collect()

    assert result.report == {
        "searches": len(work_items),
        "shards": -(-len(work_items) // 30),
        "routes_rejected": 1,
    }
    for route_ids in ({1}, {2}, {3}, {1, 2, 3}):
        shard_sizes = Counter(
            row.shard for row in work_items if row.route_id in route_ids
        ).values()
        assert max(shard_sizes) - min(shard_sizes) <= 1 and max(shard_sizes) <= 30
    rejected_route = spark.read.parquet(str(tmp_path / "rejected_routes")).first()
    assert (rejected_route.route_id, rejected_route.nights, rejected_route.error) == (
        4,
        -1,
        "nights",
    )


def test_plan_filters_by_site_level_shard_and_limit(tmp_path, three_routes):
    work_list_df = plan_day(
        three_routes(sites=("polled",), level="light"),
        DAY,
        str(tmp_path),
        shard=(1, 2),
        limit=1,
    ).table
    assert work_list_df.select("shard", "site", "run_order").collect() == [
        ("1/2", "polled", 1)
    ]


def test_smoke_test_limit_takes_first_searches_across_all_shards(
    spark, tmp_path, three_routes
):
    work_list_df = plan_day(
        three_routes(), DAY, str(tmp_path), shard_size=2, limit=3
    ).table
    assert collect_sorted_values(work_list_df, "shard") == ["0/2", "0/2", "1/2"]
    assert (
        collect_sorted_values(work_list_df, "depart_date")
        == collect_sorted_values(
            due_searches(three_routes(), build_calendar(spark, DAY)), "depart_date"
        )[:3]
    )


def test_date_generation_uses_multiple_partitions(spark, three_routes):
    schedule = three_routes()
    for df in (
        get_due_dates(schedule, build_calendar(spark, DAY, 365)),
        generate_base_dates(schedule, DAY),
    ):
        assert len(set(df.select(F.spark_partition_id()).collect())) > 1


@pytest.mark.parametrize(
    ("routes", "target_hours", "limited_by", "ok"),
    [
        (1, 14, "longest_pause", True),
        (35, 14, "shard_hours", True),
        (175, 19, None, True),
        (175, 21, None, False),
    ],
)
def test_timetable_reports_limiting_constraint(
    spark, tmp_path, routes, target_hours, limited_by, ok
):
    schedule = make_schedule(
        spark,
        [make_route(route_id) for route_id in range(routes)],
        [make_tier(1, 14, 1)],
    )
    result = plan_timetable(schedule, DAY, str(tmp_path), target_hours=target_hours)
    assert set(collect_sorted_values(result.table, "limited_by")) == {limited_by}
    assert (result.ok, result.report["shards_past_deadline"]) == (ok, 0 if ok else 1)


def test_search_lists_are_filtered_by_site_and_skip_recorded_searches(spark, tmp_path):
    def make_search_list(file_id: int, *lines: str) -> dict:
        header = "origin,site,outbound_takeoff,destination,depart,return_date"
        content = "\n".join(
            [header, *(f"{line},BBB,2026-04-03,2026-04-05" for line in lines)]
        )
        return {"file_id": file_id, "path": f"{file_id}.csv", "content": content}

    search_lists = [
        make_search_list(
            1, "aaa,combo,", 'CCC,combo,"0600,1200"', "AAA,flat,", "CCC,combo,"
        ),
        make_search_list(2, "DDD,combo,", ",combo,"),
    ]
    recorded_fares = [
        make_fare(price=None),
        make_fare(origin="CCC", snapshot_date=NEXT_DAY),
    ]
    fares_path = write_rows(tmp_path / "fares.parquet", recorded_fares, FARES)
    result = plan_search_lists(
        make_df(spark, search_lists, INPUT_FILES),
        fares_path,
        str(tmp_path / "out"),
        DAY,
        ("combo",),
    )
    assert result.report == {
        "due": 2,
        "already_recorded": 1,
        "of_other_sites": 1,
        "refused": 1,
        "lines_rejected": 1,
    }
    work_list_df, rejects_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("work_lists", "rejects")
    )
    assert work_list_df.select("run_order", "line", "outbound_takeoff").collect() == [
        (1, 3, "0600,1200"),
        (2, 5, None),
    ]
    assert not result.ok and rejects_df.collect() == [("2.csv", 3, "place")]


def test_invalid_levels_and_shards_are_rejected_before_any_write(
    tmp_path, three_routes
):
    with pytest.raises(InputError, match="heavy"):
        plan_day(three_routes(level="heavy"), DAY, str(tmp_path))
    with pytest.raises(InputError, match="shard"):
        plan_day(three_routes(), DAY, str(tmp_path), shard=(2, 2))
    with pytest.raises(InputError, match="at least 1"):
        plan_day(three_routes(), DAY, str(tmp_path), shard_size=0)
    assert not any(tmp_path.iterdir())


def test_resume_skips_searches_with_recorded_fares(spark, tmp_path, three_routes):
    schedule = three_routes(level="light")
    completed_search = (
        due_searches(schedule, build_calendar(spark, DAY))
        .select(*SEARCH_KEY)
        .first()
        .asDict()
    )
    fares_path = write_rows(
        tmp_path / "fares.parquet",
        [make_fare(**completed_search, price=None), make_fare()],
        FARES,
    )
    result = resume_day(schedule, fares_path, str(tmp_path / "out"))
    assert result.report == {"due": 6, "already_recorded": 1}
    assert collect_sorted_values(result.table, "run_order") == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(("limit", "ok"), [(6, True), (5, False)])
def test_budget_fails_if_any_day_exceeds_limit(tmp_path, three_routes, limit, ok):
    result = budget(
        three_routes(level="light"), DAY, str(tmp_path), days=20, limit=limit
    )
    assert (
        result.ok,
        result.report["worst_searches"],
        result.report["max_requests"],
    ) == (ok, 6, 18)
