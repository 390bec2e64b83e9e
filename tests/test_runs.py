"""Tests for planning and closing runs, checked against hand-computed results."""

from datetime import date, datetime, timedelta

from farelake.jobs.runs import close_runs, plan_next_runs
from farelake.operators.load import LoadLimits
from farelake.operators.schedule import Schedule
from farelake.schemas import ROUTES, RUNS, SEARCH_RECORDS, TIERS
from tests.builders import (
    NOON,
    collect_sorted_values,
    make_df,
    make_route,
    run,
    search_record,
    make_tier,
)


def test_level_promotion_applies_once_and_cooldown_blocks_run(spark, tmp_path):
    def make_history(connection_id: int, days, **last_run_overrides) -> list[dict]:
        runs = [
            run(day, connection_id=connection_id, run_base=f"{connection_id}/{day}")
            for day in days
        ]
        return [*runs[:-1], runs[-1] | last_run_overrides]

    runs = [
        *make_history(1, range(7)),
        *make_history(2, range(7), finished_at=None, cron="40 3 * * *"),
        *make_history(3, range(8), stopped="captcha"),
        *make_history(4, range(-30, 7)),
    ]
    tiers = [make_tier(1, 14, 1), make_tier(2, 21, 1, level_no=1, level_name="full")]
    routes = [make_route(1), make_route(2, site="flat"), make_route(3, nights=-1)]
    schedule = Schedule(make_df(spark, routes, ROUTES), make_df(spark, tiers, TIERS))
    now = datetime(2026, 3, 10, 3)

    def plan(**settings):
        return plan_next_runs(
            make_df(spark, runs, RUNS), schedule, now, str(tmp_path), **settings
        )

    result = plan(limits=LoadLimits(searches_per_hour=11))
    columns = [
        "connection_id",
        "may_start",
        "level_no",
        "level_name",
        "searches",
        "shard_count",
        "deadline",
        "overrun",
    ]
    assert sorted(result.table.select(*columns).collect()) == [
        (1, True, 1, "full", 6, 1, now + timedelta(hours=20), False),
        (2, True, 0, None, 4, 1, now + timedelta(minutes=10), True),
        (3, False, 0, None, 0, 0, None, None),
        (4, True, 1, "full", 6, 1, now + timedelta(hours=20), False),
    ]
    assert result.table.select("search_date", "snapshot_date").first() == (
        date(2026, 3, 10),
        date(2026, 3, 9),
    )
    assert result.report == {
        "starting": 3,
        "cooling_down": 1,
        "overruns": 1,
        "routes_rejected": 1,
    }
    assert result.ok and not result.must_wait

    rerun_result = plan(limits=LoadLimits(searches_per_hour=12), shard_size=2, limit=3)
    assert (
        collect_sorted_values(rerun_result.table, "level_no") == [0, 0, 1, 1]
        and rerun_result.report["overruns"] == 0
    )
    work_items = (
        spark.read.parquet(str(tmp_path / "work_lists"))
        .select("level_no", "shard")
        .collect()
    )
    assert sorted(work_items) == [
        (level, shard) for level in (0, 1) for shard in ("0/2", "0/2", "1/2")
    ]


def test_close_runs_uses_first_matching_stop_reason_and_upserts_on_rerun(
    spark, tmp_path
):
    def make_attempt(outcome="ok", **overrides) -> dict:
        return {"outcome": outcome, "started_at": NOON, **overrides}

    skipped = {"outcome": "skipped"}
    failed = make_attempt("failed")
    shards = {
        "clean": [make_attempt(seconds=59.9), *[failed] * 3],
        "dry": [
            make_attempt("failed", site="flat", error_type="SourceUnavailableError"),
            skipped | {"site": "flat"},
        ],
        "failing": [failed] * 5,
        "blocked": [make_attempt("partial", error_type="BotBlockedError")],
        "tripped-shard0": [*[failed] * 5, skipped],
        "tripped-shard1": [skipped],
        "challenged": [
            *[failed] * 5,
            make_attempt("failed", error_type="CaptchaError"),
            skipped,
        ],
        "late": [make_attempt(seconds=20 * 3600), skipped],
        "killed": [make_attempt(seconds=20 * 3600 - 0.5), skipped],
        "idle": [skipped],
    }
    record_overrides = (
        {"run_id": run_id, **overrides}
        for run_id, searches in shards.items()
        for overrides in searches
    )
    records = [
        search_record(seq, **overrides)
        for seq, overrides in enumerate(record_overrides)
    ]

    def close(rows: list[dict]):
        return close_runs(
            make_df(spark, rows, SEARCH_RECORDS),
            f"{tmp_path}/runs",
            f"{tmp_path}/summaries",
            7,
            3,
        )

    result = close(records * 2)
    cooldown_until = NOON + timedelta(hours=36, seconds=10)
    assert not result.ok
    assert sorted(
        result.table.select(
            "run_base", "unreached", "stopped", "ok", "cooldown_until"
        ).collect()
    ) == [
        ("blocked", 0, None, False, None),
        ("challenged", 1, "captcha", False, cooldown_until),
        ("clean", 0, None, True, None),
        ("dry", 0, None, True, None),
        ("failing", 0, None, False, None),
        ("idle", 1, "interrupted", False, None),
        ("killed", 1, "interrupted", False, None),
        ("late", 1, "deadline", False, None),
        ("tripped", 2, "breaker", False, cooldown_until),
    ]

    assert close([search_record(0, run_id="killed", **make_attempt())]).ok
    assert not close([]).ok
    history = {
        row.run_base: row for row in spark.read.parquet(f"{tmp_path}/runs").collect()
    }
    assert (
        len(history) == spark.read.parquet(f"{tmp_path}/runs").count() == 8
        and history["killed"].stopped is None
    )
    assert tuple(history["clean"]) == (
        "clean",
        7,
        NOON.date(),
        1,
        None,
        NOON,
        NOON + timedelta(seconds=59),
        None,
    )
    summaries = spark.read.json(f"{tmp_path}/summaries").collect()
    stop_reasons = {
        summary["run_id"]: summary["stopped"]
        for summary in summaries
        if summary["max_pages"] == 3
    }
    assert len(stop_reasons) == len(summaries) == len(shards)
    assert (
        stop_reasons["tripped-shard0"],
        stop_reasons["tripped-shard1"],
        stop_reasons["killed"],
    ) == ("breaker", "upstream-breaker", None)
