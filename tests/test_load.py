"""Tests for the load ramp, cooldown and circuit breaker with non-default settings."""

import random
from datetime import timedelta, timezone

import pytest

from farelake.jobs.operations import load_status
from farelake.operators.breaker import compute_breaker_states, find_failure_streaks
from farelake.operators.load import LoadLimits, cooldown_violations, compute_ramp_levels
from farelake.schemas import RUNS, SEARCH_RECORDS, TIERS
from tests.builders import (
    NOON,
    make_df,
    count_spark_jobs,
    run,
    search_record,
    make_tier,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def replay_runs(runs: list[dict], max_level: int, limits: LoadLimits) -> list[tuple]:
    level = 0
    clean_days = 0
    last_clean_date = None
    states = []
    for row in runs:
        if clean_days >= limits.clean_days_per_step and level < max_level:
            level, clean_days = level + 1, 0
        level_used = level
        if row["stopped"] == "captcha":
            level = max(level - limits.steps_down_on_block, 0)
            clean_days = 0
        elif row["stopped"] is None:
            clean_days = clean_days + (row["run_date"] != last_clean_date)
            last_clean_date = row["run_date"]
        states.append((level_used, level, clean_days))
    return states


@pytest.mark.parametrize(
    ("top", "per_step", "down"), [(0, 7, 1), (1, 2, 3), (2, 1, 0), (5, 2, 1), (6, 1, 3)]
)
def test_ramp_levels_match_sequential_replay(spark, top, per_step, down):
    rng = random.Random(top)
    stop_reasons = [None] * 6 + ["captcha"] * 2 + ["deadline"]
    runs = [
        run(i, rng.choice(stop_reasons), run_date=NOON.date() + timedelta(i * 3 // 4))
        for i in range(600)
    ]
    limits = LoadLimits(clean_days_per_step=per_step, steps_down_on_block=down)

    levels_df = compute_ramp_levels(
        make_df(spark, runs, RUNS),
        make_df(spark, [make_tier(1, 9, 1, level_no=top)], TIERS),
        limits,
    )

    states = (
        levels_df.orderBy("run_base")
        .select("level_used", "level_after", "clean_days")
        .collect()
    )
    assert states == replay_runs(runs, top, limits)


def test_spark_job_count_is_independent_of_max_ramp_level(spark):
    runs_df = make_df(
        spark, [run(i, None if i % 9 else "captcha") for i in range(40)], RUNS
    )
    tier_configs = (
        make_df(spark, [make_tier(1, 9, 1, level_no=max_level)], TIERS)
        for max_level in (2, 12)
    )
    short_ramp_jobs, long_ramp_jobs = (
        count_spark_jobs(
            spark,
            lambda tiers_df=tiers_df: compute_ramp_levels(runs_df, tiers_df).collect(),
        )
        for tiers_df in tier_configs
    )
    assert short_ramp_jobs == long_ramp_jobs


def test_run_blocked_at_start_violates_previous_cooldown_but_not_its_own(spark):
    blocked_run = run(1, "breaker")
    runs = [
        run(0, "captcha"),
        {**blocked_run, "finished_at": blocked_run["started_at"]},
        run(2),
        run(3),
        run(1, connection_id=2),
    ]
    runs[-1]["run_base"] = "elsewhere"
    violations = (
        cooldown_violations(make_df(spark, runs, RUNS))
        .select("run_base", "refused_run")
        .collect()
    )
    assert dict(violations) == {"r0001": "r0000", "r0002": "r0001"}


@pytest.mark.parametrize(("seconds_early", "may_start"), [(1, False), (0, True)])
def test_connection_may_start_when_cooldown_ends(
    spark, tmp_path, seconds_early, may_start
):
    blocked_run = run(0, "captcha")
    now_utc = blocked_run["finished_at"] + timedelta(hours=1.5, seconds=-seconds_early)
    now = (now_utc + timedelta(hours=2)).replace(tzinfo=timezone(timedelta(hours=2)))
    runs_df = make_df(spark, [blocked_run], RUNS)
    tiers_df = make_df(spark, [], TIERS)
    status = load_status(
        runs_df, tiers_df, str(tmp_path), now, LoadLimits(cooldown_hours=1.5)
    ).table.first()
    assert (status.may_start, status.refusal, status.level_no) == (
        may_start,
        "captcha",
        0,
    )


def test_failure_streaks_ignore_skips_and_source_unavailable_errors(spark):
    outcomes = [
        "failed",
        "ok",
        "failed",
        "skipped",
        "failed",
        "failed",
        "failed",
        "partial",
        "failed",
    ]
    rows = [
        search_record(index * 50_000, outcome) for index, outcome in enumerate(outcomes)
    ]
    rows[5]["error_type"] = "SourceUnavailableError"
    records_df = make_df(spark, rows * 2, SEARCH_RECORDS)

    (streak,) = find_failure_streaks(records_df, breaker_after=3).collect()
    assert (streak.first_seq, streak.trip_seq, streak.failures) == (100_000, 300_000, 3)
    state = compute_breaker_states(records_df, breaker_after=3).first()
    assert (
        state.judged,
        state.failures_in_row,
        state.longest_streak,
        state.reason,
    ) == (7, 1, 3, "breaker")
