"""Jobs that plan and close each day's runs, forming a feedback loop between load limits and collection.

``plan_next_runs`` reads the run history to decide which connections may search and at what volume. ``close_runs``
records the outcomes in that history, so a refusal triggers a cooldown and a lower ramp level for the next run.
"""

from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.functions.clock import (
    to_naive_utc,
    seconds_between,
    to_snapshot_time,
    timestamp_ntz_lit,
)
from farelake.jobs.planning import (
    check_work_list_settings,
    plan_day,
    quarantine_invalid_routes,
)
from farelake.jobs.result import JobResult, finish_job
from farelake.operators.load import LoadLimits, next_starts
from farelake.operators.offers.polled import DEFAULT_PAGE_CAP
from farelake.operators.run_ends import (
    compute_run_outcomes,
    compute_shard_outcomes,
    build_shard_summaries,
)
from farelake.operators.run_log import RUN_KEY, TOLERATED_FAILURES
from farelake.operators.schedule import (
    BASE_LEVEL_NO,
    Schedule,
    build_calendar,
    due_searches,
)
from farelake.operators.shards import (
    SHARD_SIZE,
    assign_shards,
    limit_searches,
    with_shard_label,
)
from farelake.schemas import LOG_KEY, RUNS
from farelake.sources.locations import validate_paths
from farelake.sources.store import Store, save_table
from farelake.sources.summaries import get_summary_store
from farelake.vocabulary import DIRECT_SITES
from farelake.workspace import materialise, materialise_with_metrics, run_concurrently


def _get_effective_tiers(schedule: Schedule, level: int) -> DataFrame:
    """Return a ramp level's tiers, falling back to the schedule's base tiers if it has none."""
    level_tiers, base_tiers = (
        schedule.listed_tiers.filter(F.col("level_no") == level_no)
        for level_no in (level, BASE_LEVEL_NO)
    )
    return base_tiers if level_tiers.isEmpty() else level_tiers


def _build_work_lists(
    schedule: Schedule, levels: list[int], day: date, shard_size: int, limit: int | None
) -> DataFrame:
    """Return the day's due searches with their shard assignments for each ramp level."""

    def build_work_list(level: int) -> DataFrame:
        tiers = _get_effective_tiers(schedule, level)
        searches = limit_searches(
            due_searches(schedule, build_calendar(schedule.spark, day), tiers), limit
        )
        return with_shard_label(assign_shards(searches, shard_size)).select(
            F.lit(level).alias("level_no"), "*"
        )

    work_lists = run_concurrently(
        schedule.spark,
        *(partial(build_work_list, level) for level in levels or [BASE_LEVEL_NO]),
    )
    return reduce(DataFrame.union, work_lists).filter(F.col("level_no").isin(levels))


def _with_load(
    run_starts: DataFrame,
    work_lists: DataFrame,
    now: datetime,
    searches_per_hour: float | None,
) -> DataFrame:
    """Add each run's work list size and flag runs that would miss their deadline under the hourly rate limit."""
    load_by_level = work_lists.groupBy("level_no").agg(
        F.count("*").alias("searches"),
        F.max("shard_count").alias("shard_count"),
        F.count_if(F.col("site").isin(*DIRECT_SITES)).alias("direct"),
    )
    min_duration_seconds = F.col("direct") * (
        3600 / searches_per_hour if searches_per_hour else 0
    )
    return (
        run_starts.join(F.broadcast(load_by_level), "level_no", "left")
        .fillna({"searches": 0, "shard_count": 1, "direct": 0})
        .select(
            *run_starts.drop("deadline", "pace_until").columns,
            F.lit(now.date()).alias("search_date"),
            to_snapshot_time(timestamp_ntz_lit(now))
            .cast("date")
            .alias("snapshot_date"),
            *(
                F.when(F.col("may_start"), F.col(name)).otherwise(0).alias(name)
                for name in ("searches", "shard_count")
            ),
            "deadline",
            "pace_until",
            (
                min_duration_seconds
                > seconds_between(timestamp_ntz_lit(now), F.col("deadline"))
            ).alias("overrun"),
        )
    )


def plan_next_runs(
    runs: DataFrame,
    schedule: Schedule,
    now: datetime,
    output: str,
    limits: LoadLimits = LoadLimits(),
    shard_size: int = SHARD_SIZE,
    limit: int | None = None,
) -> JobResult:
    """Decide for each connection whether a run may start ``now``, at which ramp level, and with what deadline.

    Decisions are written to ``output/runs``, and the work list for each level in use to ``output/work_lists``.
    For smoke tests, ``limit`` keeps the day's first N searches. A naive ``now`` is treated as UTC. If every
    connection is in cooldown, the result is ok but has ``must_wait`` set.
    """
    spark, now = schedule.spark, to_naive_utc(now)
    validate_paths(spark, [], [output])
    check_work_list_settings(shard_size, limit)
    run_starts, metrics = materialise_with_metrics(
        next_starts(runs, schedule.listed_tiers, timestamp_ntz_lit(now), limits),
        levels=F.sort_array(
            F.collect_set(F.when(F.col("may_start"), F.col("level_no")))
        ),
    )

    def write_work_lists() -> DataFrame:
        work_lists = _build_work_lists(
            schedule, metrics["levels"], now.date(), shard_size, limit
        )
        return save_table(work_lists, f"{output}/work_lists")

    saved_work_lists, rejected_count = run_concurrently(
        spark, write_work_lists, lambda: quarantine_invalid_routes(schedule, output)
    )
    planned_runs = save_table(
        _with_load(run_starts, saved_work_lists, now, limits.searches_per_hour),
        f"{output}/runs",
    )
    counts = planned_runs.selectExpr(
        "count_if(may_start) AS starting",
        "count_if(NOT may_start) AS cooling_down",
        "count_if(overrun) AS overruns",
    ).first()
    must_wait = counts.cooling_down > 0 and counts.starting == 0
    return finish_job(
        "next runs",
        planned_runs,
        must_wait=must_wait,
        **counts.asDict(),
        routes_rejected=rejected_count,
    )


def plan_connection_day(
    runs: DataFrame,
    connection_id: int,
    schedule: Schedule,
    now: datetime,
    output: str,
    limits: LoadLimits = LoadLimits(),
    *,
    day: date | None = None,
    shard_size: int = SHARD_SIZE,
    shard: tuple[int, int] | None = None,
    limit: int | None = None,
) -> JobResult:
    """Run ``plan_day`` at a connection's ramp level as of ``now``. ``day`` defaults to the UTC date of ``now``.

    A connection with no run history starts at the lowest level. During a cooldown, ``must_wait`` is set and an empty
    work list is written so that collectors don't pick up a stale one.
    """
    if schedule.level is not None:
        raise InputError(
            "a connection's level follows from its runs and can't be named as well"
        )
    now = to_naive_utc(now)
    connection_runs = runs.filter(F.col("connection_id") == connection_id)
    next_start = next_starts(
        connection_runs, schedule.listed_tiers, timestamp_ntz_lit(now), limits
    ).first()
    level, cooldown_until = (
        (next_start.level_no, next_start.cooldown_until) if next_start else (0, None)
    )
    tiers = _get_effective_tiers(schedule, level).withColumn(
        "level_no", F.lit(BASE_LEVEL_NO)
    )
    level_schedule = replace(schedule, listed_tiers=tiers)
    plan_result = plan_day(
        level_schedule,
        day or now.date(),
        output,
        shard_size,
        shard,
        0 if cooldown_until else limit,
    )
    report = plan_result.report | {"level_no": level, "cooldown_until": cooldown_until}
    return finish_job(
        "plan for a connection",
        plan_result.table,
        must_wait=cooldown_until is not None,
        **report,
    )


def close_runs(
    records: DataFrame,
    history_path: str,
    summaries_path: str,
    connection_id: int,
    max_pages: int = DEFAULT_PAGE_CAP,
    cron: str | None = None,
    tolerated_failures: int = TOLERATED_FAILURES,
    limits: LoadLimits = LoadLimits(),
) -> JobResult:
    """Compute a connection's run outcomes, upsert started runs into the history, and upsert shard summaries.

    Closing a run again, e.g. after late-arriving records, replaces only that run's row and summaries. The result
    is not ok if there are no runs, or if any run ended early, was blocked, or had too many failures in a shard.
    """
    spark = records.sparkSession
    validate_paths(spark, [], [history_path, summaries_path])
    shard_outcomes = materialise(compute_shard_outcomes(records))
    run_outcomes, counts = materialise_with_metrics(
        compute_run_outcomes(shard_outcomes, tolerated_failures, limits),
        runs=F.count("*"),
        runs_ok=F.count_if("ok"),
        refused=F.count("cooldown_until"),
    )
    started_runs = run_outcomes.dropna(subset="started_at").withColumns(
        {"connection_id": F.lit(connection_id), "cron": F.lit(cron)}
    )

    def upsert_summaries() -> None:
        summaries = build_shard_summaries(shard_outcomes).withColumn(
            "max_pages", F.lit(max_pages)
        )
        get_summary_store(spark, summaries_path).upsert(summaries, LOG_KEY)

    run_concurrently(
        spark,
        lambda: Store(spark, history_path, RUNS, day=None).upsert(
            started_runs, RUN_KEY
        ),
        upsert_summaries,
    )
    return finish_job(
        "close runs", run_outcomes, ok=0 < counts["runs"] == counts["runs_ok"], **counts
    )
