"""Planning jobs: daily work lists, remaining searches and yearly load estimates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.jobs.result import JobResult, finish_job
from farelake.operators import budget as budgeting
from farelake.operators.coverage import get_due_search_progress
from farelake.operators.days import collect_distinct_dates, filter_snapshot_dates
from farelake.operators.load import LoadLimits
from farelake.operators.pacing import compute_shard_pacing
from farelake.operators.routes import rejected_routes
from farelake.operators.schedule import Schedule, build_calendar, due_searches
from farelake.operators.search_lists import compute_list_progress
from farelake.operators.shards import (
    SHARD_SIZE,
    assign_shards,
    limit_searches,
    with_run_order,
    build_shard_matrix,
    with_shard_label,
)
from farelake.schemas import ROUTE_KEY, SEARCH_RECORDS, create_empty_df
from farelake.sources.locations import validate_paths
from farelake.sources.published import read_fares, read_records
from farelake.sources.route_config import parse_route_configs
from farelake.sources.store import save_table, quarantine_rows
from farelake.workspace import materialise, materialise_with_metrics, run_concurrently


def _check_level(schedule: Schedule) -> None:
    if schedule.level is not None and schedule.tiers.isEmpty():
        raise InputError(f"there is no ramp level named {schedule.level!r}")


def quarantine_invalid_routes(schedule: Schedule, output: str) -> int:
    """Write a schedule's invalid routes with their reasons to ``output/rejected_routes`` and return the count."""
    return quarantine_rows(
        rejected_routes(schedule.listed_routes), f"{output}/rejected_routes"
    )


def check_work_list_settings(shard_size: int, limit: int | None = None) -> None:
    """Raise ``InputError`` if ``shard_size`` is less than 1 or ``limit`` is negative."""
    if shard_size < 1:
        raise InputError("a shard must hold at least 1 search")
    if limit is not None and limit < 0:
        raise InputError("a limit can't be negative")


def _load_search_costs(spark: SparkSession, records: str | None) -> DataFrame:
    return budgeting.compute_search_costs(
        create_empty_df(spark, SEARCH_RECORDS)
        if records is None
        else read_records(spark, records)
    )


def plan_day(
    schedule: Schedule,
    day: date,
    output: str,
    shard_size: int = SHARD_SIZE,
    shard: tuple[int, int] | None = None,
    limit: int | None = None,
) -> JobResult:
    """Write one day's searches with their shard labels to ``output/work_list``. The report contains only counts.

    ``shard`` selects a single shard, given as (index, count). For smoke tests, ``limit`` keeps the first N searches
    of that shard, or of the whole day if no shard is given.
    """
    spark = schedule.spark
    validate_paths(spark, [], [output])
    _check_level(schedule)
    check_work_list_settings(shard_size, limit)
    shard_index, shard_count = shard or (None, None)
    if shard is not None and not 0 <= shard_index < shard_count:
        raise InputError(
            f"there is no shard {shard_index} among {shard_count}; indexes count from 0"
        )

    def write_work_list() -> DataFrame:
        searches = due_searches(schedule, build_calendar(spark, day))
        sharded = with_shard_label(
            assign_shards(
                searches if shard else limit_searches(searches, limit),
                shard_size,
                shard_count,
            )
        )
        if shard:
            sharded = sharded.filter(F.col("shard_index") == shard_index)
        if limit is not None:
            sharded = sharded.filter(F.col("run_order") <= limit)
        return save_table(sharded, f"{output}/work_list")

    work_list, rejected_count = run_concurrently(
        spark, write_work_list, lambda: quarantine_invalid_routes(schedule, output)
    )
    search_count, planned_shard_count = work_list.agg(
        F.count("*"), F.max("shard_count")
    ).first()
    return finish_job(
        "plan",
        work_list,
        searches=search_count,
        shards=planned_shard_count or shard_count or 1,
        routes_rejected=rejected_count,
    )


def plan_timetable(
    schedule: Schedule,
    day: date,
    output: str,
    shard_size: int = SHARD_SIZE,
    records: str | None = None,
    target_hours: float = budgeting.TARGET_HOURS,
) -> JobResult:
    """Write each shard's size, pause, start and end for one day as JSON, so a scheduler can launch the shards.

    Costs are calibrated from the search ``records``, if given. The output contains no route identifiers. The result
    is not ok if a shard would end after the run's deadline.
    """
    spark = schedule.spark
    validate_paths(spark, [records], [output])
    _check_level(schedule)
    check_work_list_settings(shard_size)
    sharded = assign_shards(
        due_searches(schedule, build_calendar(spark, day)), shard_size
    )
    pacing = compute_shard_pacing(
        sharded, _load_search_costs(spark, records), target_hours
    )
    timetable = save_table(
        build_shard_matrix(sharded).join(
            pacing.drop("searches"), "shard_index", "left"
        ),
        output,
        "json",
    )
    metrics = timetable.selectExpr(
        "count(*) AS shards",
        "max(ends_at) / 3600 AS hours",
        "count_if(past_deadline) AS shards_past_deadline",
    ).first()
    return finish_job(
        "timetable", timetable, ok=metrics.shards_past_deadline == 0, **metrics.asDict()
    )


def resume_day(
    schedule: Schedule, fares_path: str, output: str, day: date | None = None
) -> JobResult:
    """Write the searches due on ``day`` that have no fares yet to ``output/work_list``.

    ``day`` defaults to the latest date in the fare table. Searches that failed or returned no fares are rescheduled.
    """
    spark = schedule.spark
    validate_paths(spark, [fares_path], [output])
    _check_level(schedule)
    fares = read_fares(spark, fares_path)
    progress = get_due_search_progress(
        schedule, fares, [day] if day else collect_distinct_dates(fares)[-1:]
    )
    searches, counts = materialise_with_metrics(
        progress, due=F.count("*"), already_recorded=F.count_if("recorded")
    )
    remaining = save_table(
        with_run_order(searches.filter(~F.col("recorded"))), f"{output}/work_list"
    )
    return finish_job("resume", remaining, **counts)


def plan_search_lists(
    files: DataFrame,
    fares_path: str,
    output: str,
    day: date | None = None,
    sites: tuple[str, ...] | None = None,
) -> JobResult:
    """Write the pending searches of each CSV search list (see ``sources.text_files``) to ``output/work_lists``.

    ``day`` defaults to the latest date in the fare table. Invalid lines from rejected lists are written to
    ``output/rejects`` and make the result not ok. The result table holds every valid line with its status; the
    report contains only counts.
    """
    spark = files.sparkSession
    validate_paths(spark, [fares_path], [output])
    fares = read_fares(spark, fares_path)
    days = [day] if day else collect_distinct_dates(fares)[-1:]
    lines = materialise(parse_route_configs(files))
    dated_lines = lines.withColumn(
        "snapshot_date", F.lit(days[0] if days else None).cast("date")
    )
    status_by_metric = {
        "due": "due",
        "already_recorded": "recorded",
        "of_other_sites": "other_site",
        "refused": "refused",
    }
    progress, counts = materialise_with_metrics(
        compute_list_progress(dated_lines, filter_snapshot_dates(fares, days), sites),
        **{
            name: F.count_if(F.col("status") == status)
            for name, status in status_by_metric.items()
        },
    )
    pending = (
        progress.filter("status = 'due'")
        .drop("status")
        .sortWithinPartitions("file_id", "run_order")
    )
    _, rejected_count = run_concurrently(
        spark,
        lambda: save_table(pending, f"{output}/work_lists"),
        lambda: quarantine_rows(
            lines.dropna(subset="error").select("path", "line", "error"),
            f"{output}/rejects",
        ),
    )
    return finish_job(
        "plan lists",
        progress,
        ok=rejected_count == 0,
        **counts,
        lines_rejected=rejected_count,
    )


def budget(
    schedule: Schedule,
    start: date,
    output: str,
    days: int = 365,
    limit: int = budgeting.DAILY_LIMIT,
    records: str | None = None,
    limits: LoadLimits = LoadLimits(),
    target_hours: float = budgeting.TARGET_HOURS,
) -> JobResult:
    """Write a schedule's daily load to ``output/daily_load``. The result table and report summarise it.

    Costs are calibrated from the search ``records``, if given. The result is not ok if any day has more
    than ``limit`` searches.
    """
    spark = schedule.spark
    validate_paths(spark, [records], [output])
    _check_level(schedule)
    daily_load = budgeting.daily_load(
        schedule,
        build_calendar(spark, start, days),
        _load_search_costs(spark, records),
        target_hours,
    )
    saved_load, rejected_count = run_concurrently(
        spark,
        lambda: save_table(daily_load, f"{output}/daily_load"),
        lambda: quarantine_invalid_routes(schedule, output),
    )
    summary = budgeting.summarise_load(saved_load, limit, limits.searches_per_hour)
    metrics = summary.first()
    return finish_job(
        "budget",
        summary,
        ok=metrics.within_limit,
        routes_rejected=rejected_count,
        **metrics.asDict(),
    )


def break_down_load(
    schedule: Schedule, start: date, output: str, days: int = 365
) -> JobResult:
    """Write a breakdown of a schedule's load, to show what to reduce when it is over budget.

    ``output/worst_day`` breaks down the peak day by route and tier, ``output/levels`` compares the ramp
    levels, and ``output/weekdays`` shows whether trips are searched on all days of the week.
    """
    spark = schedule.spark
    validate_paths(spark, [], [output])
    _check_level(schedule)
    calendar = build_calendar(spark, start, days)
    tables = {
        "worst_day": budgeting.compute_peak_day_breakdown(schedule, calendar),
        "levels": budgeting.estimate_load_by_level(schedule, calendar),
        "weekdays": budgeting.compute_weekday_coverage(schedule, calendar),
    }
    write_tasks = (
        partial(save_table, df, f"{output}/{name}") for name, df in tables.items()
    )
    peak_day, _, weekday_coverage = run_concurrently(spark, *write_tasks)
    overall_coverage = (
        weekday_coverage.filter(F.col("origin").isNull()).drop(*ROUTE_KEY).first()
    )
    return finish_job("load breakdown", peak_day, **overall_coverage.asDict())
