"""Scheduling queries: the searches due for the configured routes and their estimated cost."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import planning, runs
from farelake.operators import budget, pacing, schedule, shards
from farelake.operators.schedule import build_calendar
from farelake.schemas import ROUTE_DAY_KEY, TIME_WINDOW_COLUMNS
from farelake.sources.tables import read_schedule, read_table, get_table_path
from farelake.sources.text_files import read_input_files
from farelake.vocabulary import DEFAULT_SITE, METERED_SITES
from farelake.workspace import new_workspace_path

# A fixed default keeps these queries reproducible. Pass ``day`` to plan from a different date.
PLANNING_DAY = date(2025, 11, 10)
FOUR_WEEKS, HALF_YEAR, YEAR = 28, 182, 365


def due_base_dates(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Generate each route's base departure dates over the horizon, with their tier and when they are next due."""
    return schedule.generate_base_dates(read_schedule(spark, data_dir), day)


def due_searches(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """List the searches due on each day of the next four weeks."""
    searches = schedule.due_searches(
        read_schedule(spark, data_dir), build_calendar(spark, day, FOUR_WEEKS)
    )
    return searches.drop(*schedule.SHIFT_COLUMNS, *TIME_WINDOW_COLUMNS)


def plan_day_shards(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Run the plan job and return the day's searches with their shard assignments."""
    result = planning.plan_day(
        read_schedule(spark, data_dir), day, new_workspace_path(spark, "plan")
    )
    return result.table.drop("shard", *TIME_WINDOW_COLUMNS)


def plan_next_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each connection's next run as of the end of the latest run: eligibility, level, size and deadline."""
    history = read_table(spark, data_dir, "runs")
    now = history.selectExpr("max(finished_at) AS now").toArrow()["now"][0].as_py()
    if now is None:
        history = history.limit(0)
        now = datetime.combine(PLANNING_DAY, time())
    return runs.plan_next_runs(
        history,
        read_schedule(spark, data_dir),
        now,
        new_workspace_path(spark, "next-runs"),
    ).table


def plan_config_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and run order of each search in the CSV lists, for the default site on the latest day."""
    search_lists = read_input_files(spark, data_dir, "route_config")
    fares_path = get_table_path(data_dir, "fares")
    result = planning.plan_search_lists(
        search_lists,
        fares_path,
        new_workspace_path(spark, "plan-lists"),
        sites=(DEFAULT_SITE,),
    )
    return result.table.select(
        "file_id", "line", *ROUTE_DAY_KEY, "nonstop_only", "status", "run_order"
    )


def plan_shard_matrix(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Return the size of each of the day's shards and the number of searches remaining after it."""
    searches = schedule.due_searches(
        read_schedule(spark, data_dir), build_calendar(spark, day)
    )
    return shards.build_shard_matrix(shards.assign_shards(searches))


def plan_shard_pacing(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Compute the day's shard start and end times, the delay for a 14-hour target, and the limiting constraint."""
    searches = schedule.due_searches(
        read_schedule(spark, data_dir), build_calendar(spark, day)
    )
    return pacing.compute_shard_pacing(
        shards.assign_shards(searches), route_search_costs(spark, data_dir)
    )


def plan_route_counts(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Count the day's searches per anonymised route, for a run of the metered sites at ramp level 'full'."""
    metered_schedule = read_schedule(spark, data_dir, sites=METERED_SITES, level="full")
    return shards.count_searches_per_route(
        schedule.due_searches(metered_schedule, build_calendar(spark, day))
    )


def resume_remaining_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searches due on the latest snapshot date that have no fares yet, in execution order."""
    fares_path = get_table_path(data_dir, "fares")
    output_path = new_workspace_path(spark, "resume")
    return planning.resume_day(
        read_schedule(spark, data_dir), fares_path, output_path
    ).table.drop(*TIME_WINDOW_COLUMNS)


def route_search_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's historical cost per search, in seconds and page requests."""
    return budget.compute_search_costs(read_table(spark, data_dir, "search_records"))


def budget_daily_load(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Estimate the searches, requests, runtime and pacing interval for each day of the coming year."""
    costs = route_search_costs(spark, data_dir)
    return budget.daily_load(
        read_schedule(spark, data_dir), build_calendar(spark, day, YEAR), costs
    )


def budget_report(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Return the budget job's summary of the coming year, checked against the daily limit."""
    records_path = get_table_path(data_dir, "search_records")
    output_path = new_workspace_path(spark, "budget")
    return planning.budget(
        read_schedule(spark, data_dir), day, output_path, YEAR, records=records_path
    ).table


def budget_worst_day_split(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Break down the coming year's peak day by route and by tier."""
    return budget.compute_peak_day_breakdown(
        read_schedule(spark, data_dir), build_calendar(spark, day, YEAR)
    )


def budget_by_level(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Estimate the load at each ramp level over six months."""
    return budget.estimate_load_by_level(
        read_schedule(spark, data_dir), build_calendar(spark, day, HALF_YEAR)
    )


def weekday_spread(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Check whether each route's trips are searched on every day of the week over the coming year."""
    return budget.compute_weekday_coverage(
        read_schedule(spark, data_dir), build_calendar(spark, day, YEAR)
    )
