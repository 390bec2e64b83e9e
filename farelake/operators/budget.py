"""Load estimates for checking a schedule before it is used.

Peak daily load is the key metric, because sites tolerate steady traffic but block spikes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import fan_out, lookup_join, materialise_lookup_table
from farelake.operators.records import deduplicate_by_seq
from farelake.operators.schedule import (
    BASE_LEVEL_NO,
    TRIP_PATTERN_KEY,
    Schedule,
    get_due_dates,
    due_searches,
    with_tier,
)
from farelake.schemas import ROUTE_KEY
from farelake.workspace import materialise

COST_KEY = [*ROUTE_KEY, "nonstop_only"]
# Default cost per search for routes without records: (nonstop only, connections allowed).
DEFAULT_SECONDS = (30.0, 71.0)
DEFAULT_REQUESTS = (3.0, 6.2)
PAUSE_SECONDS = 12.5
TARGET_HOURS = 14
DAILY_LIMIT = 400
# Minimum checks needed to cover every weekday, and to flag a trip as stuck on a single weekday.
FREQUENT_MIN_CHECKS = 7
SINGLE_WEEKDAY_MIN_CHECKS = 3
TRIP_COUNT_COLUMNS = ["trips", "checked_often", "all_weekdays", "stuck_trips"]


def get_default_cost(defaults: tuple[float, float]) -> Column:
    """Select the nonstop or connecting default cost based on ``nonstop_only``."""
    nonstop, connecting = defaults
    return F.when(F.col("nonstop_only"), nonstop).otherwise(connecting)


def compute_search_costs(records: DataFrame) -> DataFrame:
    """Compute the average search cost per route and nonstop setting, in seconds and page requests."""
    metric_cols = ["seconds", "pages_fetched", "nonstop_pass", "nonstop_pages_fetched"]
    costs = (
        deduplicate_by_seq(
            records.filter(F.col("outcome") != "failed"), *COST_KEY, *metric_cols
        )
        .groupBy(*COST_KEY)
        .agg(
            F.count("*").alias("searches"),
            F.avg("seconds").alias("seconds"),
            F.coalesce(F.nullifzero(F.avg("pages_fetched")), F.lit(1.0)).alias("pages"),
            F.avg(F.col("nonstop_pass").cast("int")).alias("nonstop_share"),
            F.coalesce(F.avg("nonstop_pages_fetched"), F.lit(0.0)).alias(
                "nonstop_pages"
            ),
        )
    )
    return costs.withColumn(
        "requests", F.col("pages") + F.col("nonstop_share") * F.col("nonstop_pages")
    )


def _compute_daily_totals(
    due_dates: DataFrame, pattern_metrics: DataFrame, days: DataFrame
) -> DataFrame:
    """Sum trip pattern metrics over ``due_dates`` for every row of ``days``, with zeros where nothing is due."""
    metric_cols = [
        name for name in pattern_metrics.columns if name not in TRIP_PATTERN_KEY
    ]
    due_metrics = due_dates.join(pattern_metrics, TRIP_PATTERN_KEY).select(
        *days.columns, *metric_cols
    )
    zero_metrics = days.withColumns(dict.fromkeys(metric_cols, F.lit(0)))
    return (
        due_metrics.unionByName(zero_metrics)
        .groupBy(*days.columns)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _count_routes_per_shape(schedule: Schedule) -> DataFrame:
    return schedule.routes.groupBy(*TRIP_PATTERN_KEY).agg(
        F.count("*").alias("searches")
    )


def _value_on_peak_day(value: str) -> Column:
    return F.min_by(value, F.struct(-F.col("searches"), "search_date"))


def daily_load(
    schedule: Schedule,
    days: DataFrame,
    costs: DataFrame,
    target_hours: float = TARGET_HOURS,
) -> DataFrame:
    """Estimate daily searches, page requests, runtime and the gap between searches when paced to ``target_hours``."""
    listings = F.col("listings")
    pattern_metrics = (
        schedule.routes.groupBy(*COST_KEY, *TRIP_PATTERN_KEY)
        .agg(F.count("*").alias("listings"))
        .join(costs.select(*COST_KEY, "seconds", "requests"), COST_KEY, "left")
        .groupBy(*TRIP_PATTERN_KEY)
        .agg(
            F.sum(listings).alias("searches"),
            F.sum(
                listings * F.coalesce("requests", get_default_cost(DEFAULT_REQUESTS))
            ).alias("requests"),
            F.sum(
                listings
                * (
                    F.coalesce("seconds", get_default_cost(DEFAULT_SECONDS))
                    + PAUSE_SECONDS
                )
            ).alias("seconds"),
        )
    )
    gap_seconds = F.try_divide(
        target_hours * 3600 - F.col("seconds"), F.col("searches")
    )
    totals = _compute_daily_totals(get_due_dates(schedule, days), pattern_metrics, days)
    return totals.withColumn("gap_seconds", F.greatest(gap_seconds, F.lit(0.0)))


def summarise_load(
    daily_totals: DataFrame, limit: int, searches_per_hour: float | None
) -> DataFrame:
    """Summarise ``daily_load`` in one row: averages, the peak day, and whether every day is within ``limit``."""
    days_over_limit = F.count_if(F.col("searches") > limit)
    return daily_totals.agg(
        F.count("*").cast("int").alias("days"),
        F.avg("searches").alias("avg_searches"),
        _value_on_peak_day("search_date").alias("worst_day"),
        F.max("searches").alias("worst_searches"),
        days_over_limit.cast("int").alias("days_over_limit"),
        (days_over_limit == 0).alias("within_limit"),
        F.avg("requests").alias("avg_requests"),
        F.max("requests").alias("max_requests"),
        (F.avg("seconds") / 3600).alias("avg_hours"),
        (F.max("seconds") / 3600).alias("max_hours"),
        F.avg("gap_seconds").alias("avg_gap_seconds"),
        _value_on_peak_day("gap_seconds").alias("worst_gap_seconds"),
        (F.max("searches") / F.lit(searches_per_hour).cast("double")).alias(
            "cap_hours"
        ),
    )


def compute_peak_day_breakdown(schedule: Schedule, days: DataFrame) -> DataFrame:
    """Count the peak day's searches by route and, separately, by departure tier."""
    totals = _compute_daily_totals(
        get_due_dates(schedule, days), _count_routes_per_shape(schedule), days
    )
    peak_day = totals.agg(_value_on_peak_day("search_date").alias("search_date"))
    peak_searches = due_searches(schedule, peak_day).withColumns(
        {
            "days_out": F.datediff("depart_date", "search_date"),
            "level_no": F.lit(BASE_LEVEL_NO),
        }
    )
    tier_label = F.format_string(
        "<= %dd every %dd", "tier.max_days_out", "tier.every_days"
    )
    labels = F.create_map(
        F.lit("route"),
        F.concat_ws("-", *ROUTE_KEY),
        F.lit("tier"),
        F.when(F.col("tier").isNull(), "outside").otherwise(tier_label),
    )
    return (
        with_tier(peak_searches, schedule.tiers)
        .select(
            F.explode(labels).alias("dimension", "label"),
            F.col("search_date").alias("worst_day"),
        )
        .groupBy("dimension", "label", "worst_day")
        .agg(F.count("*").alias("searches"))
    )


def _count_trips(schedule: Schedule, due_dates: DataFrame) -> DataFrame:
    """Compute ``TRIP_COUNT_COLUMNS`` per level, route and *series* (trips with the same length and departure weekday).

    Date shifts can map several of a route's trip patterns to the same series. Its counts depend only on that *mix*
    of patterns, which the date grids keep small, so trips are expanded once per mix rather than per route.
    """
    series = F.struct(
        F.weekday("depart_date").alias("day"),
        F.datediff("return_date", "depart_date").alias("length"),
    )
    pattern_key = ["level_no", "series", *TRIP_PATTERN_KEY]
    mix_key = ["level_no", "series", "mix"]
    pattern_checks = materialise_lookup_table(
        due_dates.withColumn("series", series)
        .groupBy(*pattern_key, "depart_date")
        .agg(
            F.count("*").alias("checks"),
            F.expr("bit_or(shiftleft(1, weekday(search_date)))").alias("weekday_bits"),
        )
    )
    route_patterns = schedule.routes.groupBy(*ROUTE_KEY, *TRIP_PATTERN_KEY).agg(
        F.count("*").alias("listings")
    )
    # Neither fan-out repartitions by the preceding grouping key, because Spark would skip that shuffle and
    # run the whole expansion in a single task.
    route_series = materialise(
        fan_out(
            route_patterns,
            pattern_checks.select(*pattern_key).distinct(),
            TRIP_PATTERN_KEY,
            spread_by=ROUTE_KEY,
        )
        .groupBy(*ROUTE_KEY, "level_no", "series")
        .agg(
            F.sort_array(F.collect_list(F.struct(*TRIP_PATTERN_KEY, "listings"))).alias(
                "mix"
            )
        )
    )
    pattern_mixes = (
        route_series.select(*mix_key).distinct().select("*", F.inline("mix"))
    )
    checks = F.col("checks")
    weekdays = F.col("weekdays")
    counts_by_mix = (
        fan_out(pattern_mixes, pattern_checks, pattern_key, spread_by=["mix"])
        .groupBy(*mix_key, "depart_date")
        .agg(
            F.sum(checks * F.col("listings")).alias("checks"),
            F.bit_count(F.bit_or("weekday_bits")).alias("weekdays"),
        )
        .groupBy(*mix_key)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(checks >= FREQUENT_MIN_CHECKS).alias("checked_often"),
            F.count_if(weekdays == 7).alias("all_weekdays"),
            F.count_if((checks >= SINGLE_WEEKDAY_MIN_CHECKS) & (weekdays == 1)).alias(
                "stuck_trips"
            ),
        )
    )
    return lookup_join(route_series, counts_by_mix, mix_key)


def compute_weekday_coverage(schedule: Schedule, days: DataFrame) -> DataFrame:
    """Measure how many trips are searched on every day of the week, per route and in total (null route).

    Always searching a trip on the same weekday would hide any day-of-week effect.
    """
    sum_exprs = [F.sum(name).alias(name) for name in TRIP_COUNT_COLUMNS]
    route_counts = (
        _count_trips(schedule, get_due_dates(schedule, days))
        .groupBy(F.struct(*ROUTE_KEY).alias("route"))
        .agg(*sum_exprs)
    )
    rollup_rows = route_counts.withColumn(
        "route", F.explode(F.array("route", F.lit(None)))
    )
    zeros = [F.lit(0).alias(name) for name in TRIP_COUNT_COLUMNS]
    zero_total = days.sparkSession.range(1, numPartitions=1).select(*zeros)
    coverage = F.try_divide("all_weekdays", "checked_often").alias("coverage")
    return (
        rollup_rows.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("route")
        .agg(*sum_exprs)
        .select(
            "route.*", "trips", "checked_often", "all_weekdays", coverage, "stuck_trips"
        )
    )


def estimate_load_by_level(schedule: Schedule, days: DataFrame) -> DataFrame:
    """Estimate the load each ramp level would generate if it replaced the schedule's base tiers."""
    ramp_tiers = schedule.listed_tiers.filter(F.col("level_no") >= 0)
    due_dates = get_due_dates(schedule, days, ramp_tiers)
    levels = ramp_tiers.groupBy("level_no").agg(F.min("level_name").alias("level_name"))
    level_days = days.withColumn(
        "levels", ramp_tiers.select(F.collect_set("level_no")).scalar()
    ).select(F.explode("levels").alias("level_no"), "search_date")
    load = (
        _compute_daily_totals(due_dates, _count_routes_per_shape(schedule), level_days)
        .groupBy("level_no")
        .agg(
            F.sum("searches").alias("searches"),
            F.avg("searches").alias("avg_searches"),
            _value_on_peak_day("search_date").alias("worst_day"),
            F.max("searches").alias("worst_searches"),
        )
    )
    single_weekday_counts = (
        _count_trips(schedule, due_dates)
        .groupBy("level_no")
        .agg(F.sum("stuck_trips").alias("stuck_trips"))
    )
    return (
        levels.join(load, "level_no")
        .join(single_weekday_counts, "level_no", "left")
        .fillna({"stuck_trips": 0})
    )
