"""Compute which searches are due on each day.

A route has a *trip pattern*: a departure weekday and a number of nights. Each occurrence of that weekday
within the horizon is a *base date*. Its lead time (``days_out``) selects a *tier*, which sets the visit
interval and the grid of nearby dates to search. Due dates depend only on the calendar, so days are
independent, a missed run needs no backfill, and a whole year can be computed in one plan.

Routes with the same trip pattern share due dates. The calendar is therefore expanded per pattern, and
routes are joined last, or not at all when only totals are needed.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.arrays import first_item, named_struct
from farelake.functions.clock import day_ordinal
from farelake.operators.evaluation import repartition_for_fan_out
from farelake.operators.joins import fan_out
from farelake.operators.routes import get_valid_routes
from farelake.schemas import SEARCH_KEY, TIME_WINDOW_COLUMNS
from farelake.workspace import materialise

BASE_LEVEL_NO = -1
TRIP_PATTERN_KEY = ["weekday", "nights"]
SHIFT_COLUMNS = ["depart_shift", "return_shift"]


@dataclass(frozen=True)
class Schedule:
    """A route list and its tiers. ``sites`` filters the routes; ``level`` selects a ramp level by name."""

    listed_routes: DataFrame
    listed_tiers: DataFrame
    horizon_days: int = 365
    min_days_out: int = 1
    min_nights: int = 1
    sites: tuple[str, ...] | None = None
    level: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrames."""
        return self.listed_routes.sparkSession

    @cached_property
    def routes(self) -> DataFrame:
        """The cleaned, valid routes for the selected sites, materialised so that validation runs only once."""
        return materialise(get_valid_routes(self.listed_routes, self.sites))

    @cached_property
    def tiers(self) -> DataFrame:
        """The active tiers: those of ``level`` if set, relabelled as the base level, otherwise the base tiers."""
        is_selected = (
            F.col("level_no") == BASE_LEVEL_NO
            if self.level is None
            else F.col("level_name") == self.level
        )
        return self.listed_tiers.filter(is_selected).withColumn(
            "level_no", F.lit(BASE_LEVEL_NO)
        )


def build_calendar(spark: SparkSession, start: date, num_days: int = 1) -> DataFrame:
    """Build a DataFrame of consecutive ``search_date`` values beginning at ``start``."""
    offsets = spark.range(num_days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("search_date")
    )


def build_calendar_from_dates(spark: SparkSession, dates: list[date]) -> DataFrame:
    """Build a DataFrame with one ``search_date`` row for each of the given dates."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(dates).cast("array<date>")).alias("search_date")
    )


def with_tier(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the ``tier`` struct: the shortest-range tier of the row's ``level_no`` that covers its ``days_out``.

    Tiers are a small config table, so they are looked up in one sorted array to avoid a range join.
    """
    tier_struct = F.struct(
        "max_days_out",
        "tier_id",
        "level_no",
        "every_days",
        "day_offsets",
        "combos_per_visit",
    )
    sorted_tiers = tiers.select(F.sort_array(F.collect_list(tier_struct))).scalar()
    matching_tiers = F.filter(
        "ladder",
        lambda tier: (tier["level_no"] == F.col("level_no"))
        & (tier["max_days_out"] >= F.col("days_out")),
    )
    return (
        df.withColumn("ladder", sorted_tiers)
        .withColumn("tier", first_item(matching_tiers))
        .drop("ladder")
    )


def _explode_days_out(
    df: DataFrame, schedule: Schedule, start: Column, step: int
) -> DataFrame:
    horizon = F.lit(schedule.horizon_days)
    return df.withColumn(
        "days_out",
        F.explode(F.when(start <= horizon, F.sequence(start, horizon, F.lit(step)))),
    )


def _visit_counter() -> Column:
    """Return a counter that decrements daily. A base date is due when it is a multiple of the tier's interval.

    Base dates are seven days apart. Subtracting six per week makes the counters of consecutive base dates
    differ by one, which distributes visits evenly across the days of any interval.
    """
    return F.col("days_out") - 6 * F.floor(day_ordinal(F.col("base_date")) / 7)


def generate_base_dates(schedule: Schedule, search_date: date) -> DataFrame:
    """Generate each route's base dates as of ``search_date``, with their tier and the days until they are due."""
    first_days_out = schedule.min_days_out + F.pmod(
        F.col("weekday") - search_date.weekday() - schedule.min_days_out, F.lit(7)
    )
    routes = repartition_for_fan_out(
        schedule.routes.select("route_id", "weekday"), "route_id"
    )
    base_dates = _explode_days_out(
        routes, schedule, first_days_out, step=7
    ).withColumns(
        {
            "base_date": F.date_add(F.lit(search_date), "days_out"),
            "level_no": F.lit(BASE_LEVEL_NO),
        }
    )
    days_until_due = F.pmod(_visit_counter(), F.col("tier.every_days")).cast("int")
    return with_tier(base_dates, schedule.tiers).select(
        "route_id",
        "base_date",
        "days_out",
        "tier.tier_id",
        days_until_due.alias("slot"),
        days_until_due.eqNullSafe(0).alias("due"),
    )


def _build_shift_grids(schedule: Schedule, tiers: DataFrame) -> DataFrame:
    """Build the grid of bookable departure and return shifts per level, trip pattern and lead time."""
    levels = tiers.select(F.collect_set("level_no")).scalar()
    trip_patterns = (
        schedule.routes.select(*TRIP_PATTERN_KEY)
        .distinct()
        .withColumn("levels", levels)
    )
    patterns_by_level = trip_patterns.select(
        *TRIP_PATTERN_KEY, F.explode("levels").alias("level_no")
    )
    lead_times = _explode_days_out(
        patterns_by_level, schedule, F.lit(schedule.min_days_out), step=1
    )
    offsets = F.col("day_offsets")
    shifts = F.flatten(
        F.transform(
            offsets,
            lambda outbound: F.transform(
                offsets, lambda inbound: named_struct(out=outbound, back=inbound)
            ),
        )
    )

    def is_bookable(shift: Column) -> Column:
        nights = F.col("nights") + shift["back"] - shift["out"]
        return (F.col("days_out") + shift["out"] >= schedule.min_days_out) & (
            nights >= schedule.min_nights
        )

    return (
        with_tier(
            repartition_for_fan_out(lead_times, *TRIP_PATTERN_KEY, "days_out"), tiers
        )
        .select(
            *TRIP_PATTERN_KEY, "days_out", F.inline(F.array_compact(F.array("tier")))
        )
        .withColumn("grid", F.filter(shifts, is_bookable))
        .withColumn(
            "shifted",
            F.filter("grid", lambda shift: (shift["out"] != 0) | (shift["back"] != 0)),
        )
    )


def _explode_due_shifts(visits: DataFrame) -> DataFrame:
    """Explode each visit into one row per date shift to search.

    A grid within the tier's ``combos_per_visit`` is searched in full. Otherwise the unshifted trip is
    always searched and the other shifts rotate round-robin, resuming where the previous visit stopped.
    """
    grid = F.col("grid")
    nonzero_shifts = F.col("shifted")
    max_combos = F.col("combos_per_visit")
    needs_rotation = F.size(grid) > max_combos
    unshifted_count = (F.size(nonzero_shifts) < F.size(grid)).cast("int")
    search_count = F.when(needs_rotation & (F.size(nonzero_shifts) == 0), 1).otherwise(
        F.least(F.size(grid), max_combos)
    )
    visit_number = F.floor(-F.col("countdown") / F.col("every_days"))
    position = F.col("place")
    rotation_index = F.pmod(
        visit_number * (max_combos - unshifted_count) + position - unshifted_count,
        F.greatest(F.size(nonzero_shifts), F.lit(1)),
    )
    shift = (
        F.when(
            needs_rotation & (position < unshifted_count),
            named_struct(out=F.lit(0), back=F.lit(0)),
        )
        .when(needs_rotation, F.get(nonzero_shifts, rotation_index.cast("int")))
        .otherwise(F.get(grid, position))
    )
    exploded = visits.withColumn(
        "place",
        F.explode(F.when(search_count > 0, F.sequence(F.lit(0), search_count - 1))),
    )
    return exploded.withColumn("shift", shift)


def get_due_dates(
    schedule: Schedule, calendar: DataFrame, tiers: DataFrame | None = None
) -> DataFrame:
    """Return the travel dates due on each ``search_date`` in ``calendar``, per trip pattern rather than per route.

    ``tiers`` may contain several ramp levels, which are distinguished by ``level_no`` in the result.
    The grids are partitioned across all tasks. ``calendar`` has only one row per day, so it is broadcast.
    """
    grids = _build_shift_grids(schedule, schedule.tiers if tiers is None else tiers)
    visits = (
        grids.withColumn(
            "search_weekday", F.pmod(F.col("weekday") - F.col("days_out"), F.lit(7))
        )
        .join(
            F.broadcast(
                calendar.withColumn("search_weekday", F.weekday("search_date"))
            ),
            "search_weekday",
        )
        .withColumn("base_date", F.date_add("search_date", "days_out"))
        .withColumn("countdown", _visit_counter())
        .filter(F.col("countdown") % F.col("every_days") == 0)
    )
    return _explode_due_shifts(visits).select(
        "level_no",
        "search_date",
        *TRIP_PATTERN_KEY,
        "base_date",
        "tier_id",
        F.col("shift.out").alias("depart_shift"),
        F.col("shift.back").alias("return_shift"),
        F.date_add("base_date", "shift.out").alias("depart_date"),
        F.date_add("base_date", F.col("nights") + F.col("shift.back")).alias(
            "return_date"
        ),
    )


def due_searches(
    schedule: Schedule, calendar: DataFrame, tiers: DataFrame | None = None
) -> DataFrame:
    """Return the searches due on each ``search_date`` in ``calendar``. Duplicate routes yield duplicate searches.

    ``tiers``, if given, must belong to a single level and overrides the schedule's tiers.
    """
    searches = fan_out(
        schedule.routes,
        get_due_dates(schedule, calendar, tiers),
        TRIP_PATTERN_KEY,
        spread_by=["route_id"],
    )
    return searches.select(
        "search_date",
        "route_id",
        "base_date",
        "tier_id",
        *SEARCH_KEY,
        "nonstop_only",
        *SHIFT_COLUMNS,
        *TIME_WINDOW_COLUMNS,
    )
