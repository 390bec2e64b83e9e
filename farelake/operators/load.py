"""Load limits that keep a connection from being blocked: an hourly cap, deadlines, a cooldown and a ramp-up.

A connection's status is always derived from its run history, so no separate state needs to be persisted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.functions.clock import at_minute, hours, minutes_between, seconds_between
from farelake.functions.text import is_blank
from farelake.operators.breaker import MAX_RUN_HOURS
from farelake.operators.budget import TARGET_HOURS
from farelake.operators.joins import lookup_join
from farelake.operators.ordering import assign_range_blocks, with_preceding_aggregates
from farelake.operators.records import deduplicate_by_seq
from farelake.schemas import SHARD_RUN_KEY
from farelake.vocabulary import DIRECT_SITES, REFUSAL_REASONS
from farelake.workspace import materialise

DAILY_CRON_PATTERN = r"^\s*(\d+)\s+(\d+)(?:\s|\z)"
# Searching stops 30 minutes before the next day's scheduled run. Pacing aims to finish an hour before that.
HOURS_UNTIL_HANDOVER = 23.5
PACING_MARGIN_HOURS = 1
REFUSALS_PER_CHUNK = 64


@dataclass(frozen=True)
class LoadLimits:
    """Per-connection rate limit, cooldown and ramp settings. ``searches_per_hour=None`` disables the cap."""

    searches_per_hour: float | None = 15
    cooldown_hours: float = 36
    clean_days_per_step: int = 7
    steps_down_on_block: int = 1


def hourly_cap_violations(
    records: DataFrame, searches_per_hour: float = LoadLimits.searches_per_hour
) -> DataFrame:
    """Return direct-site searches that started sooner after the previous one than the hourly cap allows."""
    order_cols = ["started_at", "seq"]
    direct_searches = records.filter(
        F.col("started_at").isNotNull() & F.col("site").isin(*DIRECT_SITES)
    )
    starts = assign_range_blocks(
        deduplicate_by_seq(direct_searches, *SHARD_RUN_KEY, "site", "started_at"),
        [*SHARD_RUN_KEY, *order_cols],
    )
    gaps = with_preceding_aggregates(
        starts, SHARD_RUN_KEY, order_cols, maxima={"previous": F.struct(*order_cols)}
    ).select(
        "seq",
        *SHARD_RUN_KEY,
        "site",
        F.col("previous.seq").alias("previous_seq"),
        seconds_between(F.col("previous.started_at"), F.col("started_at")).alias(
            "gap_seconds"
        ),
    )
    return gaps.filter(F.col("gap_seconds") < 3600 / searches_per_hour)


def with_deadlines(
    runs: DataFrame,
    max_run_hours: float = MAX_RUN_HOURS,
    target_hours: float = TARGET_HOURS,
) -> DataFrame:
    """Add each run's scheduled time, start delay, deadline and target end time for pacing.

    The scheduled time is null unless ``cron`` starts with a literal minute and hour.
    """
    started_at = F.col("started_at")
    scheduled_at = F.col("scheduled_at")
    minute, hour = (
        F.regexp_extract("cron", DAILY_CRON_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    scheduled_same_day = at_minute(
        started_at.cast("date"), F.when((minute < 60) & (hour < 24), hour * 60 + minute)
    )
    pace_until = F.least(
        started_at + hours(target_hours), F.col("deadline") - hours(PACING_MARGIN_HOURS)
    )
    return (
        runs.withColumn("scheduled_at", scheduled_same_day)
        .withColumn(
            "scheduled_at",
            F.when(scheduled_at > started_at, scheduled_at - hours(24)).otherwise(
                scheduled_at
            ),
        )
        .withColumn("start_delay_min", minutes_between(scheduled_at, started_at))
        .withColumn(
            "deadline",
            F.least(
                started_at + hours(max_run_hours),
                scheduled_at + hours(HOURS_UNTIL_HANDOVER),
            ),
        )
        .withColumn("pace_until", pace_until)
    )


def _build_refusal_struct() -> Column:
    """Build a struct that sorts refused runs by finish time. It is null for all other runs."""
    is_refused = F.col("finished_at").isNotNull() & F.col("stopped").isin(
        *REFUSAL_REASONS
    )
    return F.when(is_refused, F.struct("finished_at", "run_base", "stopped"))


def compute_cooldowns(runs: DataFrame, limits: LoadLimits = LoadLimits()) -> DataFrame:
    """Return each connection's latest refusal and cooldown end time. ``runs`` may be a streaming DataFrame."""
    latest_refusal = F.max(_build_refusal_struct())
    return runs.groupBy("connection_id").agg(
        F.count("*").alias("runs"),
        F.count(_build_refusal_struct()).alias("refusals"),
        latest_refusal["finished_at"].alias("refused_at"),
        latest_refusal["stopped"].alias("refusal"),
        (latest_refusal["finished_at"] + hours(limits.cooldown_hours)).alias(
            "cooldown_until"
        ),
    )


def cooldown_violations(
    runs: DataFrame, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Return runs that started while their connection was in cooldown after another run's refusal.

    Start and refusal events are merged into one timeline, and the latest refusal is forward-filled.
    """
    events = F.array(
        named_struct(at=F.col("started_at"), is_start=F.lit(True)),
        named_struct(at=F.col("own.finished_at"), is_start=F.lit(False)),
    )
    run_cols = ["run_base", "connection_id", "started_at"]
    order_cols = ["at", "is_start", "run_base"]
    timeline = (
        runs.withColumn("own", _build_refusal_struct())
        .select(*run_cols, "own", F.inline(events))
        .dropna(subset="at")
    )
    forward_filled = with_preceding_aggregates(
        assign_range_blocks(timeline, ["connection_id", *order_cols]),
        ["connection_id"],
        order_cols,
        maxima={"earlier": F.when(~F.col("is_start"), F.col("own"))},
    )
    # If a run is refused the instant it starts, its start event sees its own refusal.
    # The previous refusal then comes from its refusal event instead.
    prior_refusals = forward_filled.filter(
        (F.col("at") <= F.col("started_at"))
        & (F.col("earlier.run_base") != F.col("run_base"))
    )
    latest_refusal = F.max("earlier")
    return (
        prior_refusals.groupBy(*run_cols)
        .agg(
            latest_refusal["run_base"].alias("refused_run"),
            latest_refusal["stopped"].alias("refusal"),
            (latest_refusal["finished_at"] + hours(limits.cooldown_hours)).alias(
                "cooldown_until"
            ),
        )
        .filter(F.col("started_at") < F.col("cooldown_until"))
    )


def _compute_starting_levels(refusals: DataFrame, bound: int) -> DataFrame:
    """Compute each ``spell``'s starting level (``held``): a running sum of ``step``, clamped after each refusal.

    Window functions can't clamp intermediate results. Instead, chunks of refusals are reduced in parallel to
    transition tables that map an input level to an output level, and only those tables are applied in sequence.
    """

    def apply_steps(steps: Column, level: Column) -> Column:
        return F.aggregate(
            steps,
            level,
            lambda acc, step: F.least(F.greatest(acc + step, F.lit(0)), F.lit(bound)),
        )

    steps = F.col("refusals.step")
    preceding_chunks = (
        Window.partitionBy("connection_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transition_table = F.transform(
        F.sequence(F.lit(0), F.lit(bound)), lambda level: apply_steps(steps, level)
    )
    starting_levels = F.transform(
        "refusals",
        lambda refusal, index: named_struct(
            spell=refusal["spell"] + 1,
            held=apply_steps(F.slice(steps, 1, index + 1), F.col("first")),
        ),
    )
    return (
        refusals.groupBy(
            "connection_id", F.floor(F.col("spell") / REFUSALS_PER_CHUNK).alias("chunk")
        )
        .agg(F.sort_array(F.collect_list(F.struct("spell", "step"))).alias("refusals"))
        .withColumn("effect", transition_table)
        .withColumn("effects", F.collect_list("effect").over(preceding_chunks))
        .withColumn(
            "first",
            F.aggregate("effects", F.lit(0), lambda level, table: F.get(table, level)),
        )
        .select("connection_id", F.inline(starting_levels))
    )


def get_max_level(tiers: DataFrame) -> int:
    """Return the highest ramp level."""
    return max(tiers.agg(F.max("level_no")).first()[0] or 0, 0)


def _with_level_name(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``level_name`` from ``tiers``, a configuration table small enough to broadcast."""
    level_names = tiers.groupBy("level_no").agg(F.min("level_name").alias("level_name"))
    return df.drop("level_name").join(F.broadcast(level_names), "level_no", "left")


def compute_ramp_levels(
    runs: DataFrame, tiers: DataFrame, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Return the ramp level each finished run used, plus the resulting level and accumulated clean days.

    Enough clean days raise the level at the next start; a refusal lowers it and resets the count. A day
    counts once however often it is resumed, and does not count if it was stopped early.

    The history doesn't need to be replayed run by run. Within a period between two refusals (a ``spell``), the
    level is the starting level plus the clean days divided by the days per step. Starting levels are a
    clamped running sum across those periods.
    """
    max_level = get_max_level(tiers)
    days_per_step = limits.clean_days_per_step
    steps_down = limits.steps_down_on_block
    connection_key = ["connection_id"]
    order_cols = ["started_at", "run_base"]
    finished_runs = runs.filter(F.col("finished_at").isNotNull()).select(
        *connection_key, *order_cols, "run_date", "stopped"
    )
    is_clean = is_blank(F.col("stopped"))
    is_refused = F.col("stopped").isin(*REFUSAL_REASONS).eqNullSafe(True)

    runs_with_period = with_preceding_aggregates(
        assign_range_blocks(finished_runs, [*connection_key, *order_cols]),
        connection_key,
        order_cols,
        sums={"spell": is_refused.cast("int")},
        maxima={"last_clean": F.when(is_clean, F.struct(*order_cols, "run_date"))},
    )
    is_new_clean_day = is_clean & ~F.col("run_date").eqNullSafe(
        F.col("last_clean.run_date")
    )
    flagged_runs = runs_with_period.withColumn(
        "earned", is_new_clean_day.cast("int")
    ).drop("last_clean")
    runs_with_clean_days = materialise(
        with_preceding_aggregates(
            flagged_runs,
            [*connection_key, "spell"],
            order_cols,
            sums={"banked": F.col("earned")},
        )
    )

    steps_up = F.floor(F.col("banked") / days_per_step)
    refusals = runs_with_clean_days.filter(is_refused).withColumn(
        "step", (steps_up - steps_down).cast("int")
    )
    starting_levels = _compute_starting_levels(
        refusals, bound=max(max_level - steps_down, 0)
    )
    runs_with_levels = lookup_join(
        runs_with_clean_days, starting_levels, [*connection_key, "spell"], "left"
    ).fillna({"held": 0})
    level_used = F.least(F.col("held") + steps_up, F.lit(max_level))
    remaining_clean_days = (
        F.col("banked") + F.col("earned") - days_per_step * (level_used - F.col("held"))
    )
    return runs_with_levels.select(
        "run_base",
        "connection_id",
        "started_at",
        "run_date",
        level_used.cast("int").alias("level_used"),
        F.when(is_refused, F.greatest(level_used - steps_down, F.lit(0)))
        .otherwise(level_used)
        .cast("int")
        .alias("level_after"),
        F.when(is_refused, 0)
        .otherwise(remaining_clean_days)
        .cast("int")
        .alias("clean_days"),
    )


def get_connection_status(
    runs: DataFrame, tiers: DataFrame, now: Column, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Return each connection's ramp level, clean-day count and latest refusal, and whether it may start ``now``."""
    latest_run = F.max(F.struct("started_at", "run_base", "level_after", "clean_days"))
    current_levels = (
        compute_ramp_levels(runs, tiers, limits)
        .groupBy("connection_id")
        .agg(
            latest_run["level_after"].alias("level_no"),
            latest_run["clean_days"].alias("clean_days"),
        )
    )
    status = (
        compute_cooldowns(runs, limits)
        .join(current_levels, "connection_id", "left")
        .fillna({"level_no": 0, "clean_days": 0})
    )
    cooldown_until = F.col("cooldown_until")
    return (
        _with_level_name(status, tiers)
        .withColumn("cooldown_until", F.when(now < cooldown_until, cooldown_until))
        .select(
            "connection_id",
            "level_no",
            "level_name",
            "clean_days",
            "refusal",
            "refused_at",
            cooldown_until,
        )
        .withColumn("may_start", cooldown_until.isNull())
    )


def next_starts(
    runs: DataFrame, tiers: DataFrame, now: Column, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Return whether each connection may start a run ``now``, along with that run's level and deadlines.

    Any pending level increase is applied here. It depends only on the run history, so repeated calls are
    idempotent. The run uses the cron schedule of the connection's latest run.
    """
    may_start = F.col("may_start")
    level = F.col("level_no")
    should_step_up = (
        may_start
        & (F.col("clean_days") >= limits.clean_days_per_step)
        & (level < get_max_level(tiers))
    )
    schedules = runs.groupBy("connection_id").agg(
        F.max_by("cron", F.struct("started_at", "run_base")).alias("cron")
    )
    next_runs = (
        get_connection_status(runs, tiers, now, limits)
        .join(schedules, "connection_id")
        .withColumns(
            {
                "level_no": level + should_step_up.cast("int"),
                "started_at": F.when(may_start, now),
            }
        )
    )
    return with_deadlines(_with_level_name(next_runs, tiers)).select(
        "connection_id",
        "may_start",
        "cooldown_until",
        "level_no",
        "level_name",
        "deadline",
        "pace_until",
    )
