"""Reports for tuning the schedule: shard size, daily limit, tier intervals and date grids.

Every search counts towards a site's rate limit. These reports estimate that limit and show which searches
yield new information.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.coverage import get_due_searches
from farelake.operators.days import collect_distinct_dates
from farelake.operators.ordering import (
    assign_sequence_blocks,
    with_preceding_aggregates,
)
from farelake.operators.prices import dollar_prices
from farelake.operators.records import has_failed, deduplicate_by_seq, was_blocked
from farelake.operators.run_log import RUN_KEY, run_totals
from farelake.operators.schedule import (
    BASE_LEVEL_NO,
    SHIFT_COLUMNS,
    Schedule,
    with_tier,
)
from farelake.schemas import ROUTE_KEY, ROUTE_DAY_KEY, SEARCH_KEY, SHARD_RUN_KEY
from farelake.vocabulary import DIRECT_SITES, REFUSAL_REASONS


def _floor_to_multiple(value: Column, step: int) -> Column:
    return value - F.pmod(value, F.lit(step))


def failures_by_position(records: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute the failure rate of direct-site searches, binned by the number of prior searches in the shard.

    A shard uses one IP address, so the bin where the rate starts to rise indicates the maximum shard size.
    """
    attempted = records.filter(
        (F.col("outcome") != "skipped") & F.col("site").isin(*DIRECT_SITES)
    )
    flags = deduplicate_by_seq(
        attempted,
        *SHARD_RUN_KEY,
        has_failed().alias("failed"),
        was_blocked().alias("blocked")
    )
    return (
        with_preceding_aggregates(
            assign_sequence_blocks(flags, "seq"),
            SHARD_RUN_KEY,
            ["seq"],
            sums={"earlier": F.lit(1)},
        )
        .groupBy(
            _floor_to_multiple(F.col("earlier"), bin_width).alias("searches_before")
        )
        .agg(
            F.count("*").alias("searches"),
            F.count_if("failed").alias("failed"),
            F.count_if("blocked").alias("bot_blocked"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("searches"))
    )


def refusals_by_daily_load(
    runs: DataFrame, log: DataFrame, bin_width: int = 100
) -> DataFrame:
    """Compute the share of days on which a connection was refused, binned by its logged searches that day.

    Skipped searches are included, or a refusal would understate that day's load. Unlogged runs are excluded.
    """
    logged_runs = runs.withColumn("run_date", F.col("run_date").cast("string")).join(
        run_totals(log), RUN_KEY
    )
    daily_load = logged_runs.groupBy("connection_id", "run_date").agg(
        F.sum("searches").alias("searches"),
        F.bool_or(F.col("stopped").isin(*REFUSAL_REASONS)).alias("refused"),
    )
    return (
        daily_load.groupBy(
            _floor_to_multiple(F.col("searches"), bin_width).alias("daily_searches")
        )
        .agg(F.count("*").alias("days"), F.count_if("refused").alias("days_refused"))
        .withColumn("refusal_rate", F.col("days_refused") / F.col("days"))
    )


def volatility_by_tier(schedule: Schedule, fares: DataFrame) -> DataFrame:
    """Measure changes in each search's cheapest USD fare between snapshots, grouped by the later snapshot's tier.

    ``daily_move`` is the sum of relative price changes divided by the total days between snapshots. A tier
    with a low value can be visited less often. Departures not covered by any tier are excluded.
    """
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("snapshot_date")
    price_changes = dollar_prices(fares).select(
        F.abs(F.col("cheapest") / F.lag("cheapest").over(search_window) - 1).alias(
            "move"
        ),
        F.datediff("snapshot_date", F.lag("snapshot_date").over(search_window)).alias(
            "days_between"
        ),
        F.datediff("depart_date", "snapshot_date").alias("days_out"),
    )
    changes_by_lead_time = (
        price_changes.dropna(subset="move")
        .groupBy("days_out")
        .agg(
            F.count("*").alias("looks"),
            F.count_if(F.col("move") > 0).alias("changed"),
            F.sum("move").alias("moved"),
            F.sum("days_between").alias("days"),
        )
    )
    return (
        with_tier(
            changes_by_lead_time.withColumn("level_no", F.lit(BASE_LEVEL_NO)),
            schedule.tiers,
        )
        .dropna(subset="tier")
        .groupBy("tier.tier_id", "tier.max_days_out", "tier.every_days")
        .agg(
            F.sum("looks").alias("looks"),
            F.sum("changed").alias("changed"),
            (F.sum("days") / F.sum("looks")).alias("avg_days_between"),
            (F.sum("moved") / F.sum("looks")).alias("avg_move"),
            (F.sum("moved") / F.sum("days")).alias("daily_move"),
        )
    )


def date_shift_savings(schedule: Schedule, fares: DataFrame) -> DataFrame:
    """Compute savings per route and date shift, relative to the unshifted trip of the same visit.

    Both trips need a USD fare from the same site and day. A shift that is rarely cheaper isn't worth
    searching.
    """
    priced_searches = get_due_searches(schedule, collect_distinct_dates(fares)).join(
        dollar_prices(fares), ROUTE_DAY_KEY
    )
    is_unshifted = (F.col("depart_shift") == 0) & (F.col("return_shift") == 0)
    # Each window partition is bounded by the size of the tier's date grid.
    visit_window = Window.partitionBy("snapshot_date", "route_id", "base_date")
    saving = F.col("saving")
    return (
        priced_searches.withColumn(
            "saving",
            F.min(F.when(is_unshifted, F.col("cheapest"))).over(visit_window)
            - F.col("cheapest"),
        )
        .filter(~is_unshifted & saving.isNotNull())
        .groupBy(*ROUTE_KEY, *SHIFT_COLUMNS)
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(saving > 0).alias("cheaper"),
            F.avg(saving).alias("avg_saving"),
            F.max(saving).alias("best_saving"),
        )
    )
