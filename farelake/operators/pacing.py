"""Pace shards across the day so that sites see a steady request rate rather than a burst."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.text import first_match
from farelake.operators.breaker import MAX_RUN_HOURS
from farelake.operators.budget import (
    COST_KEY,
    DEFAULT_SECONDS,
    PAUSE_SECONDS,
    TARGET_HOURS,
    get_default_cost,
)
from farelake.operators.joins import lookup_join
from farelake.operators.ordering import (
    assign_sequence_blocks,
    with_preceding_aggregates,
)
from farelake.workspace import materialise_with_metrics

MAX_PAUSE_SECONDS = 600.0
# Shard runners terminate jobs that take much longer than this.
SHARD_HOURS = 5


def compute_shard_pacing(
    shards: DataFrame,
    costs: DataFrame,
    target_hours: float = TARGET_HOURS,
    shard_hours: float = SHARD_HOURS,
) -> DataFrame:
    """Schedule the assigned shards to run sequentially, with times in seconds from the start of the run.

    Each shard gets a share of ``target_hours`` proportional to its search count, capped at ``shard_hours``.
    Time left after the estimated ``costs`` is spread as a pause after each search, clamped to fixed limits.

    If a limit keeps a shard from matching its share, ``limited_by`` names it, and the run ends earlier or
    later than the target. ``past_deadline`` flags shards that would end after ``MAX_RUN_HOURS``.
    """
    workload_df = (
        lookup_join(shards, costs.select(*COST_KEY, "seconds"), COST_KEY, "left")
        .groupBy("shard_index")
        .agg(
            F.count("*").alias("searches"),
            F.sum(F.coalesce("seconds", get_default_cost(DEFAULT_SECONDS))).alias(
                "work_seconds"
            ),
        )
    )
    workload_df, metrics = materialise_with_metrics(
        workload_df, searches=F.sum("searches")
    )
    search_count = F.col("searches")
    work_seconds = F.col("work_seconds")
    proportional_hours = search_count * target_hours / F.lit(metrics["searches"])
    target_pause = (
        F.least(proportional_hours, F.lit(shard_hours)) * 3600 - work_seconds
    ) / search_count
    limit_conditions = {
        "shortest_pause": target_pause < PAUSE_SECONDS,
        "longest_pause": target_pause > MAX_PAUSE_SECONDS,
        "shard_hours": proportional_hours > shard_hours,
    }
    clamped_pause = F.greatest(
        F.least(target_pause, F.lit(MAX_PAUSE_SECONDS)), F.lit(PAUSE_SECONDS)
    )
    duration = work_seconds + search_count * F.col("pause_seconds")
    ends_at = F.col("starts_at") + duration
    paced_df = assign_sequence_blocks(
        workload_df.withColumn("pause_seconds", clamped_pause), "shard_index"
    )
    return with_preceding_aggregates(
        paced_df, [], ["shard_index"], sums={"starts_at": duration}
    ).select(
        *workload_df.columns,
        "pause_seconds",
        "starts_at",
        ends_at.alias("ends_at"),
        first_match(limit_conditions).alias("limited_by"),
        (ends_at > MAX_RUN_HOURS * 3600).alias("past_deadline"),
    )
