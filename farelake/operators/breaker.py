"""Circuit breaker and other stop conditions, evaluated against a shard run's records.

About 1% of searches fail at random, so several consecutive failures indicate that the site is blocking
requests, and further searches only prolong the block. A single CAPTCHA also indicates a block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import seconds_between
from farelake.functions.text import first_match
from farelake.operators.joins import lookup_join
from farelake.operators.ordering import (
    BLOCK_COLUMN,
    assign_sequence_blocks,
    with_preceding_aggregates,
)
from farelake.operators.records import has_failed, deduplicate_by_seq, was_blocked
from farelake.schemas import SHARD_RUN_KEY
from farelake.vocabulary import CAPTCHA_ERROR, SOURCE_UNAVAILABLE_ERROR

BREAKER_FAILURE_THRESHOLD = 5
MAX_RUN_HOURS = 20


def _affects_breaker() -> Column:
    """Check whether a record affects the circuit breaker.

    Skipped searches and exhausted keys do not reflect site health, so they neither extend nor reset a streak.
    """
    return (F.col("outcome") != "skipped") & ~F.col("error_type").eqNullSafe(
        SOURCE_UNAVAILABLE_ERROR
    )


def _aggregate_streaks(records: DataFrame, breaker_after: int) -> DataFrame:
    """Aggregate each shard run into one row per failure streak, plus one row for all non-failure records."""
    seq = F.col("seq")
    is_failure = F.col("failure")
    is_evaluated = F.col("judged")
    flags = deduplicate_by_seq(
        records,
        *SHARD_RUN_KEY,
        _affects_breaker().alias("judged"),
        (_affects_breaker() & has_failed()).alias("failure"),
        (F.col("error_type") == CAPTCHA_ERROR).alias("captcha"),
        was_blocked().alias("blocked"),
    )
    blocks = assign_sequence_blocks(flags, "seq")
    with_last_success = with_preceding_aggregates(
        blocks,
        SHARD_RUN_KEY,
        ["seq"],
        maxima={"last_success": F.when(is_evaluated & ~is_failure, seq)},
    )
    streak_id = F.when(is_failure, F.col("last_success")).alias("streak")
    # Each sequence block emits at most ``breaker_after`` sequence numbers per streak, regardless of streak length.
    partial_streaks = with_last_success.groupBy(
        *SHARD_RUN_KEY, BLOCK_COLUMN, is_failure, streak_id
    ).agg(
        F.slice(
            F.sort_array(F.collect_list(F.when(is_failure, seq))), 1, breaker_after
        ).alias("head"),
        F.max(F.when(is_evaluated, seq)).alias("last_seq"),
        F.min(F.when(is_evaluated & F.col("captcha"), seq)).alias("captcha_seq"),
        F.count_if(is_failure).alias("failures"),
        F.count_if(is_evaluated).alias("judged"),
        F.count_if("blocked").alias("bot_blocked"),
    )
    failure_seqs = F.sort_array(F.flatten(F.collect_list("head")))
    return partial_streaks.groupBy(*SHARD_RUN_KEY, "failure", "streak").agg(
        F.get(failure_seqs, 0).alias("first_seq"),
        F.get(failure_seqs, breaker_after - 1).alias("trip_seq"),
        F.max("last_seq").alias("last_seq"),
        F.min("captcha_seq").alias("captcha_seq"),
        *(F.sum(name).alias(name) for name in ("failures", "judged", "bot_blocked")),
    )


def find_failure_streaks(
    records: DataFrame, breaker_after: int = BREAKER_FAILURE_THRESHOLD
) -> DataFrame:
    """Return streaks of at least ``breaker_after`` failed searches. The breaker trips at ``trip_seq``."""
    return (
        _aggregate_streaks(records, breaker_after)
        .filter(F.col("failures") >= breaker_after)
        .select(
            "first_seq",
            *SHARD_RUN_KEY,
            "trip_seq",
            "last_seq",
            "failures",
            "bot_blocked",
        )
    )


def compute_breaker_states(
    records: DataFrame, breaker_after: int = BREAKER_FAILURE_THRESHOLD
) -> DataFrame:
    """Return each shard run's current and longest failure streak and, if its breaker opened, where and why."""
    captcha_seq = F.min("captcha_seq")
    trip_seq = F.min("trip_seq")
    opened_seq = F.least(captcha_seq, trip_seq)
    return (
        _aggregate_streaks(records, breaker_after)
        .groupBy(*SHARD_RUN_KEY)
        .agg(
            F.sum("judged").alias("judged"),
            F.coalesce(F.max_by("failures", "last_seq"), F.lit(0)).alias(
                "failures_in_row"
            ),
            F.max("failures").alias("longest_streak"),
            opened_seq.alias("opened_seq"),
            first_match(
                {
                    "captcha": opened_seq == captcha_seq,
                    "breaker": opened_seq == trip_seq,
                }
            ).alias("reason"),
        )
    )


def find_stop_points(
    records: DataFrame,
    breaker_after: int = BREAKER_FAILURE_THRESHOLD,
    max_run_hours: float = MAX_RUN_HOURS,
) -> DataFrame:
    """Find each shard run's first stop trigger (CAPTCHA, breaker or deadline) and count later records and attempts."""
    seq, stop_seq = F.col("seq"), F.col("stop_seq")
    run_starts = records.groupBy(*SHARD_RUN_KEY).agg(
        F.min("started_at").alias("run_start")
    )
    deadline_reached = (
        seconds_between(F.col("run_start"), F.col("started_at")) + F.col("seconds")
        >= max_run_hours * 3600
    )
    record_triggers = lookup_join(records, run_starts, SHARD_RUN_KEY).select(
        *SHARD_RUN_KEY,
        F.when(F.col("error_type") == CAPTCHA_ERROR, seq).alias("captcha"),
        F.when(deadline_reached, seq).alias("deadline"),
    )
    breaker_triggers = find_failure_streaks(records, breaker_after).select(
        *SHARD_RUN_KEY, F.col("trip_seq").alias("breaker")
    )
    first_seq_by_reason = {
        reason: F.min(reason) for reason in ("captcha", "breaker", "deadline")
    }
    earliest_seq = F.least(*first_seq_by_reason.values())
    stop_reason = first_match(
        {
            reason: trigger_seq == earliest_seq
            for reason, trigger_seq in first_seq_by_reason.items()
        }
    )
    stop_points = (
        record_triggers.unionByName(breaker_triggers, allowMissingColumns=True)
        .groupBy(*SHARD_RUN_KEY)
        .agg(earliest_seq.alias("stop_seq"), stop_reason.alias("reason"))
        .filter(stop_seq.isNotNull())
    )
    records_from_stop = lookup_join(records, stop_points, SHARD_RUN_KEY).filter(
        seq >= stop_seq
    )
    is_after_stop = seq > stop_seq
    return (
        deduplicate_by_seq(
            records_from_stop,
            *stop_points.columns,
            (F.col("outcome") != "skipped").alias("attempted"),
        )
        .groupBy(*stop_points.columns)
        .agg(
            F.count_if(is_after_stop).alias("records_after"),
            F.count_if(is_after_stop & F.col("attempted")).alias("attempted_after"),
        )
    )
