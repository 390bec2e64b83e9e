"""Streaming jobs that monitor data collection: search records, circuit breakers, cooldowns and alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.breaker import BREAKER_FAILURE_THRESHOLD, compute_breaker_states
from farelake.operators.joins import materialise_lookup_table, semi_join
from farelake.operators.load import LoadLimits, compute_cooldowns
from farelake.operators.run_log import OUTCOME_COUNTS, refusal_alerts
from farelake.schemas import (
    LOG_KEY,
    LONG,
    RECORD_KEY,
    RUN_LOG,
    RUNS,
    SEARCH_RECORDS,
    SHARD_RUN_KEY,
    TEXT,
    create_empty_df,
    table,
)
from farelake.sources.locations import validate_paths
from farelake.sources.published import get_published_record_store
from farelake.sources.store import Store
from farelake.streaming.files import (
    MicroBatchConfig,
    read_parquet_stream,
    start_upsert_stream,
    start,
)
from farelake.workspace import materialise

OUTCOMES = table(
    **{
        name: SEARCH_RECORDS[name].dataType
        for name in ("seq", *SHARD_RUN_KEY, "outcome", "error_type")
    }
)
ALERTS = table(
    **dict.fromkeys([*LOG_KEY, "reason"], TEXT),
    **dict.fromkeys(OUTCOME_COUNTS, LONG),
    message=TEXT,
)


def publish_records(
    spark: SparkSession,
    source: str,
    published: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Publish each search record exactly once under ``diagnostics/``, partitioned by snapshot date.

    A duplicate has the same date as the original however late it arrives, so records are deduplicated against
    the published partition. This avoids unbounded state and makes replayed or retried batches idempotent.
    """
    validate_paths(spark, [source], [published, state])
    record_store = get_published_record_store(spark, published)
    records_df = read_parquet_stream(spark, source, SEARCH_RECORDS, pace)
    return start(
        records_df,
        lambda batch_df, _batch_name: record_store.add_missing(
            batch_df.distinct(), RECORD_KEY
        ),
        state,
        pace,
    )


def get_breaker_store(spark: SparkSession, path: str) -> Store:
    """Return the ``watch_breakers`` table, partitioned by snapshot date."""
    return Store(
        spark, path, compute_breaker_states(create_empty_df(spark, OUTCOMES)).schema
    )


def watch_breakers(
    spark: SparkSession,
    source: str,
    board: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
    breaker_after: int = BREAKER_FAILURE_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of circuit breaker state per shard run, updating the shard runs in each batch.

    A late-arriving success can split a failure streak that was already counted, so a counter is not enough.
    Instead, outcomes are stored in a narrow table and the affected shard runs are recomputed from it. Unlike
    per-key state, this never holds an entire run in one task.
    """
    validate_paths(spark, [source], [board, state])
    outcome_store = Store(spark, f"{state}/outcomes", OUTCOMES)
    breaker_store = get_breaker_store(spark, board)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        outcome_store.append(batch_df, batch_name)
        affected_runs_df = materialise_lookup_table(
            batch_df.select(*SHARD_RUN_KEY).distinct()
        )
        states_df = compute_breaker_states(
            semi_join(outcome_store.read_days_of(batch_df), affected_runs_df),
            breaker_after,
        )
        breaker_store.exchange(affected_runs_df, states_df, batch_name)

    return start(
        read_parquet_stream(spark, source, SEARCH_RECORDS, pace).select(
            *OUTCOMES.names
        ),
        process_batch,
        state,
        pace,
    )


def watch_cooldowns(
    spark: SparkSession,
    source: str,
    board: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
    limits: LoadLimits = LoadLimits(),
) -> StreamingQuery:
    """Maintain a table of each connection's latest refusal and cooldown. State is one row per connection."""
    validate_paths(spark, [source], [board, state])
    cooldowns_df = compute_cooldowns(
        read_parquet_stream(spark, source, RUNS, pace), limits
    )
    return start_upsert_stream(
        cooldowns_df,
        ["connection_id"],
        Store(spark, board, cooldowns_df.schema, day=None),
        state,
        pace,
    )


def get_alert_store(spark: SparkSession, outbox: str, status: str = "raised") -> Store:
    """Return the outbox table for a status: 'raised' for all alerts, or 'sent' for those already delivered."""
    return Store(spark, f"{outbox}/{status}", ALERTS, day=None, form="json")


def raise_alerts(
    spark: SparkSession,
    source: str,
    outbox: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Write one alert per refused shard to the outbox, deduplicating repeated log rows."""
    validate_paths(spark, [source], [outbox, state])
    alert_store = get_alert_store(spark, outbox)
    alerts_df = refusal_alerts(read_parquet_stream(spark, source, RUN_LOG, pace))
    return start(
        alerts_df,
        lambda batch_df, _batch_name: alert_store.add_missing(
            batch_df.dropDuplicates(LOG_KEY), LOG_KEY
        ),
        state,
        pace,
    )


def deliver_alerts(
    spark: SparkSession, outbox: str, send: Callable[[str], object]
) -> int:
    """Call ``send`` with the message of each unsent alert and return the number delivered.

    If ``send`` fails, the alerts already delivered are marked as sent and the rest are retried on the next call.
    """
    sent_store = get_alert_store(spark, outbox, "sent")
    sent_store.recover()
    unsent_df = materialise(
        get_alert_store(spark, outbox)
        .read()
        .join(sent_store.read(), LOG_KEY, "left_anti")
        .orderBy(*LOG_KEY)
    )
    sent_count, last_key = 0, None
    try:
        for *key, message in unsent_df.select(*LOG_KEY, "message").toLocalIterator():
            send(message)
            sent_count, last_key = sent_count + 1, key
    finally:
        if sent_count:
            sent_store.append(unsent_df.filter(F.array(*LOG_KEY) <= F.lit(last_key)))
    return sent_count
