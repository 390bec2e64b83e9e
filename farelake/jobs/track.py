"""Daily tracking job that turns raw responses into stored and published fares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.breaker import BREAKER_FAILURE_THRESHOLD
from farelake.operators.joins import semi_join
from farelake.operators.offers.diagnostics import search_records
from farelake.operators.offers.normalise import (
    NormalisedCapture,
    select_fares,
    normalise,
    get_latest_searches_with_offers,
)
from farelake.operators.offers.polled import DEFAULT_PAGE_CAP
from farelake.operators.run_ends import compute_shard_outcomes, build_shard_summaries
from farelake.operators.run_log import OUTCOME_COUNTS, TOLERATED_FAILURES, shard_verdict
from farelake.schemas import LOG_KEY, RECORD_KEY, SEARCH_RUN_KEY, SHARD_RUN_KEY
from farelake.sources.fare_store import FareStore
from farelake.sources.locations import validate_paths
from farelake.sources.published import (
    get_published_fare_store,
    get_published_record_store,
    read_fares,
)
from farelake.sources.store import Store
from farelake.sources.summaries import get_summary_store
from farelake.sources.tables import get_capture_paths, read_capture
from farelake.workspace import (
    materialise,
    materialise_with_metrics,
    run_concurrently,
    temporary_workspace,
)


def _with_earlier_records(records: DataFrame, record_store: Store) -> DataFrame:
    """Union new records with those published by earlier captures of the same shard runs."""
    record_store.recover()
    if record_store.is_empty():
        return records
    existing_records = semi_join(
        record_store.read_days_of(records), records.select(*SHARD_RUN_KEY).distinct()
    )
    return records.union(
        materialise(
            existing_records.join(records, RECORD_KEY, "left_anti").select(
                *records.columns
            )
        )
    )


def _page_caps(searches: DataFrame) -> DataFrame:
    page_cap = F.max(F.coalesce("max_pages", F.lit(DEFAULT_PAGE_CAP)))
    return searches.groupBy(F.col("snapshot_date").alias("run_date"), "run_id").agg(
        page_cap.alias("max_pages")
    )


def publish_searches(
    normalised: NormalisedCapture,
    records: DataFrame,
    published: str,
    tolerated_failures: int = TOLERATED_FAILURES,
    breaker_after: int = BREAKER_FAILURE_THRESHOLD,
) -> dict:
    """Publish each search's retained fares and record, plus a summary per shard run. Return the summary totals.

    Superseded searches are also published, so every record's counts match its published fares.
    """
    spark = records.sparkSession
    record_store = get_published_record_store(spark, published)
    all_records = _with_earlier_records(records, record_store)

    def publish_summaries() -> dict:
        summaries = build_shard_summaries(
            materialise(compute_shard_outcomes(all_records, breaker_after))
        )
        summaries, totals = materialise_with_metrics(
            summaries.join(
                _page_caps(normalised.searches), ["run_date", "run_id"], "left"
            ),
            **{
                name: F.coalesce(F.sum(name), F.lit(0))
                for name in (*OUTCOME_COUNTS, "rows")
            },
            troubled_shards=F.count_if(
                F.col("tripped") | (shard_verdict(tolerated_failures) != "ok")
            ),
        )
        get_summary_store(spark, f"{published}/summaries").upsert(summaries, LOG_KEY)
        return totals

    totals, *_ = run_concurrently(
        spark,
        publish_summaries,
        lambda: record_store.upsert(records, RECORD_KEY),
        lambda: get_published_fare_store(spark, published).add_lacking(
            normalised.offers.filter("kept"), SEARCH_RUN_KEY
        ),
    )
    return totals


def track(
    spark: SparkSession,
    capture_dir: str,
    store: str,
    published: str,
    seed: str | None = None,
    tolerated_failures: int = TOLERATED_FAILURES,
    breaker_after: int = BREAKER_FAILURE_THRESHOLD,
) -> JobResult:
    """Normalise a capture, save its fares to the store, and publish fares, records and summaries.

    The latest search with retained offers overwrites its route-day in the store. Failed searches and
    searches of unknown sites only produce a search record. Every write is atomic and keyed, so the job
    is idempotent and can be rerun after an interruption at any point.

    The result table lists the latest search for each overwritten route-day. The result is not ok if a shard was
    blocked or ended early, had more than ``tolerated_failures`` failed searches, or had ``breaker_after``
    consecutive failures.
    """
    validate_paths(spark, [*get_capture_paths(capture_dir), seed], [store, published])
    fare_store = FareStore(spark, store)
    for target in (
        fare_store,
        get_published_fare_store(spark, published),
        get_published_record_store(spark, published),
    ):
        target.check_layout()

    def save_latest_fares(normalised: NormalisedCapture) -> DataFrame:
        latest_searches = materialise(
            get_latest_searches_with_offers(normalised.searches, normalised.offers)
        )
        fare_store.save(
            select_fares(normalised.offers, latest_searches),
            seed=read_fares(spark, seed) if seed else None,
        )
        return latest_searches

    def publish(normalised: NormalisedCapture) -> dict:
        records = materialise(search_records(normalised))
        return publish_searches(
            normalised, records, published, tolerated_failures, breaker_after
        )

    with temporary_workspace(spark, "track") as workspace:
        normalised = normalise(read_capture(spark, capture_dir), workspace)
        latest_searches, totals = run_concurrently(
            spark, lambda: save_latest_fares(normalised), lambda: publish(normalised)
        )
    return finish_job(
        "track", latest_searches, ok=totals["troubled_shards"] == 0, **totals
    )
