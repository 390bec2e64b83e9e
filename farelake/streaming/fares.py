"""Streaming jobs that maintain the fare store and the trip price table."""

from dataclasses import replace
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.jobs.track import publish_searches
from farelake.operators.joins import (
    materialise_lookup_table,
    semi_join,
    without,
    sparse_anti_join,
)
from farelake.operators.offers.diagnostics import search_records
from farelake.operators.offers.normalise import (
    Capture,
    select_fares,
    get_latest_searches,
    normalise,
    get_latest_searches_with_offers,
)
from farelake.operators.prices import summarise_trip_prices
from farelake.operators.snapshots import find_reruns, find_superseded_runs
from farelake.schemas import (
    CLOCK,
    FARES,
    LONG,
    ROUTE_DAY_KEY,
    SEARCH_RUN_KEY,
    SEARCHES,
    TRIP_KEY,
    create_empty_df,
    table,
)
from farelake.sources.fare_store import FareStore
from farelake.sources.locations import validate_paths
from farelake.sources.store import Store
from farelake.sources.tables import get_capture_paths, read_capture, get_table_path
from farelake.streaming.files import (
    MicroBatchConfig,
    read_parquet_stream,
    read_key_stream,
    start_upsert_stream,
    start,
)
from farelake.workspace import (
    materialise,
    materialise_with_metrics,
    run_concurrently,
    temporary_workspace,
)

LATEST_SEARCHES = table(
    **{name: FARES[name].dataType for name in ROUTE_DAY_KEY},
    finished_at=CLOCK,
    search_id=LONG,
)
ID_SLOTS, ID_RANGES = 4096, 16


def get_latest_search_store(spark: SparkSession, state: str) -> Store:
    """Return the state table in which ``track_searches`` records the latest stored search per route-day."""
    return Store(spark, f"{state}/winners", LATEST_SEARCHES)


def compute_id_ranges(searches_df: DataFrame) -> list[tuple[int, int]]:
    """Return at most ``ID_RANGES`` ranges that cover all search IDs and exclude the widest gaps."""
    min_max_exprs = F.min("search_id"), F.max("search_id")
    min_id, max_id = searches_df.agg(*min_max_exprs).first()
    if min_id is None:
        return []
    bucket = F.width_bucket("search_id", F.lit(min_id), F.lit(max_id), ID_SLOTS)
    bucket_ranges = sorted(
        row[1:] for row in searches_df.groupBy(bucket).agg(*min_max_exprs).collect()
    )
    gaps = sorted(
        ((left[1], right[0]) for left, right in pairwise(bucket_ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [min_id, max_id, *(bound for gap in gaps[: ID_RANGES - 1] for bound in gap)]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _build_capture(searches_df: DataFrame, stored_capture: Capture) -> Capture:
    """Build a capture for the given searches, filtering responses by ID range to enable data skipping."""
    id_filter = reduce(
        or_,
        (
            F.col("search_id").between(*bounds)
            for bounds in compute_id_ranges(searches_df)
        ),
        F.lit(False),
    )
    return replace(
        stored_capture,
        searches=searches_df,
        responses=stored_capture.responses.filter(id_filter),
    )


def track_searches(
    spark: SparkSession,
    capture_dir: str,
    store: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
    published: str | None = None,
) -> StreamingQuery:
    """Normalise and store each search as it finishes, so an interrupted run keeps its results.

    A search must arrive after its responses. Each route-day stores the retained offers of the latest
    search that had any; a late-arriving older search has no effect. If ``published`` is set, each batch's
    records, summaries and fares are also published there, including those of superseded searches.
    """
    validate_paths(spark, get_capture_paths(capture_dir), [store, state, published])
    fare_store = FareStore(spark, store)
    latest_search_store = get_latest_search_store(spark, state)

    def process_batch(searches_df: DataFrame, batch_name: str) -> None:
        with temporary_workspace(spark, "track-batch") as workspace:
            normalised = normalise(
                _build_capture(searches_df, read_capture(spark, capture_dir)), workspace
            )
            records_df = materialise(search_records(normalised)) if published else None
        candidates_df = get_latest_searches_with_offers(
            normalised.searches, normalised.offers
        )
        latest_search_store.recover()
        combined_df = candidates_df.unionByName(
            latest_search_store.read_days_of(normalised.searches)
        )
        updates_df = materialise(
            get_latest_searches(combined_df).join(
                candidates_df, "search_id", "left_semi"
            )
        )
        fares_df = select_fares(normalised.offers, updates_df)
        run_concurrently(
            spark,
            lambda: fare_store.exchange(
                updates_df.select(*ROUTE_DAY_KEY), fares_df, batch_name
            ),
            lambda: latest_search_store.upsert(updates_df, ROUTE_DAY_KEY, batch_name),
        )
        if published:
            publish_searches(normalised, records_df, published)

    return start(
        read_parquet_stream(
            spark, get_table_path(capture_dir, "searches"), SEARCHES, pace
        ),
        process_batch,
        state,
        pace,
    )


def ingest_snapshots(
    spark: SparkSession,
    source: str,
    store: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Ingest published fares into a store, keeping the latest run for each route-day.

    A newer run replaces the stored one, additional rows of the stored run are appended, and an older run is
    ignored. Identical rows are valid listings, so only the batch name distinguishes a replay from new data.

    If the source is itself a store, a rewritten file may repeat rows from the file it replaced. In that
    case, a stored run that reappears is fully reloaded from the current source data.
    """
    validate_paths(spark, [source], [store, state])
    source_store = FareStore(spark, source)
    target_store = FareStore(spark, store)

    def process_batch(keys_df: DataFrame, batch_name: str) -> None:
        target_store.recover()
        runs_df, metrics = materialise_with_metrics(
            keys_df.distinct(),
            files=F.collect_set("file"),
            days=F.collect_set("snapshot_date"),
        )
        stored_runs_df = (
            target_store.read(metrics["days"]).select(*SEARCH_RUN_KEY).distinct()
        )
        reruns_df = materialise_lookup_table(
            find_reruns(runs_df.drop("file").union(stored_runs_df))
        )
        delete_keys_df = (
            stored_runs_df.join(reruns_df, ROUTE_DAY_KEY)
            .filter("snapshot_datetime < newest")
            .select(*SEARCH_RUN_KEY)
        )
        incoming_df = source_store.read_files(metrics["files"])
        if source_store.may_be_rewritten():
            reload_keys_df = materialise_lookup_table(
                stored_runs_df.join(runs_df, SEARCH_RUN_KEY, "left_semi")
            )
            incoming_df = without(incoming_df, reload_keys_df).union(
                semi_join(source_store.read_days_of(reload_keys_df), reload_keys_df)
            )
            delete_keys_df = delete_keys_df.unionByName(reload_keys_df).distinct()
        target_store.exchange(
            delete_keys_df,
            sparse_anti_join(incoming_df, find_superseded_runs(runs_df, reruns_df)),
            batch_name,
        )

    return start(
        read_key_stream(spark, source, FARES, SEARCH_RUN_KEY, pace),
        process_batch,
        state,
        pace,
    )


def get_trip_price_store(spark: SparkSession, path: str) -> Store:
    """Return the ``watch_trip_prices`` table, partitioned by departure date so past trips are never rewritten."""
    return Store(
        spark,
        path,
        summarise_trip_prices(create_empty_df(spark, FARES)).schema,
        day="depart_date",
    )


def watch_trip_prices(
    spark: SparkSession,
    source: str,
    board: str,
    state: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Maintain a table of each trip's latest cheapest fare and all-time low. State is one row per trip."""
    validate_paths(spark, [source], [board, state])
    prices_df = summarise_trip_prices(read_parquet_stream(spark, source, FARES, pace))
    return start_upsert_stream(
        prices_df, TRIP_KEY, get_trip_price_store(spark, board), state, pace
    )
