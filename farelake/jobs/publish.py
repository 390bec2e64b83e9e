"""Jobs that publish fares and search records partitioned by date, so readers can fetch a single day."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.days import filter_snapshot_dates
from farelake.operators.joins import semi_join
from farelake.operators.publish_queue import (
    PART_KEY,
    PART_SIZE,
    QUEUE_KEY,
    assign_parts,
    summarise_parts,
    get_records_for_searches,
)
from farelake.schemas import RECORD_KEY, ROUTE_DAY_KEY, SEARCH_RUN_KEY, SHARD_RUN_KEY
from farelake.sources.locations import validate_paths
from farelake.sources.published import (
    resolve_fare_store,
    get_published_fare_store,
    get_published_record_store,
    read_fares,
    read_records,
)
from farelake.sources.store import Store
from farelake.workspace import materialise, materialise_with_metrics, run_concurrently


def publish_days(
    spark: SparkSession,
    fares_path: str,
    records_path: str,
    published_path: str,
    day: date | None = None,
) -> JobResult:
    """Publish all days, or only ``day``. Republishing a day overwrites its partition and leaves others unchanged.

    The result table holds the published fares.
    """
    validate_paths(spark, [fares_path, records_path], [published_path])
    date_filter = F.lit(True) if day is None else F.col("snapshot_date") == F.lit(day)
    source_store = resolve_fare_store(spark, fares_path)
    record_store = get_published_record_store(spark, published_path)
    fare_store = get_published_fare_store(
        spark, published_path, copies_days=source_store.has_day_folders()
    )
    fare_count, record_count = run_concurrently(
        spark,
        lambda: fare_store.replace_days(
            source_store.read().filter(date_filter), SEARCH_RUN_KEY
        ),
        lambda: record_store.replace_days(
            read_records(spark, records_path).filter(date_filter).distinct(),
            SHARD_RUN_KEY,
        ),
    )
    return finish_job(
        "publish", fare_store.read(), fares=fare_count, records=record_count
    )


def drain_queue(
    spark: SparkSession,
    fares_path: str,
    records_path: str,
    published_path: str,
    part_size: int = PART_SIZE,
) -> JobResult:
    """Incrementally publish queued searches in parts. The result table describes all parts.

    A part stays queued until it appears in the ``parts/`` manifest, which is updated only after its fares and
    records are published. An interrupted run is therefore completed by the next one without duplicating rows.
    A part that has gained fares is republished, adding only the new ones. Parts with an unsafe name are
    rejected and stay queued.
    """
    validate_paths(spark, [fares_path, records_path], [published_path])
    fares = read_fares(spark, fares_path)
    records = read_records(spark, records_path)
    part_assignments = materialise(assign_parts(records, part_size))
    parts, unsafe_counts = materialise_with_metrics(
        summarise_parts(part_assignments, fares), parts=F.count_if("unsafe")
    )
    manifest = Store(spark, f"{published_path}/parts", parts.schema, day=None)
    manifest.recover()

    safe_parts = parts.filter(~F.col("unsafe"))
    unpublished_keys = safe_parts.join(
        manifest.read(), parts.columns, "left_anti"
    ).select(*PART_KEY)
    pending_parts, pending_metrics = materialise_with_metrics(
        unpublished_keys, parts=F.count("*"), days=F.collect_set("snapshot_date")
    )
    pending_searches = part_assignments.join(pending_parts, PART_KEY, "left_semi")
    pending_fares = semi_join(
        filter_snapshot_dates(fares, pending_metrics["days"]),
        pending_searches.select(*ROUTE_DAY_KEY).distinct(),
    )
    pending_records = get_records_for_searches(
        filter_snapshot_dates(records, pending_metrics["days"]), pending_searches
    )
    fare_count, record_count = run_concurrently(
        spark,
        lambda: get_published_fare_store(spark, published_path).add_lacking(
            pending_fares, SEARCH_RUN_KEY
        ),
        lambda: get_published_record_store(
            spark, published_path, copies_days=True
        ).add_missing(pending_records, RECORD_KEY),
    )
    # A late-arriving record shifts the later parts of its run, so always upsert all of a run's parts together.
    manifest.upsert(
        safe_parts.join(
            pending_parts.select(*QUEUE_KEY).distinct(), QUEUE_KEY, "left_semi"
        ),
        QUEUE_KEY,
    )
    counts = {
        "parts": pending_metrics["parts"],
        "parts_refused": unsafe_counts["parts"],
        "fares": fare_count,
        "records": record_count,
    }
    return finish_job("drain queue", parts, ok=unsafe_counts["parts"] == 0, **counts)
