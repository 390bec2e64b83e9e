"""Fare table maintenance jobs: schema migration, merging, compaction and backfill."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.joins import semi_join
from farelake.operators.snapshots import (
    compute_compaction_totals,
    flag_latest_runs,
    find_reruns,
    find_runs_to_pull,
)
from farelake.schemas import (
    CLOCK,
    FARES,
    SEARCH_RUN_KEY,
    TEXT,
    conform_to_schema,
    table,
)
from farelake.sources.fare_store import FareStore
from farelake.sources.legacy_export import (
    keep_latest_file_per_route_day,
    parse_legacy_exports,
)
from farelake.sources.locations import Location, validate_paths
from farelake.sources.published import resolve_fare_store, read_fares
from farelake.sources.store import Store, quarantine_rows
from farelake.workspace import materialise, materialise_with_metrics, run_concurrently

EXPORT_KEY = ["path", "modified_at", "content_hash"]
LOADED_EXPORTS = table(path=TEXT, modified_at=CLOCK, content_hash=TEXT, change=TEXT)


def migrate(
    spark: SparkSession, source_path: str, target_path: str | None = None
) -> JobResult:
    """Migrate a fare table to the current schema and daily partitioning, in place or as a copy.

    Columns are matched by name. New columns are null and obsolete ones are dropped; all rows are preserved.
    """
    validate_paths(spark, [source_path], [target_path])
    if target_path is None:
        validate_paths(spark, [], [source_path])
    store = FareStore(
        spark,
        target_path or source_path,
        copies_days=FareStore(spark, source_path).has_day_folders(),
    )
    store.recover()
    source_fares = spark.read.option("mergeSchema", True).parquet(source_path)
    old_types, new_types = (
        {field.name: field.dataType for field in schema}
        for schema in (source_fares.schema, FARES)
    )
    if target_path is not None:
        store.append(source_fares, name="migration")
    elif old_types != new_types or store.has_undated_files():
        store.replace_all(source_fares)
    added_columns = [name for name in new_types if name not in old_types]
    dropped_columns = [name for name in old_types if name not in new_types]
    return finish_job(
        "migrate",
        store.read(),
        columns_added=added_columns,
        columns_dropped=dropped_columns,
    )


def pull(
    spark: SparkSession,
    published_path: str,
    local_path: str,
    merged_path: str | None = None,
) -> JobResult:
    """Append the latest published run of each route-day missing from a local fare table.

    Existing local rows are never modified. The table is migrated first. If ``merged_path`` is given, the table is
    migrated to that path and the new rows are appended there.
    """
    validate_paths(spark, [published_path], [merged_path or local_path])
    if (
        Location(spark, local_path).is_file()
        or not FareStore(spark, local_path).is_empty()
    ):
        migrate(spark, local_path, merged_path)
    source_store = resolve_fare_store(spark, published_path)
    target_store = FareStore(
        spark, merged_path or local_path, copies_days=source_store.has_day_folders()
    )
    target_store.recover()
    added_count = target_store.append(
        find_runs_to_pull(source_store.read(), target_store.read())
    )
    return finish_job("pull", target_store.read(), rows_added=added_count)


def replace_snapshots(
    spark: SparkSession,
    batch_path: str,
    store_path: str,
    batch_name: str,
    seed: str | None = None,
) -> JobResult:
    """Atomically overwrite the stored fares for every route-day in a batch.

    Rows with a null in their route-day key replace nothing, so ``batch_name`` acts as an idempotency key that
    prevents a retry from duplicating them.
    """
    validate_paths(spark, [batch_path, seed], [store_path])
    store = FareStore(spark, store_path)
    already_applied = store.has_applied(batch_name)
    store.save(
        read_fares(spark, batch_path),
        batch_name,
        read_fares(spark, seed) if seed else None,
    )
    return finish_job("replace", store.read(), applied=not already_applied)


def compact(spark: SparkSession, published_path: str, target_path: str) -> JobResult:
    """Write the latest run of each route-day to ``target_path``. The result table shows what reruns superseded."""
    validate_paths(spark, [published_path], [target_path])
    source_store = resolve_fare_store(spark, published_path)
    fares = source_store.read()
    flagged_fares = flag_latest_runs(fares, find_reruns(fares))
    target_store = FareStore(
        spark, target_path, copies_days=source_store.has_day_folders()
    )
    kept_count = target_store.replace_days(
        flagged_fares.filter("is_newest"), SEARCH_RUN_KEY
    )
    return finish_job(
        "compact", compute_compaction_totals(flagged_fares), rows_kept=kept_count
    )


def _get_committed_exports(ledger: Store, fare_store: FareStore) -> DataFrame:
    """Return the ledger entries whose change was committed to the fare store.

    Files are added to the ledger before their fares are written, so it may also contain uncommitted entries.
    """
    entries = ledger.read()
    committed_ids = [
        change_id
        for (change_id,) in entries.select("change").distinct().collect()
        if fare_store.has_applied(change_id)
    ]
    return entries.filter(F.col("change").isin(committed_ids))


def backfill(
    exports: DataFrame, store_path: str, rejects_path: str, seed: str | None = None
) -> JobResult:
    """Load legacy CSV exports (see ``sources.text_files``) into a store, each dated by its modification time.

    A file with any invalid value is skipped entirely and listed in ``rejects_path``. The rest are loaded in a
    single commit. Loaded files are tracked by path, modification time and content hash and skipped on later runs,
    so a folder can be reloaded once its rejected files are fixed.
    """
    spark = exports.sparkSession
    validate_paths(spark, [seed], [store_path, rejects_path])
    fare_store = FareStore(spark, store_path)
    ledger = Store(spark, f"{store_path}/_backfilled/files", LOADED_EXPORTS, day=None)
    fare_store.check_layout()
    lines = materialise(parse_legacy_exports(exports))
    rejected_files = (
        lines.filter(F.col("error").isNotNull())
        .select("file_id", "path", "error")
        .distinct()
    )

    def load_new_files() -> int:
        new_files, counts = materialise_with_metrics(
            exports.select(
                "file_id",
                "path",
                "modified_at",
                F.sha2("content", 256).alias("content_hash"),
            )
            .join(rejected_files, "file_id", "left_anti")
            .join(_get_committed_exports(ledger, fare_store), EXPORT_KEY, "left_anti"),
            files=F.count("*"),
        )
        new_fares = semi_join(
            keep_latest_file_per_route_day(lines.filter(F.col("error").isNull())),
            new_files.select("file_id"),
        )
        change_id = f"backfill-{uuid.uuid4().hex}"
        ledger.append(new_files.withColumn("change", F.lit(change_id)))
        fare_store.save(
            materialise(conform_to_schema(new_fares, FARES)),
            change_id,
            read_fares(spark, seed) if seed else None,
        )
        return counts["files"]

    rejected_count, loaded_count = run_concurrently(
        spark, lambda: quarantine_rows(rejected_files, rejects_path), load_new_files
    )
    return finish_job(
        "backfill",
        fare_store.read(),
        files_loaded=loaded_count,
        files_rejected=rejected_count,
    )
