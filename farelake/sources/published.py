"""Published tables, partitioned by date: fares under ``snapshots/`` and search records under ``diagnostics/``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import FARES_ALL_VERSIONS, SEARCH_RECORDS
from farelake.sources.fare_store import FareStore
from farelake.sources.locations import Location, validate_paths
from farelake.sources.store import Store

SNAPSHOTS_DIR = "snapshots"
DIAGNOSTICS_DIR = "diagnostics"


def get_published_fare_store(
    spark: SparkSession, published_dir: str, *, copies_days: bool = False
) -> FareStore:
    """Return the fare store of a published directory."""
    return FareStore(spark, f"{published_dir}/{SNAPSHOTS_DIR}", copies_days=copies_days)


def get_published_record_store(
    spark: SparkSession, published_dir: str, *, copies_days: bool = False
) -> Store:
    """Return the search record store of a published directory."""
    return Store(
        spark,
        f"{published_dir}/{DIAGNOSTICS_DIR}",
        SEARCH_RECORDS,
        copies_days=copies_days,
    )


def _resolve_table_path(spark: SparkSession, path: str, subdir: str) -> str:
    validate_paths(spark, [path])
    location = Location(spark, path)
    return (
        f"{path}/{subdir}"
        if location.exists(SNAPSHOTS_DIR) or location.exists(DIAGNOSTICS_DIR)
        else path
    )


def resolve_fare_store(spark: SparkSession, path: str) -> FareStore:
    """Return the fare store for a table path or a published directory."""
    return FareStore(spark, _resolve_table_path(spark, path, SNAPSHOTS_DIR))


def read_fares(spark: SparkSession, path: str) -> DataFrame:
    """Read fares via ``resolve_fare_store``, matching columns by name. Columns missing from a file are null."""
    return resolve_fare_store(spark, path).read()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read search records from a table path or a published directory, matching columns by name."""
    return Store(
        spark, _resolve_table_path(spark, path, DIAGNOSTICS_DIR), SEARCH_RECORDS
    ).read()


def archive_snapshots(fares: DataFrame, published_dir: str, commit_name: str) -> int:
    """Publish fares once per ``commit_name``, preserving their schema version and any retired columns."""
    return FareStore(
        fares.sparkSession, f"{published_dir}/{SNAPSHOTS_DIR}", fares.schema
    ).append(fares, commit_name)


def read_all_versions(
    spark: SparkSession, published_dir: str, day: date | None = None
) -> DataFrame:
    """Read published fares across all schema versions, matching columns by name and including retired ones.

    An explicit schema avoids reading every file's footer. If ``day`` is given, only that partition is read.
    """
    return FareStore(
        spark, f"{published_dir}/{SNAPSHOTS_DIR}", FARES_ALL_VERSIONS
    ).read(None if day is None else [day])
