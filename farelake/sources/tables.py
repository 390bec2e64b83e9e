"""Read input tables with explicit schemas to avoid the cost of schema inference.

A *data directory* stores each table as ``NAME.parquet``. A published directory can be used instead to provide
``fares`` and ``search_records``, or a fare store to provide ``fares``.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.errors import InputError
from farelake.operators.offers.normalise import Capture
from farelake.operators.schedule import Schedule
from farelake.sources.locations import Location
from farelake.sources.published import DIAGNOSTICS_DIR, SNAPSHOTS_DIR
from farelake.sources.store import PARTITION_COLUMN, Store

TABLES = {
    "fares": schemas.FARES,
    "search_records": schemas.SEARCH_RECORDS,
    "searches": schemas.SEARCHES,
    "responses": schemas.RESPONSES,
    "routes": schemas.ROUTES,
    "tiers": schemas.TIERS,
    "metro_airports": schemas.METRO_AIRPORTS,
    "fx_rates": schemas.FX_RATES,
    "runs": schemas.RUNS,
    "run_log": schemas.RUN_LOG,
    "input_files": schemas.INPUT_FILES,
}
PUBLISHED_TABLES = {"fares": SNAPSHOTS_DIR, "search_records": DIAGNOSTICS_DIR}
CAPTURE_TABLES = ("searches", "responses", "metro_airports", "fx_rates")


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory: a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    location = Location(spark, data_dir)
    if location.exists(f"{name}.parquet"):
        return spark.read.schema(TABLES[name]).parquet(
            location.pattern(f"{name}.parquet")
        )
    if name in PUBLISHED_TABLES and location.exists(PUBLISHED_TABLES[name]):
        return Store(spark, f"{data_dir}/{PUBLISHED_TABLES[name]}", TABLES[name]).read()
    if name == "fares" and location.glob(f"{PARTITION_COLUMN}=*"):
        return Store(spark, data_dir, TABLES[name]).read()
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory. Raise ``InputError`` if it is missing."""
    df = _find_table(spark, data_dir, name)
    if df is None:
        raise InputError(f"{data_dir} has no table {name}")
    return df


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in a data directory as a temporary view of the same name, for SQL queries."""
    for name in TABLES:
        if (df := _find_table(spark, data_dir, name)) is not None:
            df.createOrReplaceTempView(name)


def get_capture_paths(data_dir: str) -> list[str]:
    """Return the paths of the tables required by ``read_capture``."""
    return [get_table_path(data_dir, name) for name in CAPTURE_TABLES]


def read_capture(spark: SparkSession, data_dir: str) -> Capture:
    """Read the searches and raw responses in a data directory, with the lookup tables needed to parse them."""
    return Capture(*(read_table(spark, data_dir, name) for name in CAPTURE_TABLES))


def read_schedule(spark: SparkSession, data_dir: str, **settings) -> Schedule:
    """Build a schedule from a data directory's ``routes`` and ``tiers`` tables. See ``Schedule`` for the settings."""
    return Schedule(
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "tiers"),
        **settings,
    )
