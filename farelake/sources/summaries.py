"""JSON summaries written by each shard on completion, and the CSV run log that consolidates them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.documents import allow_duplicate_keys, parse_document
from farelake.functions.text import first_match, lines
from farelake.operators.evaluation import with_column_computed_once
from farelake.schemas import (
    DATE,
    LOG_KEY,
    LONG,
    RUN_LOG,
    TEXT,
    conform_to_schema,
    table,
)
from farelake.sources.locations import Location, validate_paths
from farelake.sources.store import FORMAT_OPTIONS, Store
from farelake.sources.text_files import read_text_files

SPARK_PART_FILE_PATTERN = r"(^|/)part-\d+-[^/]*$"
SUMMARY_TYPE_OVERRIDES = {
    "run_date": DATE,
    "run_id": TEXT,
    "shard": TEXT,
    "error_types": TEXT,
    "stopped": TEXT,
}
SUMMARIES = table(
    **{
        name: SUMMARY_TYPE_OVERRIDES.get(name, LONG)
        for name in RUN_LOG.names
        if name != "start_delay_min"
    }
)


def get_summary_store(spark: SparkSession, summary_dir: str) -> Store:
    """Return the JSON Lines store that holds one summary per shard run."""
    return Store(spark, summary_dir, SUMMARIES, day=None, form="json")


def read_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Read summaries recursively: one per file, or one per line for part files written by the tracking job."""
    content = F.col("content")
    summaries = F.when(
        F.col("path").rlike(SPARK_PART_FILE_PATTERN), lines(content)
    ).otherwise(F.array(content))
    return read_text_files(spark, summary_dir, ".json").withColumn(
        "content", F.explode(summaries)
    )


def parse_summaries(files_df: DataFrame) -> DataFrame:
    """Parse each summary into a run log row of strings, with its ``path`` and a nullable ``error``."""
    allow_duplicate_keys(files_df)
    parsed_df = with_column_computed_once(
        files_df, "summary", parse_document(F.col("content")).try_cast(RUN_LOG)
    )
    errors = {
        "json": F.col("summary").isNull(),
        "key": F.concat(*(f"summary.{name}" for name in LOG_KEY)).isNull(),
    }
    return parsed_df.select("path", first_match(errors).alias("error"), "summary.*")


def get_run_log_store(spark: SparkSession, log_dir: str) -> Store:
    """Return the CSV store maintained by the run-log job."""
    return Store(spark, log_dir, RUN_LOG, day=None, form="csv")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the run log from a store, or from a single CSV file that may have missing or reordered columns."""
    validate_paths(spark, [path])
    location = Location(spark, path)
    if location.is_file():
        return conform_to_schema(
            spark.read.options(**FORMAT_OPTIONS["csv"]).csv(location.pattern()), RUN_LOG
        )
    return get_run_log_store(spark, path).read()
