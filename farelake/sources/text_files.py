"""Read small text files as rows of ``file_id``, ``path``, ``modified_at`` and ``content``.

Search lists, specs, legacy exports and summaries are validated per file, so each file is read as a single
row. The source is either a directory or a table that already contains the files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.ordering import with_global_row_number
from farelake.sources.locations import Location, validate_paths
from farelake.sources.tables import read_table


def read_text_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read one file, or recursively read all files ending in ``suffix``, assigning IDs from oldest to newest."""
    validate_paths(spark, [path])
    location = Location(spark, path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if location.is_file():
        relative_path = F.substring_index("path", "/", -1)
    else:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
        relative_path = F.substr("path", F.lit(len(location.url) + 2))
    since_epoch = F.make_dt_interval(
        secs=F.unix_millis("modificationTime").cast("decimal(18,0)") / 1000
    )
    files_df = reader.load(location.pattern()).select(
        relative_path.alias("path"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
            "modified_at"
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
    return with_global_row_number(files_df, ["modified_at", "path"], "file_id").select(
        "file_id", *files_df.columns
    )


def read_input_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the files of the given kind from a data directory's ``input_files`` table."""
    return (
        read_table(spark, data_dir, "input_files")
        .filter(F.col("kind") == kind)
        .drop("kind")
    )
