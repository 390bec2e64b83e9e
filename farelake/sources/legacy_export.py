"""Parse legacy CSV exports that predate snapshots. Their schema varies and they have no snapshot date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import first_item
from farelake.functions.clock import iso_time, to_snapshot_time
from farelake.functions.text import (
    column_positions,
    parse_csv_fields,
    csv_fields,
    lines,
    strict_date,
    strict_flag,
    strict_integer,
    strict_number,
)
from farelake.operators.evaluation import (
    with_column_computed_once,
    repartition_for_fan_out,
)
from farelake.operators.joins import lookup_join
from farelake.schemas import CLOCK, DATE, DOUBLE, FARES, FLAG, INT, ROUTE_DAY_KEY

COLUMNS = [name for name in FARES.names if not name.startswith("snapshot_")]
PARSERS_BY_TYPE = {
    INT: strict_integer,
    DOUBLE: strict_number,
    DATE: strict_date,
    CLOCK: iso_time,
    FLAG: strict_flag,
}
COLUMN_PARSERS = {
    name: PARSERS_BY_TYPE[FARES[name].dataType]
    for name in COLUMNS
    if FARES[name].dataType in PARSERS_BY_TYPE
}
# The oldest exports only list fares sold directly by the airline, so one column supplies all three of these.
AIRLINE_COLUMNS = ("booking_provider", "outbound_airline", "return_airline")


def _resolve_column_positions(header: Column) -> Column:
    is_oldest_schema = F.array_contains(header, "airline") & ~F.array_contains(
        header, "booking_provider"
    )
    oldest_names = ["airline" if name in AIRLINE_COLUMNS else name for name in COLUMNS]
    return F.when(is_oldest_schema, column_positions(header, oldest_names)).otherwise(
        column_positions(header, COLUMNS)
    )


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per data line, with its ``index`` in the file and the raw ``COLUMNS`` values in ``cells``."""
    lines_df = (
        repartition_for_fan_out(files_df, "file_id")
        .withColumns(
            {
                "lines": lines(F.col("content")),
                "snapshot_datetime": to_snapshot_time(F.col("modified_at")),
            }
        )
        .withColumn("header", csv_fields(first_item(F.col("lines"))))
        .withColumn("positions", _resolve_column_positions(F.col("header")))
        .select(
            "file_id",
            "path",
            "snapshot_datetime",
            "positions",
            F.posexplode("lines").alias("index", "text"),
        )
        .filter("index > 0")
    )
    return with_column_computed_once(
        lines_df, "cells", parse_csv_fields(F.col("text"), F.col("positions"))
    )


def parse_legacy_exports(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a fare with ``file_id`` and ``path``, dated by the file's modification time.

    If any value in a file fails to parse, ``error`` reports the first failure on every row of that file.
    """
    raw_columns = {name: F.col("cells")[index] for index, name in enumerate(COLUMNS)}
    parsed_columns = {
        name: parser(raw_columns[name]) for name, parser in COLUMN_PARSERS.items()
    }
    bad_column = F.coalesce(
        *(
            F.when(raw_columns[name].isNotNull() & F.isnull(name), name)
            for name in parsed_columns
        )
    )
    parse_error = F.when(
        F.col("misfit").isNotNull(),
        F.struct((F.col("index") + 1).alias("line"), "misfit"),
    )
    # Each file started as a single row, so its lines fit in one task and are already co-located.
    first_error = F.min(parse_error).over(Window.partitionBy("file_id"))
    return (
        _extract_data_lines(files_df)
        .withColumns(
            {
                **raw_columns,
                **parsed_columns,
                "snapshot_date": F.col("snapshot_datetime").cast("date"),
            }
        )
        .withColumn("misfit", bad_column)
        .withColumn("fault", first_error)
        .withColumn(
            "error",
            F.concat(
                F.lit("line "), "fault.line", F.lit(": unreadable "), "fault.misfit"
            ),
        )
        .select("file_id", "path", "error", *FARES.names)
    )


def keep_latest_file_per_route_day(fares: DataFrame) -> DataFrame:
    """Return only the rows from the latest file (highest ``file_id``) for each route-day.

    Keys containing a null never match in the join, so those rows are kept from every file.
    """
    latest_files_df = fares.groupBy(*ROUTE_DAY_KEY).agg(
        F.max("file_id").alias("last_file")
    )
    joined_df = lookup_join(fares, latest_files_df, ROUTE_DAY_KEY, "left")
    return joined_df.filter(
        F.col("last_file").isNull() | (F.col("last_file") == F.col("file_id"))
    ).drop("last_file")
