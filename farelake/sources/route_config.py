"""Parse CSV route configs: lists of fixed-date searches, a simpler alternative to a route spec."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import first_item, coalesce_empty
from farelake.functions.text import (
    column_positions,
    parse_csv_fields,
    csv_fields,
    first_match,
    lines,
    strict_date,
)
from farelake.operators.evaluation import (
    with_column_computed_once,
    repartition_for_fan_out,
)
from farelake.operators.routes import (
    normalise_filter_columns,
    normalise_route_columns,
    build_filter_error_conditions,
    is_location_missing,
    null_if_rejected,
)
from farelake.schemas import TIME_WINDOW_COLUMNS

REQUIRED_COLUMNS = ["origin", "destination", "depart", "return_date"]
OPTIONAL_COLUMNS = ["nonstop", *TIME_WINDOW_COLUMNS, "site"]
COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
COMMENT_PATTERN = r"#[^\r\n]*"


def _validate_header(header: Column) -> Column:
    """Return the header's error, if any. Unknown columns reject the file, as a typo would silently drop a filter."""
    errors = {
        "unknown_column": F.size(F.array_except(header, F.lit(COLUMNS))) > 0,
        "missing_column": F.size(F.array_except(F.lit(REQUIRED_COLUMNS), header)) > 0,
    }
    return first_match(errors)


def parse_route_configs(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a normalised search or an ``error``. An invalid header yields one row per file.

    ``line`` is numbered from 1 at the header, excluding comments and empty lines.
    """
    header = coalesce_empty(
        F.transform(csv_fields(first_item(F.col("lines"))), lambda name: F.trim(name))
    )
    data_lines = F.when(
        F.col("header_error").isNull(), F.slice("lines", 2, F.size("lines"))
    )
    lines_df = (
        repartition_for_fan_out(files_df, "file_id")
        .withColumn("lines", lines(F.regexp_replace("content", COMMENT_PATTERN, "")))
        .withColumn("header", header)
        .withColumn("header_error", _validate_header(F.col("header")))
        .withColumn("positions", column_positions(F.col("header"), COLUMNS))
        .select(
            "file_id",
            "path",
            "positions",
            "header_error",
            F.posexplode_outer(data_lines).alias("index", "text"),
        )
        .filter(F.col("header_error").isNotNull() | F.col("text").isNotNull())
    )
    parsed_df = (
        with_column_computed_once(
            lines_df, "cells", parse_csv_fields(F.col("text"), F.col("positions"))
        )
        .withColumns(
            {name: F.col("cells")[index] for index, name in enumerate(COLUMNS)}
        )
        .withColumns(
            {
                "depart_date": strict_date(F.col("depart")),
                "return_date": strict_date(F.col("return_date")),
            }
        )
    )
    depart_date = F.col("depart_date")
    return_date = F.col("return_date")
    errors = {
        "date": depart_date.isNull() | return_date.isNull(),
        **build_filter_error_conditions(),
        "place": is_location_missing(),
        "order": return_date < depart_date,
    }
    columns = {
        **normalise_route_columns(),
        "depart_date": depart_date,
        "return_date": return_date,
        **normalise_filter_columns(),
    }
    return parsed_df.withColumn(
        "error", F.coalesce("header_error", first_match(errors))
    ).select(
        "file_id",
        "path",
        F.coalesce(F.col("index") + 2, F.lit(1)).alias("line"),
        "error",
        *null_if_rejected(columns)
    )
