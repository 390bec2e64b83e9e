"""Helpers for adding result columns to DataFrames with arbitrary column names and possibly duplicate ids."""

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.operators.joins import lookup_join

ROW_KEY = "row_key"


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots aren't parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case only the letters A to Z. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans from ``start`` (inclusive) to ``end`` (exclusive)."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: named_struct(start=start, end=last + 1),
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key from a row's id and a hash of its content columns."""
    columns = [named(name) for name in content_columns]
    checksum = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return F.concat_ws(":", F.hex(checksum), named(id_column).cast("string"))


def get_columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that aren't in ``names``, comparing case-insensitively as Spark does."""
    excluded_names = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded_names]


def expand_struct(struct_column: Column) -> Column:
    """Select each field of a struct as a column.

    Unlike a projection, a generator is never inlined into the filters and lambdas that use its output, so
    the struct is computed once per row.
    """
    return F.inline(F.array(struct_column))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    field_names = df.select(struct_column).schema[0].dataType.names
    return df.select(
        *map(named, get_columns_except(df, field_names)), expand_struct(struct_column)
    )


def wrap_rows_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct alongside its key, so that temporary columns can't collide with input columns."""
    return df.select(F.struct("*").alias("row"), key.alias(ROW_KEY))


def left_join_by_row_key(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per ``ROW_KEY``. Unmatched rows get nulls."""
    added_columns = get_columns_except(lookup_df, [ROW_KEY])
    joined_df = lookup_join(wrap_rows_with_key(df, key), lookup_df, [ROW_KEY], "left")
    return joined_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in get_columns_except(df, added_columns)
        ),
        *added_columns
    )


def anti_join_by_row_key(
    df: DataFrame, key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Return the rows whose key doesn't match any ``ROW_KEY`` in ``excluded_df``."""
    return lookup_join(
        wrap_rows_with_key(df, key),
        excluded_df.select(ROW_KEY).distinct(),
        [ROW_KEY],
        "anti",
    ).select("row.*")


def limit_partitions(
    df: DataFrame, n_items: int, items_per_partition: int
) -> DataFrame:
    """Coalesce to the partition count needed for ``n_items``, avoiding empty tasks when looping over a small table."""
    return df.coalesce(max(1, math.ceil(n_items / items_per_partition)))
