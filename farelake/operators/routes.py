"""Validate and normalise the manually entered route list that every schedule is built from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.text import (
    first_match,
    is_blank,
    strict_flag,
    trim_to_null,
    weekday_from_name,
)
from farelake.functions.time_windows import any_window_malformed
from farelake.schemas import ROUTE_KEY, TIME_WINDOW_COLUMNS
from farelake.vocabulary import DEFAULT_SITE

FRIDAY = 4


def normalise_route_columns() -> dict[str, Column]:
    """Return expressions that default a blank ``site`` and trim and uppercase ``origin`` and ``destination``."""
    return {
        "site": F.coalesce(trim_to_null(F.col("site")), F.lit(DEFAULT_SITE)),
        **{name: F.upper(F.trim(name)) for name in ROUTE_KEY},
    }


def normalise_filter_columns() -> dict[str, Column]:
    """Return expressions for ``nonstop_only`` (true by default) and the four trimmed time windows."""
    return {
        "nonstop_only": F.coalesce(strict_flag(F.col("nonstop")), F.lit(True)),
        **{name: trim_to_null(F.col(name)) for name in TIME_WINDOW_COLUMNS},
    }


def is_location_missing() -> Column:
    """Return whether ``origin`` or ``destination`` is blank."""
    return is_blank(F.col("origin")) | is_blank(F.col("destination"))


def build_filter_error_conditions() -> dict[str, Column]:
    """Return the error conditions for the ``nonstop`` and time window columns, keyed by error name."""
    nonstop = F.col("nonstop")
    return {
        "nonstop": ~is_blank(nonstop) & strict_flag(nonstop).isNull(),
        "window": any_window_malformed(),
    }


def null_if_rejected(columns: dict[str, Column]) -> list[Column]:
    """Return the named columns, set to null in rows that have an ``error``."""
    is_valid = F.col("error").isNull()
    return [F.when(is_valid, value).alias(name) for name, value in columns.items()]


def _parse_weekday() -> Column:
    weekday_text = F.trim("base_weekday")
    return (
        F.when(weekday_text.isNull(), FRIDAY)
        .when(weekday_text.rlike(r"^[0-6]\z"), weekday_text.try_cast("int"))
        .otherwise(weekday_from_name(weekday_text))
    )


def _with_validation_error(routes: DataFrame) -> DataFrame:
    error_conditions = {
        "nights": F.col("nights").isNull() | (F.col("nights") < 0),
        "place": is_location_missing(),
        "weekday": _parse_weekday().isNull(),
        **build_filter_error_conditions(),
    }
    return routes.withColumn("error", first_match(error_conditions))


def _normalise_columns() -> dict[str, Column]:
    return {
        **normalise_route_columns(),
        "nights": F.col("nights"),
        "weekday": _parse_weekday(),
        **normalise_filter_columns(),
    }


def validate_routes(routes: DataFrame) -> DataFrame:
    """Return every route with either its normalised values or its first validation error."""
    return _with_validation_error(routes).select(
        "route_id", "error", *null_if_rejected(_normalise_columns())
    )


def get_valid_routes(
    routes: DataFrame, sites: tuple[str, ...] | None = None
) -> DataFrame:
    """Return the valid routes with normalised values, optionally filtered to ``sites``."""
    valid_df = _with_validation_error(routes).filter(F.col("error").isNull())
    normalised_df = valid_df.select(
        "route_id", *(value.alias(name) for name, value in _normalise_columns().items())
    )
    return (
        normalised_df
        if sites is None
        else normalised_df.filter(F.col("site").isin(*sites))
    )


def rejected_routes(routes: DataFrame) -> DataFrame:
    """Return the invalid routes with their raw values and the rejection reason in ``error``."""
    return _with_validation_error(routes).filter(F.col("error").isNotNull())
