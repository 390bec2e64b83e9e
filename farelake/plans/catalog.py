"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import InputError
from farelake.plans import (
    inputs,
    offers,
    operations,
    prices,
    quality,
    schedule,
    storage,
    streams,
    tuning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        inputs,
        schedule,
        offers,
        storage,
        prices,
        quality,
        operations,
        tuning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, **settings: object
) -> DataFrame:
    """Run a query by name. Settings that are None use their defaults; unknown settings raise ``InputError``."""
    query = QUERIES[name]
    overrides = {
        setting: value for setting, value in settings.items() if value is not None
    }
    if unknown := overrides.keys() - inspect.signature(query).parameters:
        raise InputError(f"{name} takes no {' or '.join(sorted(unknown))}")
    return query(spark, data_dir, **overrides)
