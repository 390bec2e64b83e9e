"""Helpers for small array columns parsed from a single response or file."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark doesn't eliminate common subexpressions inside lambdas, so an expensive expression must be
    bound to its own lambda variable to avoid repeated evaluation.
    """
    return F.transform(F.array(value), func)[0]


def coalesce_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def is_empty(items: Column) -> Column:
    """Check whether the array is null or empty. Never returns null."""
    return F.size(coalesce_empty(items)) == 0


def first_item(items: Column) -> Column:
    """Return the first element, or null if there is none."""
    return F.get(items, 0)


def last_item(items: Column) -> Column:
    """Return the last element, or null if there is none."""
    return F.try_element_at(items, F.lit(-1))


def adjacent_pairs(items: Column) -> Column:
    """Pair consecutive elements into structs with ``before`` and ``after`` fields."""
    pair_count = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(
        F.slice(items, 1, pair_count),
        F.slice(items, 2, pair_count),
        lambda before, after: F.struct(before.alias("before"), after.alias("after")),
    )


def total(numbers: Column) -> Column:
    """Sum an integer array. Return null if it is empty or contains a null."""
    return F.when(F.size(numbers) > 0, F.aggregate(numbers, F.lit(0), F.try_add))


def join_with_commas(strings: Column) -> Column:
    """Join the non-empty strings with commas, or return null if there are none."""
    non_empty = F.filter(strings, lambda text: text != "")
    return bind(
        F.array_join(non_empty, ","), lambda joined: F.when(joined != "", joined)
    )


def named_struct(**fields: Column) -> Column:
    """Build a struct using the keyword names as field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
