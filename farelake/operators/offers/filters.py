"""Per-search filters on stops and times. Sites don't apply them reliably, so they are reapplied to the offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.functions.clock import minutes_between
from farelake.functions.text import is_blank
from farelake.functions.time_windows import window_bounds, within_window
from farelake.schemas import LEGS, TIME_WINDOW_COLUMNS


def parse_time_windows(searches: DataFrame) -> DataFrame:
    """Return one row per search and configured time window, with local-time bounds if the window is valid."""
    windows = F.array(
        *(
            named_struct(
                window_name=F.lit(name), text=F.col(name), bounds=window_bounds(name)
            )
            for name in TIME_WINDOW_COLUMNS
        )
    )
    start = F.col("bounds.start_at")
    end = F.col("bounds.end_at")
    return (
        searches.select("search_id", F.inline(windows))
        .filter(~is_blank(F.col("text")))
        .select(
            "search_id",
            "window_name",
            start.isNotNull().alias("valid"),
            start,
            end,
            minutes_between(start, end).alias("minutes"),
        )
    )


def with_leg_filters(searches: DataFrame) -> DataFrame:
    """Add ``outbound_filter`` and ``return_filter``, so time windows are parsed per search rather than per offer."""
    return searches.withColumns(
        {
            f"{leg}_filter": named_struct(
                nonstop_only=F.col("nonstop_only"),
                takeoff=window_bounds(f"{leg}_takeoff"),
                landing=window_bounds(f"{leg}_landing"),
            )
            for leg in LEGS
        }
    )


def leg_passes_filter(
    leg_filter: Column, stops: Column, depart: Column, arrive: Column
) -> Column:
    """Check whether a leg passes its filter. A null stop count passes; a null time fails if its window is set."""
    stops_allowed = ~leg_filter["nonstop_only"] | stops.isNull() | (stops == 0)
    return (
        stops_allowed
        & within_window(depart, leg_filter["takeoff"])
        & within_window(arrive, leg_filter["landing"])
    )


def offer_passes_filters() -> Column:
    """Check whether both legs of an offer pass the search's filters."""
    outbound_passes, return_passes = (
        leg_passes_filter(
            *(
                F.col(f"{leg}_{name}")
                for name in ("filter", "stops", "depart", "arrive")
            )
        )
        for leg in LEGS
    )
    return outbound_passes & return_passes
