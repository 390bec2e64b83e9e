"""Column expressions for parsing and applying take-off and landing time windows.

A window is two inclusive bounds such as ``0600,2200`` or ``1800,+1@0200``, where ``+N@`` means N days
after the leg's date. A leg takes off on its own date, so only landing windows may extend beyond it.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.arrays import bind, named_struct
from farelake.functions.clock import at_minute
from farelake.functions.text import is_blank
from farelake.schemas import TIME_WINDOW_COLUMNS

BOUND = r" *(?:\+(\d\d?)@)?([01]\d|2[0-3])([0-5]\d) *"
WINDOW = rf"^{BOUND},{BOUND}\z"
MINUTES_PER_DAY = 1440


@cache
def window_minutes(name: str) -> Column:
    """Parse a window column into ``start`` and ``end`` minutes after midnight on the leg's date; null if invalid."""
    text = F.col(name)
    numbers = F.split(F.regexp_replace(text, WINDOW, "0$1 $2 $3 0$4 $5 $6"), " ").cast(
        "array<int>"
    )

    def build_valid_window(parts: Column) -> Column:
        start, end = (
            parts[i] * MINUTES_PER_DAY + parts[i + 1] * 60 + parts[i + 2]
            for i in (0, 3)
        )
        is_valid = start <= end
        if name.endswith("takeoff"):
            is_valid &= end < MINUTES_PER_DAY
        return F.when(is_valid, named_struct(start=start, end=end))

    return F.when(text.rlike(WINDOW), bind(numbers, build_valid_window))


@cache
def window_bounds(name: str) -> Column:
    """Resolve a window column to ``start_at`` and ``end_at`` using the leg's date; null if blank or malformed."""
    leg_date = F.col("depart_date" if name.startswith("outbound") else "return_date")
    return bind(
        window_minutes(name),
        lambda window: F.when(
            window.isNotNull(),
            named_struct(
                start_at=at_minute(leg_date, window["start"]),
                end_at=at_minute(leg_date, window["end"]),
            ),
        ),
    )


def any_window_malformed() -> Column:
    """Return whether any of the four window columns is non-blank but invalid."""
    return reduce(
        or_,
        (
            ~is_blank(F.col(name)) & window_minutes(name).isNull()
            for name in TIME_WINDOW_COLUMNS
        ),
    )


def within_window(timestamp: Column, bounds: Column) -> Column:
    """Return whether a timestamp is within bounds. Null bounds match everything; otherwise a null timestamp fails."""
    return bounds.isNull() | timestamp.between(
        bounds["start_at"], bounds["end_at"]
    ).eqNullSafe(True)
