"""Timestamp arithmetic and parsing, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.arrays import bind, named_struct

SNAPSHOT_ZONE = "America/New_York"
# Ordinal of the Unix epoch (1970-01-01), where 0001-01-01 is day 1.
EPOCH_ORDINAL = 719163

ISO_TIME = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
DISPLAY_TIME = r"(?i)^ *(\d{4}-\d\d?-\d\d?) +(\d\d?):([0-5]\d)(?: +([AP]M))? *\z"
PROSE_TIME = r"(?i)(\d\d?):([0-5]\d)\h*([AP]M)\h+on\h+[a-z]{3},\h+([a-z]{3})\h+(\d\d?)"
PROSE_DURATION = r"(?i)^ *(?=\d)(?:(\d{1,6}) *h(?:rs?)?)? *(?:(\d{1,6}) *min)? *\z"
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def minutes(count: Column | int) -> Column:
    """Create an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def hours(count: float) -> Column:
    """Create an interval of ``count`` hours, which may be fractional."""
    return F.make_dt_interval(secs=F.lit(round(count * 3600)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two naive timestamps in seconds, including the fractional part."""
    return (end - start).cast("decimal(20,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the difference between two naive timestamps in minutes, rounded down."""
    return F.floor(seconds_between(start, end) / 60).try_cast("int")


def epoch_minute(timestamp: Column) -> Column:
    """Return whole minutes since 0001-01-01, so that differences ignore the seconds of both timestamps."""
    return F.floor(
        (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint") / 60
    )


def at_minute(day: Column, minute_offset: Column) -> Column:
    """Return the naive timestamp ``minute_offset`` minutes after midnight on ``day``."""
    return day.cast("timestamp_ntz") + minutes(minute_offset)


def day_ordinal(day: Column) -> Column:
    """Return the ordinal of a date, where 0001-01-01 is day 1."""
    return F.unix_date(day) + EPOCH_ORDINAL


def to_snapshot_time(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to local time in the snapshot time zone (New York)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(SNAPSHOT_ZONE), utc_timestamp)


def iso_time(text: Column) -> Column:
    """Parse an ISO string as a naive timestamp, ignoring any offset or Z suffix. Return null if invalid."""
    return F.regexp_extract(text, ISO_TIME, 1).try_cast("timestamp_ntz")


def _extract_groups(text: Column, pattern: str, count: int) -> Column:
    """Extract the first ``count`` groups of the first match, or null if none. Unmatched groups are empty."""
    replacement = "|".join(f"${group_index}" for group_index in range(1, count + 1))
    delimited_groups = F.regexp_replace(
        F.regexp_extract(text, pattern, 0), pattern, replacement
    )
    return F.when(text.rlike(pattern), F.split(delimited_groups, r"\|"))


def _minute_of_day(hour_text: Column, minute_text: Column, am_pm: Column) -> Column:
    """Convert a 24-hour or AM/PM time to minutes since midnight. Return null if the hour is out of range."""
    hour = hour_text.cast("int")
    is_pm = (F.upper(am_pm) == "PM").cast("int")
    hour_of_day = F.when(am_pm == "", F.when(hour < 24, hour)).when(
        hour.between(1, 12), hour % 12 + 12 * is_pm
    )
    return hour_of_day * 60 + minute_text.cast("int")


def display_time(text: Column) -> Column:
    """Parse a string like ``2026-01-31 18:05`` or ``2026-01-31 6:05 PM`` as a naive timestamp; null if invalid."""
    return bind(
        _extract_groups(text, DISPLAY_TIME, 4),
        lambda groups: at_minute(
            groups[0].try_cast("date"), _minute_of_day(groups[1], groups[2], groups[3])
        ),
    )


def parse_prose_time(text: Column, reference_date: Column) -> Column:
    """A time like ``7:05 PM on Sat, Jan 3`` anywhere in the text, in the year that lies nearest a date.

    The earlier year wins a tie. Text without such a time, or with an impossible one, gives null.
    """

    def build_timestamp(groups: Column) -> Column:
        month = F.find_in_set(F.lower(groups[3]), F.lit(MONTHS))
        year = F.year(reference_date)
        dates = F.transform(
            F.sequence(year - 1, year + 1),
            lambda y: F.concat_ws("-", y, month, groups[4]).try_cast("date"),
        )
        candidates = F.transform(
            F.array_compact(dates),
            lambda day: named_struct(
                distance=F.abs(F.datediff(day, reference_date)), day=day
            ),
        )
        return at_minute(
            F.array_min(candidates)["day"],
            _minute_of_day(groups[0], groups[1], groups[2]),
        )

    return bind(_extract_groups(text, PROSE_TIME, 5), build_timestamp)


def prose_minutes(text: Column) -> Column:
    """Parse a duration like ``13 hr 5 min``, ``2h`` or ``45 min`` into minutes. Return null if invalid."""

    def to_int_or_zero(digits: Column) -> Column:
        return F.coalesce(digits.try_cast("int"), F.lit(0))

    return bind(
        _extract_groups(text, PROSE_DURATION, 2),
        lambda groups: F.when(
            groups.isNotNull(),
            to_int_or_zero(groups[0]) * 60 + to_int_or_zero(groups[1]),
        ),
    )
