"""Plain-Python parsing and aggregation helpers for the reference models, favoring clarity over speed."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

INVALID_JSON = object()
TIME_WINDOW_FIELDS = (
    "outbound_takeoff",
    "return_takeoff",
    "outbound_landing",
    "return_landing",
)
ROUTE_DAY_KEY = (
    "snapshot_date",
    "site",
    "origin",
    "destination",
    "depart_date",
    "return_date",
)


def try_parse_json(text, **kwargs):
    try:
        return json.loads(text, **kwargs)
    except (TypeError, ValueError):
        return INVALID_JSON


def at(value, *keys):
    """Return the nested value at a key path, or None if a key is missing or its parent is not a dict."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_list(value, *keys):
    nested_value = at(value, *keys)
    return nested_value if isinstance(nested_value, list) else []


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def is_number(value):
    return type(value) in (int, float)


def min_non_null(values):
    return min((value for value in values if value is not None), default=None)


def join_non_empty(texts):
    return ",".join(text for text in texts if text) or None


def group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(column) for column in key_columns)].append(row)
    return groups


def blank_to_none(text):
    return (text or "").strip(" ") or None


def attempt(parser, *args):
    try:
        return parser(*args)
    except (TypeError, ValueError):
        return None


def parse_local_time(text):
    timestamp = attempt(datetime.fromisoformat, text)
    return timestamp and timestamp.replace(tzinfo=None)


def parse_iso_date(text):
    return (
        attempt(date.fromisoformat, text)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
        else None
    )


def utc_to_new_york(utc_time):
    return (
        utc_time.replace(tzinfo=UTC)
        .astimezone(ZoneInfo("America/New_York"))
        .replace(tzinfo=None)
    )


def parse_window_offsets(field_name, text):
    """Parse a time window into (start, end) offsets from midnight on the leg's date, or None if blank or malformed."""
    bounds = [
        re.fullmatch(r"(?:\+(\d{1,2})@)?(\d\d)(\d\d)", part.strip(" "))
        for part in (text or "").split(",")
    ]
    if len(bounds) != 2 or not all(bounds):
        return None
    components = [[int(digits or 0) for digits in bound.groups()] for bound in bounds]
    if any(
        hour > 23 or minute > 59 or (days and field_name.endswith("takeoff"))
        for days, hour, minute in components
    ):
        return None
    start, end = (
        timedelta(days, hours=hour, minutes=minute) for days, hour, minute in components
    )
    return (start, end) if start <= end else None


def aggregate_route_day(key, rows):
    return {
        **dict(zip(ROUTE_DAY_KEY, key)),
        "row_count": len(rows),
        "cheapest": min_non_null(row.get("price") for row in rows),
        "newest": max(row["snapshot_datetime"] for row in rows),
    }
