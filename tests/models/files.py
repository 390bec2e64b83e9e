"""Reference models for small input files, parsed one at a time with Python's csv and json modules."""

import calendar
import csv
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil, floor

from farelake.schemas import FARES, RUN_LOG
from tests.models.values import (
    ROUTE_DAY_KEY,
    TIME_WINDOW_FIELDS,
    at,
    attempt,
    blank_to_none,
    coalesce,
    group_by,
    is_number,
    get_list,
    parse_local_time,
    utc_to_new_york,
    try_parse_json,
    parse_iso_date,
    aggregate_route_day,
    parse_window_offsets,
)

REQUIRED_FIELDS = {"origin", "destination", "depart", "return_date"}
OPTIONAL_FIELDS = {"nonstop", "site", *TIME_WINDOW_FIELDS}
DEFAULT_TIERS = [
    {"max_days_out": 30, "every_days": 1, "day_offsets": [-1, 0, 1]},
    {"max_days_out": 90, "every_days": 3, "day_offsets": [-1, 0, 1]},
    {"max_days_out": 365, "every_days": 8},
]


def get_input_files(tables, kind):
    return sorted(
        (file for file in tables["input_files"] if file["kind"] == kind),
        key=lambda file: file["file_id"],
    )


def make_file_model(kind, build_rows):
    return lambda tables: [
        {"file_id": file["file_id"], **row}
        for file in get_input_files(tables, kind)
        for row in build_rows(file)
    ]


def first_true_key(**conditions):
    return next(filter(conditions.get, conditions), None)


def config_lines(file):
    uncommented_lines = (
        line.removesuffix("\r").partition("#")[0]
        for line in file["content"].split("\n")
    )
    header, *lines = list(csv.reader(filter(None, uncommented_lines))) or [[]]
    header = [name.strip(" ") for name in header]
    if error := first_true_key(
        unknown_column=set(header) - REQUIRED_FIELDS - OPTIONAL_FIELDS,
        missing_column=REQUIRED_FIELDS - set(header),
    ):
        yield {"line": 1, "error": error}
        return
    for line_number, fields in enumerate(lines, start=2):
        get_field = dict(zip(header, map(blank_to_none, fields))).get
        depart_date = parse_iso_date(get_field("depart"))
        return_date = parse_iso_date(get_field("return_date"))
        nonstop = (get_field("nonstop") or "true").lower()
        error = first_true_key(
            date=not (depart_date and return_date),
            nonstop=nonstop not in ("true", "false"),
            window=any(
                get_field(name) and not parse_window_offsets(name, get_field(name))
                for name in TIME_WINDOW_FIELDS
            ),
            place=not (get_field("origin") and get_field("destination")),
            order=depart_date and return_date and return_date < depart_date,
        )
        row = {"line": line_number, "error": error}
        if not error:
            row |= {name: get_field(name) for name in TIME_WINDOW_FIELDS}
            row |= {name: get_field(name).upper() for name in ("origin", "destination")}
            row |= {
                "site": get_field("site") or "polled",
                "depart_date": depart_date,
                "return_date": return_date,
                "nonstop_only": nonstop == "true",
            }
        yield row


def plan_config_runs(tables):
    fares = tables["fares"]
    latest_date = max((fare["snapshot_date"] for fare in fares), default=None)
    recorded_keys = {tuple(map(fare.get, ROUTE_DAY_KEY)) for fare in fares}
    for file in get_input_files(tables, "route_config"):
        lines, due_count = [
            {"file_id": file["file_id"], "snapshot_date": latest_date, **line}
            for line in config_lines(file)
        ], 0
        has_errors = any(line["error"] for line in lines)
        for line in (line for line in lines if not line["error"]):
            is_recorded = tuple(map(line.get, ROUTE_DAY_KEY)) in recorded_keys
            status = first_true_key(
                refused=has_errors,
                other_site=line["site"] != "polled",
                recorded=is_recorded,
                due=True,
            )
            due_count += status == "due"
            yield {
                **line,
                "status": status,
                "run_order": due_count if status == "due" else None,
            }


def weekday(value):
    if type(value) is int:
        return value if value in range(7) else None
    prefix = value.strip(" ").capitalize() if isinstance(value, str) else ""
    return next(
        (
            day
            for day in range(7)
            if len(prefix) >= 3 and calendar.day_name[day].startswith(prefix)
        ),
        None,
    )


def has_invalid_weekday(config):
    return (
        at(config, "base_weekday") is not None
        and weekday(config["base_weekday"]) is None
    )


def has_unknown_keys(value, allowed_keys):
    return not isinstance(value, dict) or any(
        key not in allowed_keys for key in value if value[key] is not None
    )


def is_int_at_least(value, minimum):
    return type(value) is int and value >= minimum


def spec_routes(file):
    spec = try_parse_json(file["content"])
    for position, route in enumerate(get_list(spec, "routes")):
        error = first_true_key(
            shape=has_unknown_keys(
                route,
                {"origin", "destination", "nights", "base_weekday", *OPTIONAL_FIELDS},
            ),
            nights=not is_int_at_least(at(route, "nights"), 0),
            place=at(route, "origin") is None or at(route, "destination") is None,
            weekday=has_invalid_weekday(route),
        )
        row = {"position": position, "error": error}
        if not error:
            row |= {
                name: route[name].strip(" ").upper()
                for name in ("origin", "destination")
            }
            row["site"], row["nights"] = (
                blank_to_none(route.get("site")) or "polled",
                route["nights"],
            )
            row["weekday"] = coalesce(
                weekday(route.get("base_weekday")), weekday(spec.get("base_weekday")), 4
            )
            row["nonstop_only"] = (
                str(route.get("nonstop")).strip(" ").lower() != "false"
            )
        yield row


def build_tier_rows(tiers):
    rows = []
    for position, tier in enumerate(get_list(tiers)):
        every_days, combos, offsets = (
            at(tier, key) for key in ("every_days", "combos_per_visit", "day_offsets")
        )
        error = first_true_key(
            every_days=not is_int_at_least(every_days, 1) or every_days % 7 == 0,
            combos=combos is not None and not is_int_at_least(combos, 1),
            offsets=offsets is not None and not get_list(offsets),
            max_days_out=type(at(tier, "max_days_out")) is not int,
        )
        values = {}
        if not error:
            values = {
                **tier,
                "day_offsets": ",".join(
                    str(offset) for offset in offsets or [0] if offset is not None
                ),
            }
        rows.append({**values, "position": position, "error": error})
    for rank, row in enumerate(
        sorted(
            (row for row in rows if not row["error"]),
            key=lambda row: row["max_days_out"],
        )
    ):
        row["tier_rank"] = rank + 1
    return rows


def spec_tiers(file):
    spec = try_parse_json(file["content"])
    base_level = {"name": "own", "tiers": coalesce(at(spec, "tiers"), DEFAULT_TIERS)}
    levels = (
        [base_level, *get_list(spec, "load", "ramp", "levels")]
        if isinstance(spec, dict)
        else ()
    )
    for level_no, level in enumerate(levels, start=-1):
        for row in build_tier_rows(at(level, "tiers")):
            yield {
                **row,
                "level_no": level_no,
                "level_name": coalesce(at(level, "name"), str(level_no)),
            }


def spec_verdict(file):
    def is_empty_or_invalid(rows):
        return not rows or any(row["error"] for row in rows)

    spec = try_parse_json(file["content"])
    load = at(spec, "load")
    ramp = at(spec, "load", "ramp")
    levels = get_list(spec, "load", "ramp", "levels")
    limits = {
        "max_searches_per_hour": (load, None, 0.1),
        "cooldown_hours": (load, 0, 0),
        "clean_days_per_step": (ramp, 7, 1),
        "steps_down_on_block": (ramp, 1, 0),
    }
    configured_limits = [
        (at(section, name), minimum) for name, (section, _, minimum) in limits.items()
    ]
    error = first_true_key(
        json=not isinstance(spec, dict),
        routes=is_empty_or_invalid(list(spec_routes(file))),
        tiers=is_empty_or_invalid(
            build_tier_rows(coalesce(at(spec, "tiers"), DEFAULT_TIERS))
        ),
        weekday=has_invalid_weekday(spec),
        load=has_unknown_keys(
            coalesce(load, {}), {"max_searches_per_hour", "cooldown_hours", "ramp"}
        )
        or has_unknown_keys(
            coalesce(ramp, {}), {"clean_days_per_step", "steps_down_on_block", "levels"}
        )
        or any(
            is_empty_or_invalid(build_tier_rows(at(level, "tiers"))) for level in levels
        )
        or any(
            value is not None and not (is_number(value) and value >= minimum)
            for value, minimum in configured_limits
        ),
    )
    row = {"error": error}
    if not error:
        row |= {"route_count": len(spec["routes"]), "level_count": len(levels)}
        row |= {
            name: coalesce(at(section, name), default)
            for name, (section, default, _) in limits.items()
        }
        row |= {
            name: coalesce(spec.get(name), default)
            for name, default in (
                ("horizon_days", 365),
                ("min_days_out", 1),
                ("min_nights", 1),
            )
        }
    yield row


def allowance(file):
    account = at(
        try_parse_json(file["content"], parse_float=str, parse_int=str), "data"
    )
    limit_usd = attempt(Fraction, at(account, "limits", "maxMonthlyUsageUsd"))
    usage_usd = attempt(Fraction, at(account, "current", "monthlyUsageUsd"))
    cycle_end = parse_local_time(at(account, "monthlyUsageCycle", "endAt"))
    if None in (limit_usd, usage_usd, cycle_end):
        yield {"fallback": True, "allowance": 150}
    else:
        days_left = max(1, ceil((cycle_end - file["modified_at"]) / timedelta(1)))
        yield {
            "fallback": False,
            "days_left": days_left,
            "allowance": max(
                0, floor((limit_usd - usage_usd - Fraction(1, 4)) * 500 / days_left)
            ),
        }


def parse_exported_fares(file):
    """Yield the fares in a legacy CSV export. Raises ValueError or KeyError if a value cannot be parsed."""
    parsers = {
        "string": str,
        "double": float,
        "int": lambda text: int(text.removesuffix(".0")),
        "date": lambda text: datetime.strptime(text, "%Y-%m-%d").date(),
        "timestamp_ntz": datetime.fromisoformat,
        "boolean": lambda text: {"true": True, "false": False}[text.lower()],
    }
    snapshot_datetime = utc_to_new_york(file["modified_at"])
    for row in csv.DictReader(file["content"].splitlines()):
        if "airline" in row and "booking_provider" not in row:
            row |= dict.fromkeys(
                ("booking_provider", "outbound_airline", "return_airline"),
                row["airline"],
            )
        fare = {
            field.name: parsers[field.dataType.simpleString()](row[field.name])
            for field in FARES
            if row.get(field.name)
        }
        yield {
            **fare,
            "snapshot_datetime": snapshot_datetime,
            "snapshot_date": snapshot_datetime.date(),
        }


def backfill_legacy_exports(tables):
    fares_by_route_day = group_by(tables["local_fares"], *ROUTE_DAY_KEY)
    for file in get_input_files(tables, "legacy_export"):
        try:
            fares = list(parse_exported_fares(file))
        except (KeyError, ValueError):
            continue
        for key, rows in group_by(fares, *ROUTE_DAY_KEY).items():
            fares_by_route_day[key] = (
                fares_by_route_day[key] + rows if None in key else rows
            )
    return [
        {
            **aggregate_route_day(key, rows),
            "outbound_airline": airline,
            "sellers": len({row.get("booking_provider") for row in rows} - {None}),
        }
        for key, route_day_fares in fares_by_route_day.items()
        for (airline,), rows in group_by(route_day_fares, "outbound_airline").items()
    ]


def get_start_delay_minutes(run):
    minute, hour = ((run["cron"] or "").split() + ["", ""])[:2]
    if not (
        minute.isdigit() and hour.isdigit() and int(minute) < 60 and int(hour) < 24
    ):
        return None
    return str(
        (
            (run["started_at"].hour - int(hour)) * 60
            + run["started_at"].minute
            - int(minute)
        )
        % 1440
    )


def run_log_upsert(tables):
    def get_merge_key(row):
        return at(row, "run_date"), at(row, "run_id"), at(row, "shard")

    delays = {
        (
            str(run["run_date"]),
            f"{run['run_base']}-shard{index}",
            f"{index}/{run['shard_count']}",
        ): get_start_delay_minutes(run)
        for run in tables["runs"]
        for index in range(run["shard_count"])
    }
    run_log = {
        key: {"error_types": "NotRun", "start_delay_min": delay}
        for key, delay in delays.items()
    }
    run_log |= {get_merge_key(row): row for row in tables["run_log"]}
    summaries = [
        try_parse_json(file["content"])
        for file in sorted(
            get_input_files(tables, "run_summary"), key=lambda file: file["path"]
        )
    ]
    for key, summary in {
        get_merge_key(record): record for record in reversed(summaries)
    }.items():
        if None not in key and (
            key not in run_log or run_log[key]["error_types"] == "NotRun"
        ):
            run_log[key] = {**summary, "start_delay_min": delays.get(key)}
    rows = [{**row, **dict(zip(RUN_LOG.names, key))} for key, row in run_log.items()]
    return [
        {name: str(value) for name, value in row.items() if value not in (None, "")}
        for row in rows
    ]


MODELS = {
    "route_config_load": make_file_model("route_config", config_lines),
    "plan_config_runs": plan_config_runs,
    "route_spec_routes": make_file_model("route_spec", spec_routes),
    "route_spec_tiers": make_file_model("route_spec", spec_tiers),
    "route_spec_validate": make_file_model("route_spec", spec_verdict),
    "daily_allowance": make_file_model("account_usage", allowance),
    "backfill_legacy_exports": backfill_legacy_exports,
    "run_log_upsert": run_log_upsert,
}
