"""Builders for small test rows and tables. All codes, names and addresses are synthetic."""

import json
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.sources.tables import TABLES

DAY = date(2026, 3, 2)
NEXT_DAY = DAY + timedelta(1)
NOON = datetime(2026, 3, 2, 12)
TRIP = {
    "origin": "AAA",
    "destination": "BBB",
    "depart_date": date(2026, 4, 3),
    "return_date": date(2026, 4, 5),
}


def make_fare(**values) -> dict:
    defaults = {
        "snapshot_date": DAY,
        "snapshot_datetime": NOON,
        "site": "combo",
        "price": 100.0,
        "currency": "USD",
    }
    return {**TRIP, **defaults, **values}


def search_record(seq: int, outcome: str = "ok", **values) -> dict:
    counts = dict.fromkeys(
        ("attempts", "days_out", "ignored_polls", "unreadable_polls", "in_page_clicks"),
        0,
    )
    flags = dict.fromkeys(("nonstop_only", "nonstop_pass", "truncated"), False)
    defaults = {
        "snapshot_date": DAY,
        "run_id": "run",
        "shard": "0/1",
        "site": "combo",
        "seconds": 10.0,
    }
    return {
        **TRIP,
        **counts,
        **flags,
        **defaults,
        "seq": seq,
        "outcome": outcome,
        **values,
    }


def run(run_number: int, stopped: str | None = None, **values) -> dict:
    started_at = NOON + timedelta(run_number)
    times = {
        "run_date": started_at.date(),
        "started_at": started_at,
        "finished_at": started_at + timedelta(hours=2),
    }
    return {
        "run_base": f"r{run_number:04}",
        "connection_id": 1,
        "shard_count": 1,
        "stopped": stopped,
        **times,
        **values,
    }


def make_search(search_id: int, **values) -> dict:
    defaults = {
        "run_id": "run",
        "pinned_date": DAY,
        "finished_at": NOON,
        "site": "combo",
        "nonstop_only": False,
    }
    return {**TRIP, **defaults, "search_id": search_id, **values}


def make_response(response_id: int, search_id: int, body, **values) -> dict:
    defaults = {"request_kind": "main", "received_at": NOON, "http_status": 200}
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        **defaults,
        "response_id": response_id,
        "search_id": search_id,
        "body": text,
        **values,
    }


def make_combo_body(*prices: float, airline: str = "Example Air") -> list:
    leg = {"stops": 0, "legs": [{"airline": airline}]}
    return [[leg, {**leg, "price": price}] for price in prices]


def make_tier(
    tier_id: int, max_days_out: int, every_days: int, day_offsets=(0,), **values
) -> dict:
    schedule = {
        "max_days_out": max_days_out,
        "every_days": every_days,
        "day_offsets": list(day_offsets),
    }
    return {
        "tier_id": tier_id,
        "level_no": -1,
        "level_name": "own",
        **schedule,
        **values,
    }


def make_route(route_id: int, **values) -> dict:
    return {
        "route_id": route_id,
        "origin": "AAA",
        "destination": "BBB",
        "nights": 2,
        **values,
    }


def make_df(spark, rows: list[dict], schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write tables to a data directory. Tables passed as None are skipped; unspecified ones are written empty."""
    for name, schema in TABLES.items():
        if (rows := tables.get(name, [])) is not None:
            write_rows(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def collect_sorted_values(df, column_name: str) -> list:
    """Collect a column's values in ascending order, with nulls last."""
    return sorted(
        (row[0] for row in df.select(column_name).collect()),
        key=lambda value: (value is None, value),
    )


def read_files_recursively(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def count_spark_jobs(spark, action) -> int:
    """Run an action and return the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
