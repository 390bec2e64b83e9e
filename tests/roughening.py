"""Write fuzzed copies of the sample tables. All corruption is synthetic and for testing only.

Values are sampled from short lists so that ties, boundary values and duplicate keys are common. A third of
the fares, search records and runs are assigned to a single hot key to simulate skew.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.schemas import ROUTE_DAY_KEY, SHARD_RUN_KEY, TIME_WINDOW_COLUMNS
from farelake.sources.tables import TABLES
from tests.models.values import INVALID_JSON, try_parse_json

TABLE_NAMES = [*TABLES, "local_fares"]
WINDOW_TEXTS = [
    " ",
    "0600,0600",
    "0000,2359\n",
    "+1@0100,0200",
    "+00@0000,+0@2359",
    "2400,2401",
    "0000,+99@0000",
    "0000,",
]
LOG_NUMBER_TEXTS = [None, "", "3.9", " 4 ", "-0.5", "-2.5", "+7", ".5", "n/a"]
STOP_REASONS = [
    None,
    "",
    " ",
    "captcha",
    "breaker",
    "upstream-breaker",
    "deadline",
    "Captcha",
]
EDGE_CASE_VALUES = {
    "fares": {
        "price": [None, 0.0, -5.0, 20.0, 150.0, 150.0, 20000.0, 1e9],
        "currency": [None, "EUR", "usd"],
        "booking_provider": [None, "", " ", "Ωmega"],
        "outbound_airline": [None, "", "\U0001f6eb Air", "Ａir"],
        "outbound_from": [None, "", "zzz"],
        "return_depart": [None],
        "outbound_depart": [None],
        "outbound_duration_min": [None, 30, 1080, 1081, 3000],
        "cabin_class": [None, "(null)", "Economy"],
        "price_prediction": [None, "", "BUY", "buy"],
    },
    "search_records": {
        "outcome": ["failed", "skipped", "partial", "FAILED"],
        "error_type": [
            None,
            " ",
            " PaginationError ",
            "SearchTimeoutError",
            "SourceUnavailableError",
        ],
        "error_message": [
            None,
            "AAA-BBB-CCC éAAA-BBB AAA-BBB_ AAA-BBB,CCC-DDD",
            "http:// https://x\ny HTTP://z",
        ],
        "started_at": [None],
        "seconds": [0.0, 72000.0],
        "first_page_seconds": [None, 0.0, 5.0, -1.0],
        "pages_fetched": [None, 0],
        "rows_kept": [None],
    },
    "searches": {
        **dict.fromkeys(TIME_WINDOW_COLUMNS, WINDOW_TEXTS),
        "max_pages": [0, 1, 2],
        "shard": [" "],
        "pinned_date": [None],
    },
    "routes": {
        "return_landing": WINDOW_TEXTS,
        "nights": [0, 1, 400],
        "base_weekday": ["", "th", "THURS ", "6", "frid", "friday!", "04"],
        "nonstop": [" ", "False ", "no"],
        "site": ["relay1", " flat"],
    },
    "tiers": {
        "day_offsets": [[0, 0], [1, 0, -1, 0], [-3, 2]],
        "combos_per_visit": [1, 3, 7],
        "max_days_out": [9, 500],
    },
    "runs": {
        "stopped": STOP_REASONS,
        "finished_at": [None],
        "cron": ["60 1", "0 24", "\t07 023", "1", "5 6x", "59 23"],
    },
    "run_log": {
        "failed": LOG_NUMBER_TEXTS,
        "bot_blocked": LOG_NUMBER_TEXTS,
        "start_delay_min": LOG_NUMBER_TEXTS,
        "stopped": STOP_REASONS,
    },
}


def _corrupt_json_value(value, chance: random.Random):
    """Randomly corrupt a JSON value: drop or null fields, empty lists, duplicate items and change types."""
    if isinstance(value, list):
        duplicates = chance.sample(value, 1) if value and chance.random() < 0.1 else []
        return [_corrupt_json_value(item, chance) for item in value + duplicates]
    if not isinstance(value, dict):
        return value
    corrupted = {}
    for key, item in value.items():
        if chance.random() > 0.03:
            corrupted[key] = _corrupt_json_value(item, chance)
        elif isinstance(item, dict | list):
            corrupted[key] = chance.choice([None, {}, [], 7])
        elif chance.random() < 0.5:
            corrupted[key] = 0 if type(item) is int else None
    return corrupted


def _corrupt_json_text(text: str | None, chance: random.Random) -> str | None:
    document = try_parse_json(text)
    if document is INVALID_JSON:
        return text
    return json.dumps(_corrupt_json_value(document, chance)) + (
        " and more" if chance.random() < 0.01 else ""
    )


def _corrupt_csv_text(text: str, chance: random.Random) -> str:
    def corrupt_line(line: str) -> str:
        truncated = line.split('"')[0].rpartition(",")[0]
        return (
            chance.choice([truncated, f"{line}\n", f"{line}\n{line}"])
            if chance.random() < 0.1
            else line
        )

    return (
        "\r\n".join(map(corrupt_line, text.splitlines()))
        if chance.random() > 0.03
        else ""
    )


def _fuzz_row(
    table_name: str, row: dict, hot_key_row: dict, chance: random.Random
) -> dict:
    row = row | {
        column: chance.choice(values)
        for column, values in EDGE_CASE_VALUES.get(table_name, {}).items()
        if chance.random() < 0.2
    }
    use_hot_key = chance.random() < 1 / 3
    if table_name == "fares" and use_hot_key:
        row |= {column: hot_key_row[column] for column in ROUTE_DAY_KEY}
    elif table_name == "search_records" and use_hot_key:
        row |= {column: hot_key_row[column] for column in SHARD_RUN_KEY} | {
            "outcome": chance.choice(["failed"] * 3 + ["ok"])
        }
    elif table_name == "runs" and use_hot_key:
        started_at = row["started_at"].replace(hour=12, minute=0, second=0)
        row |= {
            "connection_id": 0,
            "started_at": started_at,
            "finished_at": started_at + timedelta(hours=chance.choice([0, 12, 24])),
        }
    elif table_name == "responses":
        row["body"] = _corrupt_json_text(row["body"], chance)
    elif table_name == "input_files":
        corrupt_text = (
            _corrupt_csv_text if row["path"].endswith(".csv") else _corrupt_json_text
        )
        row["content"] = corrupt_text(row["content"], chance)
    if table_name == "search_records":
        row["seq"] *= 997
    return row


def write_fuzzed_copy(source_dir: Path, target_dir: Path, seed: int) -> None:
    for name in TABLE_NAMES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        # Seed from the row contents so that duplicate rows stay identical after fuzzing.
        fuzzed_rows = [
            _fuzz_row(name, row, rows[0], random.Random(f"{seed}{row}")) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(fuzzed_rows, table.schema),
            target_dir / f"{name}.parquet",
        )


def write_empty_copy(
    source_dir: Path, target_dir: Path, keep: tuple[str, ...] = ()
) -> None:
    for name in TABLE_NAMES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            table if name in keep else table.slice(0, 0), target_dir / f"{name}.parquet"
        )
