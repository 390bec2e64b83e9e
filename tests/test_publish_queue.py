"""Tests for draining the publish queue: shuffle count, file sizes, duplicates and null keys."""

import re

import pytest

from farelake.jobs.publish import drain_queue
from farelake.operators import publish_queue
from farelake.schemas import FARES, SEARCH_RECORDS
from farelake.sources.published import read_fares, read_records
from farelake.sources.store import Store
from tests.builders import (
    DAY,
    NEXT_DAY,
    collect_sorted_values,
    make_fare,
    search_record,
    write_rows,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def published(tmp_path) -> str:
    return str(tmp_path / "published")


@pytest.fixture
def drain(spark, tmp_path, published):
    def drain(records: list[dict], fares: list[dict]):
        queue_path = write_rows(tmp_path / "queue.parquet", records, SEARCH_RECORDS)
        return drain_queue(
            spark,
            write_rows(tmp_path / "fares.parquet", fares, FARES),
            queue_path,
            published,
            part_size=3,
        )

    return drain


def test_full_records_are_shuffled_once(drain, monkeypatch, capsys):
    def explain_plan(_store, df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(Store, "_ordered", explain_plan)
    drain([search_record(1), search_record(1), search_record(2)], [make_fare()])
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum(columns.count("#") >= len(SEARCH_RECORDS) for columns in exchange_inputs)
        == 1
    )


def test_large_partition_is_split_into_few_balanced_files(
    spark, drain, published, monkeypatch
):
    monkeypatch.setattr(publish_queue, "RECORDS_PER_TASK", 100)
    queue = [
        search_record(seq, snapshot_date=DAY if seq % 10 else NEXT_DAY)
        for seq in range(350)
    ]
    assert drain(queue, []).report["records"] == 350
    row_counts = collect_sorted_values(
        spark.read.parquet(f"{published}/diagnostics")
        .groupBy("_metadata.file_path")
        .count(),
        "count",
    )
    assert len(row_counts) <= 5
    assert max(row_counts) <= 100


def test_counts_and_output_handle_duplicates_and_null_keys(spark, drain, published):
    # The first part spans a sequence block boundary and contains the same search twice.
    queue = [
        search_record(65_535),
        search_record(65_536, site=None),
        search_record(65_537),
        search_record(70_000),
    ]
    null_key_records = [
        search_record(1, run_id=None),
        search_record(2, snapshot_date=None),
    ]
    unusual_run_id_records = [
        search_record(3, run_id="", origin="CCC"),
        search_record(4, run_id="..", origin="DDD"),
    ]
    fares = [
        make_fare(price=1),
        make_fare(price=1),
        make_fare(price=2, site=None),
        make_fare(price=3, origin="DDD"),
    ]

    parts_df = drain(
        [*queue, *queue, *null_key_records, *unusual_run_id_records], fares
    ).table
    assert_same_rows(
        parts_df.select("first_seq", "last_seq", "records", "fare_rows", "unsafe"),
        [
            (3, 3, 1, 0, False),
            (4, 4, 1, 1, True),
            (65_535, 65_537, 3, 2, False),
            (70_000, 70_000, 1, 2, False),
        ],
    )
    assert collect_sorted_values(read_records(spark, published), "seq") == [
        3,
        65_535,
        65_536,
        65_537,
        70_000,
    ]
    assert (
        collect_sorted_values(read_records(spark, published), "outcome") == ["ok"] * 5
    )
    assert collect_sorted_values(read_fares(spark, published), "price") == [1, 1]


def test_null_seq_record_counts_toward_part_size_but_is_not_published(
    spark, drain, published
):
    assert collect_sorted_values(
        drain([search_record(seq) for seq in (None, 1, 2, 3)], []).table, "first_seq"
    ) == [1, 3]
    assert collect_sorted_values(read_records(spark, published), "seq") == [1, 2, 3]


def test_seq_shared_by_different_records_is_published_once(spark, drain, published):
    queue = [
        search_record(1),
        search_record(1, "failed"),
        search_record(1, snapshot_date=NEXT_DAY),
    ]
    assert collect_sorted_values(drain(queue, []).table, "snapshot_date") == [
        DAY,
        NEXT_DAY,
    ]
    assert collect_sorted_values(read_records(spark, published), "seq") == [1]


def test_empty_queue_publishes_nothing(drain):
    assert drain([], [make_fare()]).report == {
        "parts": 0,
        "parts_refused": 0,
        "fares": 0,
        "records": 0,
    }
