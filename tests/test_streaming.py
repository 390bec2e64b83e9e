"""Tests that streaming results are independent of arrival order, batch size, failures and replays."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.jobs.publish import publish_days
from farelake.plans import render_sql
from farelake.schemas import FARES, RUN_LOG, RUNS, SEARCH_RECORDS, SEARCHES
from farelake.sources.published import read_fares, read_records
from farelake.streaming import fares, operations
from farelake.streaming.files import MicroBatchConfig
from tests.builders import (
    DAY,
    NEXT_DAY,
    collect_sorted_values,
    make_combo_body,
    make_fare,
    make_df,
    make_response,
    run,
    make_search,
    search_record,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopping_after

ONE_FILE_PER_BATCH = MicroBatchConfig(files_per_batch=1)


def read_board(spark, path):
    return spark.read.parquet(path)


def read_prices(spark, path):
    return fares.get_trip_price_store(spark, path).read()


def read_breakers(spark, path):
    return operations.get_breaker_store(spark, path).read()


def read_alerts(spark, path):
    return operations.get_alert_store(spark, path).read()


def copy_state_without_last_commit(state_dir: Path, target_dir: Path) -> Path:
    """Copy a stream's state to simulate a crash between writing the last batch and committing it to the checkpoint."""
    last_batch_id = max(
        int(path.name) for path in (state_dir / "progress" / "commits").glob("[0-9]*")
    )
    shutil.copytree(
        state_dir,
        target_dir,
        ignore=lambda directory, _: (
            [str(last_batch_id), f".{last_batch_id}.crc"]
            if directory.endswith("commits")
            else []
        ),
    )
    return target_dir


@pytest.mark.parametrize(
    ("stream", "table", "read", "statement"),
    [
        (fares.ingest_snapshots, "fares", read_fares, "newest_fares"),
        (fares.watch_trip_prices, "fares", read_prices, "stream_trip_prices"),
        (
            operations.publish_records,
            "search_records",
            read_records,
            "distinct_records",
        ),
        (operations.watch_breakers, "search_records", read_breakers, "stream_breaker"),
        (operations.watch_cooldowns, "runs", read_board, "stream_cooldown"),
        (operations.raise_alerts, "run_log", read_alerts, "refusal_alerts"),
    ],
)
def test_out_of_order_batches_match_reference_after_failure_and_replay(
    spark, tmp_path, data_root, stream, table, read, statement
):
    source_table = pq.read_table(data_root / "sf0.001" / f"{table}.parquet")
    permutation = random.Random(2).sample(range(len(source_table)), len(source_table))
    source_dir = tmp_path / "source + 100% é"
    output_dir = str(tmp_path / "output")
    state_dir = tmp_path / "state"
    source_dir.mkdir()

    def write_source_parts(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                source_table.take(permutation[part::3]), source_dir / f"{part}.parquet"
            )

    def run_stream(checkpoint_dir: Path) -> None:
        stream(
            spark, str(source_dir), output_dir, str(checkpoint_dir), ONE_FILE_PER_BATCH
        ).awaitTermination()

    write_source_parts(0)
    run_stream(state_dir)
    write_source_parts(1, 2)
    with stopping_after(2), pytest.raises(StreamingQueryException):
        run_stream(state_dir)
    run_stream(state_dir)
    run_stream(copy_state_without_last_commit(state_dir, tmp_path / "replayed"))

    assert_same_rows(
        read(spark, output_dir),
        run_sql(data_root / "sf0.001", render_sql(statement))[1],
    )


def test_keeps_latest_search_with_offers_regardless_of_arrival_order(spark, tmp_path):
    # DST ends between these timestamps, so the latest search has the earlier New York local time.
    latest_ts = datetime(2025, 11, 2, 6, 10)
    earlier_ts = datetime(2025, 11, 2, 5, 50)
    searches = [
        make_search(1, finished_at=earlier_ts),
        make_search(2, finished_at=latest_ts),
        make_search(3, finished_at=earlier_ts),
        make_search(4),
    ]
    bodies = [make_combo_body(10), make_combo_body(20, 20), make_combo_body(30), []]
    capture_dir = tmp_path / "capture"
    write_tables(
        capture_dir,
        searches=None,
        responses=[
            make_response(search_id, search_id, body)
            for search_id, body in enumerate(bodies, 1)
        ],
    )
    store_dir = str(tmp_path / "store")
    state_dir = tmp_path / "state"
    published_dir = str(tmp_path / "published")

    for batch in (searches[:1], searches[1:2], searches[2:]):
        write_rows(
            capture_dir / "searches.parquet" / f"{batch[0]['search_id']}.parquet",
            batch,
            SEARCHES,
        )
        fares.track_searches(
            spark, str(capture_dir), store_dir, str(state_dir), published=published_dir
        ).awaitTermination()
    replay_state_dir = str(
        copy_state_without_last_commit(state_dir, tmp_path / "replayed")
    )
    fares.track_searches(
        spark, str(capture_dir), store_dir, replay_state_dir, published=published_dir
    ).awaitTermination()

    assert collect_sorted_values(read_fares(spark, store_dir), "price") == [20, 20]
    assert collect_sorted_values(
        fares.get_latest_search_store(spark, replay_state_dir).read(), "search_id"
    ) == [2]
    assert collect_sorted_values(read_fares(spark, published_dir), "price") == [
        10,
        20,
        20,
        30,
    ]
    assert collect_sorted_values(read_records(spark, published_dir), "seq") == [
        1,
        2,
        3,
        4,
    ]


def test_ingest_picks_up_republished_partition(spark, tmp_path):
    records_path = write_rows(tmp_path / "records.parquet", [], SEARCH_RECORDS)
    published_dir = str(tmp_path / "published")
    live_dir = str(tmp_path / "live")
    state_dir = str(tmp_path / "state")
    for version, prices in enumerate([[1, 1, 2], [1, 1, 1, 2], [1, 3]]):
        rows = [
            *(make_fare(price=price) for price in prices),
            make_fare(price=9, site="flat"),
        ]
        publish_days(
            spark,
            write_rows(tmp_path / f"{version}.parquet", rows, FARES),
            records_path,
            published_dir,
        )
        fares.ingest_snapshots(
            spark, f"{published_dir}/snapshots", live_dir, state_dir
        ).awaitTermination()
        assert collect_sorted_values(read_fares(spark, live_dir), "price") == [
            *prices,
            9,
        ]


@pytest.mark.parametrize(
    ("stream", "schema", "day", "row"),
    [
        (
            fares.watch_trip_prices,
            FARES,
            "depart_date",
            lambda seq, **overrides: make_fare(price=9 - seq, **overrides),
        ),
        (operations.watch_breakers, SEARCH_RECORDS, "snapshot_date", search_record),
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, stream, schema, day, row
):
    def ingest_batch(batch_name: str, *rows: dict) -> None:
        write_rows(tmp_path / "source" / f"{batch_name}.parquet", list(rows), schema)
        stream(
            spark, f"{tmp_path}/source", f"{tmp_path}/board", f"{tmp_path}/state"
        ).awaitTermination()

    ingest_batch("first", row(1, **{day: DAY}), row(2, **{day: NEXT_DAY}))
    (unaffected_file,) = (tmp_path / "board" / f"{day}={DAY}").glob("*.parquet")
    # Corrupt the file so that any attempt to read it fails the stream.
    unaffected_file.write_bytes(b"not Parquet")
    ingest_batch("second", row(3, **{day: NEXT_DAY}))
    assert unaffected_file.exists()
    assert [
        path.parent.name for path in tmp_path.glob("board/_superseded/**/*.parquet")
    ] == [f"{day}={NEXT_DAY}"]


def ingest_and_get_prices(spark, base_dir: Path, batch_name: str, rows: list[dict]):
    """Ingest one file of fares and return the updated trip price table."""
    write_rows(base_dir / "source" / f"{batch_name}.parquet", rows, FARES)
    fares.watch_trip_prices(
        spark, f"{base_dir}/source", f"{base_dir}/board", f"{base_dir}/state"
    ).awaitTermination()
    return read_prices(spark, f"{base_dir}/board")


def test_price_table_avoids_small_files_and_splits_skewed_partition(spark, tmp_path):
    departures = [DAY + timedelta(i % 20) for i in range(400)] + [DAY] * 400
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for price in (2, 1):
        rows = [
            make_fare(origin=f"A{i}", depart_date=day, price=price)
            for i, day in enumerate(departures)
        ]
        assert (
            collect_sorted_values(
                ingest_and_get_prices(spark, tmp_path, f"at-{price}", rows),
                "lowest_price",
            )
            == [price] * 800
        )
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("board/depart_date=*/*.parquet")
        ]
        assert len(row_counts) < 20 + shuffle_partitions
        assert max(row_counts) < 400


def test_price_table_keeps_null_keys_and_ignores_duplicates_and_null_prices(
    spark, tmp_path
):
    assert ingest_and_get_prices(
        spark, tmp_path, "unpriced", [make_fare(price=None)]
    ).isEmpty()
    rows = [
        make_fare(price=1),
        make_fare(price=2, origin=None),
        make_fare(price=3, origin=""),
        make_fare(price=4, depart_date=None),
    ]
    assert collect_sorted_values(
        ingest_and_get_prices(spark, tmp_path, "odd", rows * 2), "latest_price"
    ) == [1, 2, 3, 4]
    prices_df = ingest_and_get_prices(
        spark, tmp_path, "later", [make_fare(price=5, snapshot_date=NEXT_DAY)]
    )
    assert_same_rows(
        prices_df.select("latest_price", "lowest_price"),
        [(5, 1), (2, 2), (3, 3), (4, 4)],
    )


def test_late_search_does_not_widen_response_scan_ranges(spark):
    search_ids = [3, *range(1_000_000, 1_000_050), *range(2_000_000, 2_100_000, 1_000)]
    ranges = fares.compute_id_ranges(
        make_df(spark, [make_search(search_id) for search_id in search_ids], SEARCHES)
    )
    assert (
        ranges[:2] == [(3, 3), (1_000_000, 1_000_049)]
        and len(ranges) == fares.ID_RANGES
    )
    assert all(
        any(low <= search_id <= high for low, high in ranges)
        for search_id in search_ids
    )
    assert fares.compute_id_ranges(make_df(spark, [make_search(7)], SEARCHES)) == [
        (7, 7)
    ]


def test_running_stream_discovers_new_date_partitions(spark, tmp_path):
    source_dir = tmp_path / "snapshots"
    store_dir = str(tmp_path / "store")
    source_dir.mkdir()
    query = fares.ingest_snapshots(
        spark,
        str(source_dir),
        store_dir,
        str(tmp_path / "state"),
        MicroBatchConfig(every="1 second"),
    )
    try:
        for day in (2, 3):
            staged_file = Path(
                write_rows(
                    tmp_path / f"snapshot_date=2026-03-0{day}" / "part.parquet",
                    [make_fare()],
                    FARES[1:],
                )
            )
            staged_file.parent.rename(source_dir / staged_file.parent.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        day.day
        for day in collect_sorted_values(read_fares(spark, store_dir), "snapshot_date")
    ] == [2, 3]


def test_late_arriving_refusal_does_not_shorten_cooldown(spark, tmp_path):
    for day, stop_reason in ((5, "breaker"), (1, "captcha")):
        write_rows(tmp_path / "runs" / f"{day}.parquet", [run(day, stop_reason)], RUNS)
        operations.watch_cooldowns(
            spark, f"{tmp_path}/runs", f"{tmp_path}/board", f"{tmp_path}/state"
        ).awaitTermination()
    assert read_board(spark, f"{tmp_path}/board").select(
        "refusals", "refusal"
    ).collect() == [(2, "breaker")]


def test_alert_is_delivered_once_for_duplicate_log_rows(spark, tmp_path):
    row = {
        "run_date": "2026-03-02",
        "run_id": "7-shard0",
        "shard": "0/1",
        "searches": "9",
        "succeeded": "4.0",
        "stopped": "captcha",
    }
    messages = []
    for batch_name in ("first", "again"):
        write_rows(tmp_path / "log" / f"{batch_name}.parquet", [row], RUN_LOG)
        operations.raise_alerts(
            spark, f"{tmp_path}/log", f"{tmp_path}/outbox", f"{tmp_path}/state"
        ).awaitTermination()
        operations.deliver_alerts(spark, f"{tmp_path}/outbox", messages.append)
    (message,) = messages
    assert "captcha" in message and "4 of 9 searches" in message


def test_notifier_failure_does_not_lose_or_duplicate_alerts(spark, tmp_path):
    rows = [
        {
            "run_date": "2026-03-02",
            "run_id": f"{n}",
            "shard": "0/1",
            "bot_blocked": f"{n}",
        }
        for n in (1, 2, 3)
    ]
    log_path = write_rows(tmp_path / "log.parquet", rows, RUN_LOG)
    operations.raise_alerts(
        spark, log_path, f"{tmp_path}/outbox", f"{tmp_path}/state"
    ).awaitTermination()
    messages = []

    def fail_after_first_message(message: str) -> None:
        if messages:
            raise ConnectionError
        messages.append(message)

    with pytest.raises(ConnectionError):
        operations.deliver_alerts(spark, f"{tmp_path}/outbox", fail_after_first_message)
    assert operations.deliver_alerts(spark, f"{tmp_path}/outbox", messages.append) == 2
    assert len(set(messages)) == 3
