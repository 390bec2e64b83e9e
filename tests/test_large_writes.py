"""Tests that large fare writes use bounded task sizes and minimize shuffling when selecting the latest run."""

import pytest
from pyspark.sql import functions as F

from farelake.jobs import maintenance
from farelake.operators import joins
from farelake.schemas import FARES, conform_to_schema
from farelake.sources.fare_store import FareStore
from farelake.streaming.fares import ingest_snapshots
from tests.builders import (
    DAY,
    NEXT_DAY,
    NOON,
    collect_sorted_values,
    make_fare,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SEARCH_COUNT = 200
LATEST_PRICES = sorted([*range(1, SEARCH_COUNT), 900] * 2)


@pytest.fixture
def published(tmp_path) -> str:
    """Write one day of fares, including a rerun of the first search, with every row duplicated."""
    fares = [make_fare(origin=f"A{i}", price=i) for i in range(SEARCH_COUNT)]
    rerun = make_fare(origin="A0", price=900, snapshot_datetime=NOON.replace(hour=18))
    return write_rows(
        tmp_path / "published" / "fares.parquet", [*fares, rerun] * 2, FARES
    )


@pytest.fixture
def merge_joined(monkeypatch) -> list[int]:
    """Record the input row count of each lookup join that could not be broadcast."""
    counts, salt_hot_keys = [], joins._salt_hot_keys

    def salt_hot_keys_spy(df, lookup_df, join_keys):
        counts.append(df.count())
        return salt_hot_keys(df, lookup_df, join_keys)

    monkeypatch.setattr(joins, "_salt_hot_keys", salt_hot_keys_spy)
    return counts


@pytest.fixture
def mostly_superseded(tmp_path) -> str:
    """Write ten searches with one fare each, plus 100 superseded fares from an earlier run of the first."""
    superseded_fares = [
        make_fare(origin="A0", price=900, snapshot_datetime=NOON.replace(hour=6))
    ] * 100
    fares = [make_fare(origin=f"A{i}", price=i) for i in range(10)]
    return write_rows(
        tmp_path / "published" / "fares.parquet", superseded_fares + fares, FARES
    )


@pytest.fixture
def wide_rows_joined(monkeypatch) -> list[int]:
    """Record the number of full fare rows in each non-broadcast lookup join. Key-only inputs count as zero."""
    counts, salt_hot_keys = [], joins._salt_hot_keys

    def salt_hot_keys_spy(df, lookup_df, join_keys):
        counts.append(df.count() if "price" in df.columns else 0)
        return salt_hot_keys(df, lookup_df, join_keys)

    monkeypatch.setattr(joins, "_salt_hot_keys", salt_hot_keys_spy)
    return counts


def test_large_multi_day_write_caps_shuffle_partitions_to_avoid_buffering(
    spark, tmp_path
):
    store = FareStore(spark, str(tmp_path))
    store.rows_per_piece, store.small_write_bytes = 10, 0
    snapshot_date = F.date_add(F.lit(DAY), (F.col("id") % 20).cast("int"))
    df = spark.range(4_000, numPartitions=1).withColumns(
        {"snapshot_date": snapshot_date, "origin": F.hex("id")}
    )
    assert (
        20 < store._gathered(conform_to_schema(df, FARES)).rdd.getNumPartitions() <= 200
    )


def test_large_day_in_one_input_partition_is_split_into_files_by_search(
    spark, tmp_path
):
    snapshot_date = F.when(F.col("id") < 1_000, F.lit(NEXT_DAY)).otherwise(F.lit(DAY))
    df = spark.range(350_000, numPartitions=1).withColumns(
        {"snapshot_date": snapshot_date, "origin": F.expr("hex(id % 50)")}
    )
    assert FareStore(spark, str(tmp_path)).append(df) == 350_000

    stored_df = spark.read.parquet(str(tmp_path)).withColumn(
        "file", F.col("_metadata.file_path")
    )
    assert (
        max(collect_sorted_values(stored_df.groupBy("file").count(), "count")) < 300_000
    )
    assert stored_df.select("origin", "file").distinct().count() == 2 * 50
    assert len(list(tmp_path.glob(f"snapshot_date={NEXT_DAY}/*.parquet"))) == 1


def test_compaction_shuffles_few_fares_when_joining_reruns(
    spark, tmp_path, published, merge_joined
):
    totals_df = maintenance.compact(spark, published, f"{tmp_path}/store").table
    assert (
        collect_sorted_values(FareStore(spark, f"{tmp_path}/store").read(), "price")
        == LATEST_PRICES
    )
    assert collect_sorted_values(totals_df, "rows_superseded") == [0] * (
        SEARCH_COUNT - 1
    ) + [2]
    assert max(merge_joined) < SEARCH_COUNT / 4


def test_ingest_shuffles_few_fares_when_joining_reruns(
    spark, tmp_path, published, merge_joined
):
    ingest_snapshots(
        spark, published, f"{tmp_path}/store", f"{tmp_path}/state"
    ).awaitTermination()
    assert (
        collect_sorted_values(FareStore(spark, f"{tmp_path}/store").read(), "price")
        == LATEST_PRICES
    )
    assert max(merge_joined) < SEARCH_COUNT / 4


def test_ingest_drops_superseded_fares_without_shuffling_them(
    spark, tmp_path, mostly_superseded, wide_rows_joined
):
    ingest_snapshots(
        spark, mostly_superseded, f"{tmp_path}/store", f"{tmp_path}/state"
    ).awaitTermination()
    assert collect_sorted_values(
        FareStore(spark, f"{tmp_path}/store").read(), "price"
    ) == list(range(10))
    assert sum(wide_rows_joined) < 10


def test_pull_shuffles_few_fares_when_joining_reruns_and_local_rows(
    spark, tmp_path, published, merge_joined
):
    local_fares = [make_fare(origin="A1", price=950), make_fare(origin=None, price=960)]
    local_path = write_rows(tmp_path / "local.parquet", local_fares, FARES)
    merged_df = maintenance.pull(
        spark, published, local_path, f"{tmp_path}/merged"
    ).table
    assert collect_sorted_values(merged_df, "price") == [*LATEST_PRICES[2:], 950, 960]
    assert max(merge_joined) < SEARCH_COUNT / 4


def test_pull_drops_superseded_fares_without_shuffling_them(
    spark, tmp_path, mostly_superseded, wide_rows_joined
):
    local_path = write_rows(
        tmp_path / "local.parquet", [make_fare(origin="A9", price=950)], FARES
    )
    merged_df = maintenance.pull(
        spark, mostly_superseded, local_path, f"{tmp_path}/merged"
    ).table
    assert collect_sorted_values(merged_df, "price") == [*range(9), 950]
    assert sum(wide_rows_joined) < 10
