"""Tests that store commits are atomic and that named commits are idempotent."""

from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.errors import ConcurrentChangeError, InputError
from farelake.schemas import FARES, ROUTE_DAY_KEY, SEARCH_RUN_KEY
from farelake.sources.fare_store import FareStore
from farelake.sources.locations import validate_paths
from farelake.sources.store import save_table
from tests.builders import (
    DAY,
    NEXT_DAY,
    NOON,
    collect_sorted_values,
    make_fare,
    read_files_recursively,
    make_df,
    count_spark_jobs,
    write_rows,
)
from tests.faults import SimulatedCrash, stopping_after

INITIAL_FARES = [
    make_fare(price=1),
    make_fare(price=1),
    make_fare(price=2, site="flat"),
    make_fare(price=3, snapshot_date=NEXT_DAY),
]
INCOMING_FARES = [
    make_fare(price=10),
    make_fare(price=30, snapshot_date=NEXT_DAY),
    make_fare(price=40, site=None),
]


@pytest.fixture
def filled(spark):
    def make_populated_store(path) -> FareStore:
        store = FareStore(spark, str(path))
        store.append(make_df(spark, INITIAL_FARES, FARES))
        return store

    return make_populated_store


@pytest.mark.parametrize("folder", ["plain", "with space + 100% é"])
def test_save_is_atomic_and_retry_is_idempotent_after_crash_at_any_step(
    spark, tmp_path, filled, folder
):
    incoming_df = make_df(spark, INCOMING_FARES, FARES)
    for moves_before_crash in count():
        path = tmp_path / folder / str(moves_before_crash)
        store = filled(path)
        try:
            with stopping_after(moves_before_crash):
                store.save(incoming_df, "batch")
            break
        except SimulatedCrash:
            assert collect_sorted_values(store.read(), "price") == (
                [2, 10, 30, 40] if moves_before_crash else [1, 1, 2, 3]
            )
        store.save(incoming_df, "batch")
        assert collect_sorted_values(spark.read.parquet(str(path)), "price") == [
            2,
            10,
            30,
            40,
        ]
    assert moves_before_crash >= 5


def test_failed_write_preserves_existing_rows(spark, tmp_path, filled):
    store = filled(tmp_path)
    failing_df = (
        make_df(spark, INCOMING_FARES, FARES)
        .repartition(2)
        .withColumn("currency", F.raise_error("executor lost"))
    )
    with pytest.raises(PySparkException):
        store.save(failing_df)
    assert collect_sorted_values(spark.read.parquet(str(tmp_path)), "price") == [
        1,
        1,
        2,
        3,
    ]


def test_upsert_rewrites_only_affected_files_and_archives_originals(
    spark, tmp_path, filled
):
    store = filled(tmp_path)
    (replaced_file,) = (tmp_path / f"snapshot_date={DAY}").glob("*.parquet")
    store.append(make_df(spark, [make_fare(origin="ZZZ", price=5)], FARES))
    files_before = set(tmp_path.glob("snapshot_date=*/*.parquet"))

    store.upsert(make_df(spark, [make_fare(price=10)], FARES), ROUTE_DAY_KEY)

    assert files_before - set(tmp_path.glob("snapshot_date=*/*.parquet")) == {
        replaced_file
    }
    assert [path.name for path in tmp_path.glob("_superseded/**/*.parquet")] == [
        replaced_file.name
    ]
    assert collect_sorted_values(store.read(), "price") == [2, 3, 5, 10]


def test_commit_fails_if_concurrent_writer_replaced_its_files(
    spark, tmp_path, filled, monkeypatch
):
    store = filled(tmp_path)
    original_write = store._write

    def write_with_concurrent_commit(df, url) -> int:
        rows_written = original_write(df, url)
        FareStore(spark, str(tmp_path)).save(
            make_df(spark, [make_fare(price=20, site="flat")], FARES)
        )
        return rows_written

    monkeypatch.setattr(store, "_write", write_with_concurrent_commit)
    with pytest.raises(ConcurrentChangeError):
        store.save(make_df(spark, [make_fare(price=10)], FARES))
    assert collect_sorted_values(store.read(), "price") == [1, 1, 3, 20]


def test_empty_write_is_noop(spark, tmp_path, filled):
    store = filled(tmp_path)
    empty_df = make_df(spark, [], FARES)
    store.save(empty_df)
    assert store.replace_days(empty_df, SEARCH_RUN_KEY) == 0
    assert collect_sorted_values(store.read(), "price") == [1, 1, 2, 3]


def test_partition_is_replaced_only_if_rows_or_duplicate_counts_differ(
    spark, tmp_path, filled
):
    store = filled(tmp_path)
    assert (
        store.replace_days(make_df(spark, INITIAL_FARES[::-1], FARES), SEARCH_RUN_KEY)
        == 0
    )
    assert (
        store.replace_days(make_df(spark, INITIAL_FARES[1:], FARES), SEARCH_RUN_KEY)
        == 2
    )
    assert collect_sorted_values(store.read(), "price") == [1, 2, 3]


def test_partition_with_only_added_rows_keeps_existing_files(spark, tmp_path, filled):
    store = filled(tmp_path)
    files_before = set(store.read().inputFiles())
    superset_df = make_df(
        spark,
        [*INITIAL_FARES, make_fare(price=1), make_fare(price=4, site=None)],
        FARES,
    )
    assert [store.replace_days(superset_df, SEARCH_RUN_KEY) for _ in range(2)] == [2, 0]
    assert collect_sorted_values(store.read(), "price") == [1, 1, 1, 2, 3, 4]
    assert files_before < set(store.read().inputFiles())


def test_upserting_one_search_rewrites_one_file_in_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FareStore, "rows_per_file", 20)
    store = FareStore(spark, str(tmp_path))
    store.append(
        make_df(spark, [make_fare(origin=f"A{i % 10}") for i in range(100)], FARES)
    )
    assert (
        store.upsert(make_df(spark, [make_fare(origin="A3")], FARES), ROUTE_DAY_KEY)
        == 11
    )
    assert len(list(tmp_path.glob("_superseded/**/*.parquet"))) == 1


def test_write_is_single_pass_and_skips_shuffle_for_date_partitioned_input(
    spark, tmp_path
):
    df = spark.read.parquet(write_rows(tmp_path / "rows.parquet", INITIAL_FARES, FARES))
    assert (
        count_spark_jobs(
            spark,
            lambda: FareStore(spark, f"{tmp_path}/copy", copies_days=True).append(df),
        )
        == 1
    )
    assert (
        count_spark_jobs(
            spark, lambda: FareStore(spark, f"{tmp_path}/store").append(df)
        )
        == 2
    )


def test_add_missing_keeps_duplicates_and_skips_existing_runs(spark, tmp_path, filled):
    rerun_fare = make_fare(price=7, snapshot_datetime=NOON.replace(hour=18))
    assert (
        filled(tmp_path).add_missing(
            make_df(spark, [*INITIAL_FARES, rerun_fare, rerun_fare], FARES),
            SEARCH_RUN_KEY,
        )
        == 2
    )


def test_reading_one_day_prunes_other_partitions(tmp_path, filled):
    day_df = filled(tmp_path).read([NEXT_DAY])
    assert [f"snapshot_date={NEXT_DAY}/" in file for file in day_df.inputFiles()] == [
        True
    ]
    assert day_df.schema == FARES


def test_append_repartitions_by_date_to_avoid_small_files(spark, tmp_path):
    unclustered_df = spark.range(120_000, numPartitions=30).select(
        F.date_add(F.lit(DAY), (F.col("id") % 20).cast("int")).alias("snapshot_date")
    )
    assert FareStore(spark, str(tmp_path)).append(unclustered_df) == 120_000
    assert len(list(tmp_path.glob("snapshot_date=*/*.parquet"))) == 20


def test_append_rejects_unpartitioned_table(spark, tmp_path):
    write_rows(tmp_path / "old.parquet", INITIAL_FARES, FARES)
    files_before = read_files_recursively(tmp_path)
    with pytest.raises(InputError, match="migrate"):
        FareStore(spark, str(tmp_path)).append(make_df(spark, INCOMING_FARES, FARES))
    assert read_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize("form", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, form):
    airline_names = [
        ' "Quoted", Air ',
        "back\\slash",
        "two\nlines",
        "#1 Ünïcode ✈",
        "null",
    ]
    df = make_df(
        spark,
        [
            make_fare(
                outbound_airline=name, outbound_depart=NOON.replace(microsecond=7)
            )
            for name in airline_names
        ],
        FARES,
    )
    assert sorted(save_table(df, str(tmp_path), form).collect()) == sorted(df.collect())


def test_save_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.json").write_text("{}")
    with pytest.raises(InputError, match="notes.json"):
        save_table(spark.range(3), str(tmp_path), "json")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.json"]


def test_validate_paths_rejects_invalid_inputs_and_outputs(spark, tmp_path):
    source_path = write_rows(tmp_path / "in" / "fares.parquet", [], FARES)
    cases = {
        "exist": ([f"{tmp_path}/nowhere"], []),
        "is a file": ([], [source_path]),
        "overlaps": ([f"{tmp_path}/in"], [f"{tmp_path}/in/out"]),
        "empty": ([], [" "]),
    }
    for message, (inputs, outputs) in cases.items():
        with pytest.raises(InputError, match=message):
            validate_paths(spark, inputs, outputs)
    validate_paths(spark, [f"{tmp_path}/in", None], [f"{tmp_path}/index"])
