"""Tests that size-aware joins match plain joins and handle key skew, with or without broadcasting."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.operators.joins import (
    BROADCAST_THRESHOLD_CONF,
    fan_out,
    lookup_join,
    sparse_lookup_join,
    semi_join,
    sparse_anti_join,
)
from farelake.schemas import INT, TEXT, table
from tests.builders import collect_sorted_values, make_df

HOT_KEY = 7
ROW_COUNT = 2400


@pytest.fixture(params=["broadcast", "salted"])
def strategy(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_large")
    return request.param


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame: 75% of rows share the hot key, and other keys have few or no rows."""
    row_id = F.col("id")
    key = F.when(row_id % 4 > 0, HOT_KEY).when(row_id % 400 > 0, row_id % 100)
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


@pytest.fixture
def labels(spark):
    """Build a lookup table whose join key has a narrower type than in `rows`, so it hashes differently."""
    return make_df(
        spark,
        [{"key": key, "label": f"{key}"} for key in (HOT_KEY, 4, 5, None)],
        table(key=INT, label=TEXT),
    )


def max_partition_rows(df) -> int:
    return max(
        collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(strategy, rows, labels, how, nulls_match):
    join_condition = (
        rows.key.eqNullSafe(labels.key) if nulls_match else rows.key == labels.key
    )
    expected_df = rows.join(labels, join_condition, how).drop(labels.key)
    result_df = lookup_join(rows, labels, ["key"], how, nulls_match=nulls_match)
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("nulls_match", [False, True])
def test_sparse_lookup_join_matches_plain_left_join(
    strategy, rows, labels, nulls_match
):
    join_condition = (
        rows.key.eqNullSafe(labels.key) if nulls_match else rows.key == labels.key
    )
    expected_df = rows.join(labels, join_condition, "left").drop(labels.key)
    result_df = sparse_lookup_join(rows, labels, ["key"], nulls_match=nulls_match)
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("limit", [1, 400, 1_000_000])
@pytest.mark.usefixtures("as_if_large")
def test_sparse_anti_join_matches_plain_anti_join(spark, limit):
    """The thresholds allow broadcasting nothing, only the bitmap's false positives, and all keys, respectively."""
    spark.conf.set(BROADCAST_THRESHOLD_CONF, str(limit))
    df = spark.range(300).withColumn("key", F.nullifzero(F.col("id") % 100))
    keys_df = spark.range(80).select(F.nullifzero("id").cast("int").alias("key"))
    result_df = sparse_anti_join(df, keys_df.union(keys_df))
    assert result_df.columns == df.columns
    assert collect_sorted_values(result_df, "id") == [
        row_id for row_id in range(300) if row_id % 100 >= 80
    ]


def test_lookup_join_shuffles_and_salts_hot_key_only_above_broadcast_threshold(
    strategy, rows, labels, capsys
):
    result_df = lookup_join(rows, labels, ["key"], "left")
    result_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == (strategy == "salted")
    assert max_partition_rows(result_df) < ROW_COUNT / 2


@pytest.mark.usefixtures("as_if_large")
def test_semi_join_broadcasts_unmatched_keys_when_most_keys_match(spark, rows, capsys):
    spark.conf.set(BROADCAST_THRESHOLD_CONF, "100")
    result_df = semi_join(
        rows, rows.select("key").filter("key IS DISTINCT FROM 4").distinct()
    )
    result_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert Counter(result_df.collect()) == Counter(rows.filter("key <> 4").collect())


def test_lookup_join_handles_empty_input_on_either_side(strategy, rows, labels):
    assert (
        lookup_join(rows, labels.filter("key < 0"), ["key"], "left").count()
        == ROW_COUNT
    )
    assert lookup_join(rows.filter("id < 0"), labels, ["key"], "left").count() == 0


def test_fan_out_distributes_hot_key_across_partitions(strategy, rows, labels, capsys):
    lookup_df = labels.union(labels)
    result_df = fan_out(rows.coalesce(1), lookup_df, ["key"], spread_by=["id"])
    result_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == (strategy == "salted")
    assert Counter(result_df.collect()) == Counter(
        rows.join(lookup_df, "key").collect()
    )
    assert max_partition_rows(result_df) < result_df.count() / 2
