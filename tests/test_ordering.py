"""Tests that the operators that order large groups in parallel match a plain in-memory sort."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from farelake.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    assign_sequence_blocks,
    with_global_row_number,
    with_preceding_aggregates,
)
from farelake.operators.quantiles import build_histogram, quantile, with_rank
from farelake.schemas import DOUBLE, LONG, TEXT, table
from tests.builders import collect_sorted_values, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def numbered(spark):
    rng = random.Random(3)
    rows = [
        {"key": rng.choice("aaab"), "seq": seq}
        for seq in rng.sample(range(-(10**6), 10**6), 600)
    ]
    return rows, make_df(spark, rows, table(key=TEXT, seq=LONG))


@pytest.mark.parametrize(
    "cut",
    [
        lambda df: assign_sequence_blocks(df, "seq"),
        lambda df: assign_range_blocks(df, ["key", "seq"]),
    ],
)
def test_preceding_aggregates_accumulate_across_blocks(numbered, cut):
    rows, df = numbered
    blocks_df = cut(df)
    seq = F.col("seq")
    result_df = with_preceding_aggregates(
        blocks_df,
        ["key"],
        ["seq"],
        sums={"sum": seq},
        maxima={"max": seq},
        totals={"all": seq},
    )

    assert (
        len(set(collect_sorted_values(blocks_df.filter("key = 'a'"), BLOCK_COLUMN))) > 3
    )
    assert result_df.count() == len(rows)
    for row in result_df.collect():
        group_values = [
            input_row["seq"] for input_row in rows if input_row["key"] == row.key
        ]
        preceding = [value for value in group_values if value < row.seq]
        assert (row.sum, row.max, row.all) == (
            sum(preceding),
            max(preceding, default=None),
            sum(group_values),
        )


def test_global_row_numbers_follow_sort_order(numbered):
    rows, df = numbered
    numbered_rows = (
        with_global_row_number(df, ["key", F.desc("seq")], "place")
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in numbered_rows] == list(range(1, 601))
    assert [row.seq for row in numbered_rows] == [
        row["seq"] for row in sorted(rows, key=lambda row: (row["key"], -row["seq"]))
    ]


def test_quantiles_and_ranks_are_exact_at_any_magnitude(spark):
    rng = random.Random(5)
    values = [
        rng.choice([0.0, 7.5, 1e300, -1e12, rng.uniform(-50, 900)]) for _ in range(500)
    ]
    df = make_df(
        spark,
        [{"value": value} for value in [*values, None, None]],
        table(value=DOUBLE),
    )

    quantiles = (
        build_histogram(df, [], "value")
        .agg(*(quantile("value", step / 20) for step in range(1, 20)))
        .first()
    )
    assert list(quantiles) == pytest.approx(
        statistics.quantiles(values, n=20, method="inclusive")
    )
    ranks = dict(with_rank(df, "value", "rank").collect())
    assert ranks == {value: 1 + sorted(values).index(value) for value in values} | {
        None: 501
    }


def test_preceding_aggregates_do_not_broadcast_input_that_is_small_on_disk(
    spark, tmp_path, capsys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    spark.range(1_000).selectExpr("'a' AS key", "id AS seq").write.parquet(
        f"{tmp_path}/rows"
    )
    blocks_df = assign_sequence_blocks(spark.read.parquet(f"{tmp_path}/rows"), "seq")
    result_df = with_preceding_aggregates(
        blocks_df, ["key"], ["seq"], sums={"earlier": F.lit(1)}
    )
    assert sorted((row.seq, row.earlier) for row in result_df.collect()) == [
        (seq, seq) for seq in range(1_000)
    ]
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
