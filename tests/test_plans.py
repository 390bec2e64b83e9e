"""Tests for the physical plan properties that the library relies on to scale."""

import re
from types import SimpleNamespace

import pytest

from farelake.errors import InputError
from farelake.plans.catalog import QUERIES
from farelake.schemas import FARES
from farelake.workspace import get_checkpoint_dir
from tests.builders import DAY, make_fare, write_rows


@pytest.fixture
def plan_of(spark, data_root, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's checkpoints, followed by its final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)

    def explain_query(query_name: str) -> str:
        QUERIES[query_name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_daily_min_prices_reads_six_columns_and_shuffles_once(plan_of):
    plan = plan_of("cheapest_daily")
    assert re.search(r"ReadSchema: (.*)", plan).group(1).count(":") == 6
    assert count_plan_operators(plan, "Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_counts",
        "prediction_score",
        "search_weekday_effect",
        "airline_source_coverage",
    ],
)
def test_fares_are_scanned_once(plan_of, name):
    assert count_plan_operators(plan_of(name), "Scan parquet") == 1


def test_replace_snapshots_aggregates_with_one_shuffle_and_no_join(plan_of):
    *_, changes_plan, totals_plan = plan_of("replace_snapshots").split(
        "== Physical Plan =="
    )
    assert "Join" not in changes_plan + totals_plan
    assert count_plan_operators(totals_plan, "Exchange") == 1


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(cabin_class,Economy)" in plan_of("cheapest_variants")
    assert "GreaterThanOrEqual(snapshot_date," in plan_of("site_column_drift")
    combo_plan = plan_of("offers_combo")
    assert (
        "EqualTo(site,combo)" in combo_plan
        and "EqualTo(request_kind,main)" in combo_plan
    )


@pytest.mark.parametrize(
    "name", ["cheapest_trips", "column_completeness", "site_column_drift"]
)
def test_queries_on_latest_days_use_partition_pruning(spark, tmp_path, capsys, name):
    write_rows(
        tmp_path / f"snapshot_date={DAY}" / "part.parquet", [make_fare()], FARES[1:]
    )
    QUERIES[name](spark, str(tmp_path)).explain("formatted")
    assert re.search(r"PartitionFilters: .*Subquery", capsys.readouterr().out)


@pytest.mark.parametrize("name", ["cheapest_trips", "missing_searches_report"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "due_searches",
        "budget_by_level",
        "current_cheapest_usd",
        "cooldown_violations",
        "offers_oneway",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(name))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
