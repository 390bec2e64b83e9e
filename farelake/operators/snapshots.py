"""Identify the runs of each search and select which ones a fare table retains.

A *route-day* is one site's search for one trip on one snapshot date. Repeating the search that day creates
another *run*, identified by ``snapshot_datetime``. Identical rows within a run are real listings and are
not deduplicated.

Runs are selected by joining to an aggregate rather than by a window over the fares. Few route-days are
rerun, so the lookup table is small and the wide fare rows usually need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.days import filter_snapshot_dates
from farelake.operators.joins import sparse_lookup_join, without, sparse_anti_join
from farelake.operators.prices import min_price_where
from farelake.schemas import ROUTE_DAY_KEY, SEARCH_RUN_KEY, conform_to_schema
from farelake.workspace import materialise_with_metrics


def _aggregate_run_times(fares: DataFrame) -> DataFrame:
    latest_time = F.max("snapshot_datetime")
    return fares.groupBy(*ROUTE_DAY_KEY).agg(
        latest_time.alias("newest"),
        (F.min("snapshot_datetime") < latest_time).alias("rerun"),
    )


def find_reruns(fares: DataFrame) -> DataFrame:
    """Return the route-days that have multiple runs, with the latest run's timestamp as ``newest``."""
    return _aggregate_run_times(fares).filter("rerun").drop("rerun")


def flag_latest_runs(fares: DataFrame, reruns: DataFrame) -> DataFrame:
    """Add the ``is_newest`` flag, given the output of ``find_reruns`` for these fares or a superset of them."""
    is_latest = F.coalesce(F.col("snapshot_datetime") == F.col("newest"), F.lit(True))
    return (
        sparse_lookup_join(fares, reruns, ROUTE_DAY_KEY)
        .withColumn("is_newest", is_latest)
        .drop("newest")
    )


def find_superseded_runs(runs: DataFrame, reruns: DataFrame) -> DataFrame:
    """Return the keys of the ``runs`` that ``flag_latest_runs`` identifies as superseded."""
    return (
        flag_latest_runs(runs.select(*SEARCH_RUN_KEY), reruns)
        .filter(~F.col("is_newest"))
        .drop("is_newest")
    )


def replace_route_days(fares: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``fares``, replacing whole route-days regardless of their timestamps."""
    return without(fares, incoming.select(*ROUTE_DAY_KEY).distinct()).unionByName(
        conform_to_schema(incoming, fares.schema)
    )


def find_runs_to_pull(published: DataFrame, local: DataFrame) -> DataFrame:
    """Return the latest published run of each route-day that is missing from the local table.

    For dates that are already complete locally, only the key columns are read. For the other dates, the
    runs to exclude are also identified from the key columns, and their fares are dropped without a shuffle.
    """
    exists_locally = F.col("local_rows") > 0
    route_days, missing = materialise_with_metrics(
        with_matching_row_count(_aggregate_run_times(published), local, "local_rows"),
        days=F.collect_set(F.when(~exists_locally, F.col("snapshot_date"))),
    )
    existing_or_rerun = filter_snapshot_dates(route_days, missing["days"]).filter(
        exists_locally | F.col("rerun")
    )
    candidate_fares = filter_snapshot_dates(published, missing["days"])
    excluded_runs = (
        sparse_lookup_join(
            candidate_fares.select(*SEARCH_RUN_KEY),
            existing_or_rerun,
            ROUTE_DAY_KEY,
            nulls_match=True,
        )
        .filter(
            exists_locally
            | (F.col("rerun") & ~F.col("snapshot_datetime").eqNullSafe(F.col("newest")))
        )
        .select(*SEARCH_RUN_KEY)
    )
    return sparse_anti_join(candidate_fares, excluded_runs.distinct())


def compute_route_day_totals(
    fares: DataFrame, *extra_aggregates: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute ``row_count``, ``cheapest``, ``newest`` and any extra aggregates per route-day."""
    return fares.groupBy(*ROUTE_DAY_KEY, *by).agg(
        F.count("*").alias("row_count"),
        F.min("price").alias("cheapest"),
        F.max("snapshot_datetime").alias("newest"),
        *extra_aggregates,
    )


def compute_compaction_totals(flagged_fares: DataFrame) -> DataFrame:
    """Summarise ``flag_latest_runs`` per route-day: row count and minimum price of latest and superseded runs."""
    is_latest = F.col("is_newest")
    return flagged_fares.groupBy(*ROUTE_DAY_KEY).agg(
        F.count_distinct("snapshot_datetime").alias("runs"),
        F.max("snapshot_datetime").alias("newest"),
        F.count_if(is_latest).alias("rows_kept"),
        F.count_if(~is_latest).alias("rows_superseded"),
        min_price_where(is_latest).alias("cheapest_kept"),
        min_price_where(~is_latest).alias("cheapest_superseded"),
    )


def with_matching_row_count(
    route_days: DataFrame,
    fares: DataFrame,
    output_column: str,
    *,
    distinct: bool = False
) -> DataFrame:
    """Add the number of matching rows in ``fares`` to each route-day, using null-safe key comparison.

    Set ``distinct`` only if ``route_days`` has no duplicate keys. A single aggregation then replaces the join,
    which would shuffle the counts a second time.
    """
    if distinct:
        tagged = route_days.withColumn("listed", F.lit(True))
        combined = tagged.unionByName(
            fares.select(*ROUTE_DAY_KEY), allowMissingColumns=True
        )
        passthrough_columns = (
            F.max(column).alias(column)
            for column in tagged.columns
            if column not in ROUTE_DAY_KEY
        )
        aggregated = combined.groupBy(*ROUTE_DAY_KEY).agg(
            *passthrough_columns, F.count_if(F.isnull("listed")).alias(output_column)
        )
        return aggregated.filter("listed").select(*route_days.columns, output_column)
    join_key = F.struct(*ROUTE_DAY_KEY).alias("route_day")
    counts = (
        fares.groupBy(*ROUTE_DAY_KEY)
        .agg(F.count("*").alias(output_column))
        .select(join_key, output_column)
    )
    return (
        route_days.select("*", join_key)
        .join(counts, "route_day", "left")
        .drop("route_day")
        .fillna({output_column: 0})
    )
