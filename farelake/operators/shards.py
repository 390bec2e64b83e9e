"""Split one day's due searches into shards for the collectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.ordering import with_global_row_number
from farelake.schemas import ROUTE_KEY, SEARCH_KEY, TRAVEL_DATES, TIME_WINDOW_COLUMNS
from farelake.workspace import materialise_with_metrics

# Sites block an IP address after a little over 100 searches, so each shard stays well below that.
SHARD_SIZE = 70
# Search the nearest departures first, so a run that stops early misses only the least volatile fares.
RUN_ORDER = [*TRAVEL_DATES, *ROUTE_KEY, "route_id"]
WORK_COLUMNS = ["route_id", *SEARCH_KEY, "nonstop_only", *TIME_WINDOW_COLUMNS]


def assign_shards(
    searches: DataFrame, shard_size: int = SHARD_SIZE, shard_count: int | None = None
) -> DataFrame:
    """Assign searches to the fewest shards of at most ``shard_size``, or to ``shard_count`` shards if given.

    Assignment is round-robin in route order. This balances each route across the shards, so that no shard
    gets all the expensive long-haul searches.
    """
    num_shards = (
        F.ceil(F.col("due") / shard_size) if shard_count is None else F.lit(shard_count)
    )
    assigned = with_global_row_number(
        searches.select(*WORK_COLUMNS), [*SEARCH_KEY, "route_id"], "card", total="due"
    ).withColumns(
        {
            "shard_count": num_shards.cast("int"),
            "shard_index": ((F.col("card") - 1) % num_shards).cast("int"),
        }
    )
    if shard_count is None:
        run_order = F.row_number().over(
            Window.partitionBy("shard_index").orderBy(*RUN_ORDER)
        )
    else:
        # Shard size is unbounded here, so number rows with one distributed sort and subtract each shard's offset.
        assigned = with_global_row_number(
            assigned, ["shard_index", *RUN_ORDER], "place"
        )
        shard_index = F.col("shard_index")
        shard_offset = shard_index * F.floor(F.col("due") / num_shards) + F.least(
            shard_index, F.col("due") % num_shards
        )
        run_order = (F.col("place") - shard_offset).cast("int")
    return assigned.select(
        "shard_index", run_order.alias("run_order"), "shard_count", *WORK_COLUMNS
    )


def limit_searches(searches: DataFrame, limit: int | None) -> DataFrame:
    """Return the day's first ``limit`` searches in run order, for smoke tests. None returns all searches."""
    return searches if limit is None else searches.orderBy(*RUN_ORDER).limit(limit)


def with_shard_label(shards: DataFrame) -> DataFrame:
    """Add ``shard``, a label such as ``2/9``."""
    return shards.withColumn("shard", F.concat_ws("/", "shard_index", "shard_count"))


def build_shard_matrix(shards: DataFrame) -> DataFrame:
    """Return each shard's size and the number of searches in later shards, which collectors use for pacing.

    A day without searches produces a single empty shard.
    """
    shard_sizes = shards.groupBy("shard_index").agg(
        F.max("shard_count").alias("shard_count"),
        F.count("*").alias("searches"),
        F.size(F.collect_set(F.struct(*ROUTE_KEY))).cast("bigint").alias("routes"),
        F.count_if(~F.col("nonstop_only")).alias("connecting"),
    )
    shard_sizes, metrics = materialise_with_metrics(
        shard_sizes,
        searches=F.coalesce(F.sum("searches"), F.lit(0)),
        shards=F.count("*"),
    )
    if metrics["shards"] == 0:
        shard_sizes = shards.sparkSession.createDataFrame(
            [(0, 1, 0, 0, 0)], shard_sizes.schema
        )
    # Round-robin gives every shard the same base size, and the first ``remainder`` shards one extra search.
    base_size, remainder = divmod(metrics["searches"], metrics["shards"] or 1)
    shard_number = F.col("shard_index").cast("bigint") + 1
    searches_after = base_size * (F.col("shard_count") - shard_number) + F.greatest(
        remainder - shard_number, F.lit(0)
    )
    return with_shard_label(shard_sizes).select(
        "shard_index",
        "shard",
        "searches",
        "routes",
        "connecting",
        searches_after.alias("searches_after"),
    )


def count_searches_per_route(searches: DataFrame) -> DataFrame:
    """Return the search count per route, ranked in descending order, without route identifiers."""
    route_counts = searches.groupBy(*ROUTE_KEY).agg(F.count("*").alias("searches"))
    # n searches have fewer than sqrt(2n) distinct counts, so the unpartitioned window stays small.
    histogram = route_counts.groupBy("searches").agg(F.count("*").alias("routes"))
    cumulative = histogram.withColumn(
        "last", F.sum("routes").over(Window.orderBy(F.desc("searches")))
    )
    positions = F.sequence(F.col("last") - F.col("routes") + 1, "last")
    return cumulative.select(F.explode(positions).alias("position"), "searches")


def with_run_order(searches: DataFrame) -> DataFrame:
    """Return one day's searches as a single work list, numbered by ``run_order``."""
    numbered = with_global_row_number(
        searches.select("snapshot_date", *WORK_COLUMNS), RUN_ORDER, "run_order"
    )
    return numbered.select("run_order", "snapshot_date", *WORK_COLUMNS)
