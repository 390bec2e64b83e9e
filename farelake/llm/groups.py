"""Skew-aware group joins and connected components, for data where one group may contain most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.rows import limit_partitions
from farelake.llm.scratch import ScratchStorage
from farelake.operators.evaluation import get_shuffle_partitions

EDGES_PER_TASK = 250_000


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_keys: list[str],
    salt_column: str,
    estimated_rows: int | None,
) -> DataFrame:
    """Join ``df`` (about ``estimated_rows`` rows) to ``groups``, whose ``members`` column holds each group's row count.

    Groups larger than an average shuffle partition are salted by ``salt_column``. Only these hot keys are
    broadcast, and there are fewer of them than partitions, which bounds the broadcast size.
    """
    salt_count = F.ceil(
        F.col("members")
        * get_shuffle_partitions(df)
        / F.lit(max(estimated_rows or 0, get_shuffle_partitions(df)))
    )
    hot_keys = (
        groups.select(*join_keys, salt_count.alias("salts"))
        .filter("salts > 1")
        .distinct()
    )
    salt = F.pmod(F.xxhash64(salt_column), F.coalesce("salts", F.lit(1)))
    return (
        df.join(F.broadcast(hot_keys), join_keys, "left")
        .withColumn("salt", salt)
        .join(
            groups.withColumn("salt", F.explode(F.sequence(F.lit(0), salt_count - 1))),
            [*join_keys, "salt"],
        )
        .drop("salt", "salts")
    )


def _with_min_neighbour(
    edges: DataFrame, edge_count: int, scratch: ScratchStorage
) -> tuple[DataFrame, bool]:
    """Add each node's minimum neighbour to its edges as ``least``.

    Also return whether any node with multiple neighbours has a neighbour smaller than itself.
    """
    min_neighbours = edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.count("*").alias("members")
    )
    inner_node_count = F.count_if(F.expr("least < node AND members > 1"))
    min_neighbours, inner_node_count = scratch.measure(
        limit_partitions(min_neighbours, edge_count, EDGES_PER_TASK), inner_node_count
    )
    return (
        join_groups(edges, min_neighbours, ["node"], "neighbour", edge_count),
        inner_node_count > 0,
    )


def _materialise_edges(
    edges: DataFrame, max_edges: int, scratch: ScratchStorage
) -> tuple[DataFrame, int]:
    distinct_edges = edges.filter("node != neighbour").distinct()
    return scratch.measure(
        limit_partitions(distinct_edges, max_edges, EDGES_PER_TASK), F.count("*")
    )


def connected_components(
    edges: DataFrame, edge_count: int, scratch: ScratchStorage
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has about ``edge_count`` rows of ``node`` and ``neighbour``. The smallest node of each component has no
    output row. Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph converges
    to a set of stars, which takes O(log^2 n) iterations even for a long chain.
    """
    endpoints = ("node", "neighbour")
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    while True:
        edges, edge_count = _materialise_edges(edges, edge_count, scratch)
        bidirectional_edges, has_inner_nodes = _with_min_neighbour(
            edges.union(edges.select("neighbour", "node")), 2 * edge_count, scratch
        )
        if not has_inner_nodes:
            return edges.withColumnRenamed("neighbour", "component")
        large_star_edges = bidirectional_edges.filter("neighbour > node").selectExpr(
            "neighbour AS node", "least(least, node) AS neighbour"
        )
        small_star_input, _ = _with_min_neighbour(
            *_materialise_edges(large_star_edges, edge_count, scratch), scratch
        )
        edges = small_star_input.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.col("least").alias("neighbour"),
        )
