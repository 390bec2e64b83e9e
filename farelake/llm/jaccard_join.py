"""Self-join documents on the Jaccard similarity of their word shingles, using MinHash LSH.

1. Compute a MinHash sketch of each text without a shuffle. Texts with the same shingle set collapse into one
   *node*, so exact duplicates add no comparison cost.
2. Shuffle nodes by band hash. Only nodes that share an LSH *bucket* are candidates.
3. Partition candidates into *blocks* of bounded size, co-locating likely matches. A *tile* is a pair of blocks
   or a single block, and a text is replicated only to the tiles in which it has a candidate match.
4. Verify each tile's candidate pairs against the full shingle sets. Each pair belongs to exactly one tile, no
   matter how many bands it shares, and a tile emits one row per linked node instead of one per pair.

As a result, buckets are never truncated and need not fit in one task, and candidate pairs are never materialised.
Counting the links among n distinct but mutually similar texts still takes O(n^2) comparisons, distributed across
the tiles. Deduplication does not need link counts and skips those tiles (see ``_find_large_clusters``).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.llm.batches import with_computed
from farelake.llm.groups import connected_components, join_groups
from farelake.llm.minhash import SimilaritySettings, sketch, find_verified_links
from farelake.llm.rows import (
    ROW_KEY,
    anti_join_by_row_key,
    row_key,
    clean_text_column,
    wrap_rows_with_key,
)
from farelake.llm.scratch import ScratchStorage, scratch_tables
from farelake.operators.evaluation import repartition_for_fan_out
from farelake.operators.joins import lookup_join
from farelake.workspace import materialise

FINGERPRINT = ["set_high", "set_low"]
SKETCH = "set_high long, set_low long, shingles long, bands array<long>"
# Each hash function scans all shingles in a batch, so the batch should fit in the CPU cache.
SKETCH_BATCH_BYTES = 768 * 1024
# Replicate an entire block when its texts in one bucket exceed this fraction of a full block.
WHOLE_BLOCK_SHARE = 1 / 32

TileReporter = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def _document_key() -> Column:
    return row_key("doc_id", "text")


def _block_key(part: Column) -> Column:
    return F.xxhash64("label", part)


def _find_component_roots(
    num_nodes: int, firsts: np.ndarray, seconds: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[firsts] != roots[seconds]).any():
        edge_roots = roots[firsts], roots[seconds]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _report_nodes(
    tile: pa.Table, firsts: np.ndarray, seconds: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked node with its linked document count and its component's minimum node within the tile."""
    copies = tile["copies"].to_numpy()
    links = np.bincount(firsts, copies[seconds], len(tile)) + np.bincount(
        seconds, copies[firsts], len(tile)
    )
    roots = tile["node"].take(_find_component_roots(len(tile), firsts, seconds))
    return pa.table(
        {"node": tile["node"], "neighbour": roots, "links": links.astype(np.int64)}
    ).filter(links > 0)


def _report_pairs(
    tile: pa.Table, firsts: np.ndarray, seconds: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "one": tile["doc_id"].take(firsts),
            "other": tile["doc_id"].take(seconds),
            "jaccard": jaccard,
        }
    )


class _JoinContext:
    """Intermediate tables shared by the stages of a similarity join."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilaritySettings,
        scratch: ScratchStorage,
    ):
        self.similarity = similarity
        self.scratch = scratch
        texts = documents.select(
            _document_key().alias(ROW_KEY),
            F.col("doc_id").cast("long"),
            clean_text_column("text").alias("text"),
        )
        sketched = with_computed(
            texts,
            F.col("text"),
            SKETCH,
            lambda batch: sketch(batch, similarity),
            SKETCH_BATCH_BYTES,
        )
        self.sketches, self.documents = scratch.measure(
            sketched.drop("text"), F.count("*")
        )
        self.nodes = scratch.save(self._nodes())
        self.candidates, self.memberships = scratch.measure(
            self._candidates(), F.count("*")
        )
        # Label each node with the minimum node id across its buckets, which keeps most candidate pairs in one block.
        self.labels = scratch.save(
            self.candidates.groupBy("node").agg(
                F.min("leader").alias("label"), F.max("shingles").alias("shingles")
            )
        )
        candidate_keys = self.nodes.select(f"first.{ROW_KEY}", "node").join(
            self.labels, "node", "left_semi"
        )
        self.texts = scratch.save(
            lookup_join(texts.drop("doc_id"), candidate_keys, [ROW_KEY])
            .select("node", "text")
            .dropDuplicates(["node"])
            .join(self.nodes.select("node", "first.doc_id", "copies", "bands"), "node")
        )

    def _nodes(self) -> DataFrame:
        sort_key = named_struct(
            unnamed=F.col("doc_id").isNull(),
            doc_id=F.col("doc_id"),
            **{ROW_KEY: F.col(ROW_KEY)},
        )
        nodes = self.sketches.groupBy(*FINGERPRINT).agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            F.first("shingles").alias("shingles"),
            F.first("bands").alias("bands"),
        )
        return nodes.withColumn("node", F.monotonically_increasing_id())

    def _candidates(self) -> DataFrame:
        """Return one row per (node, bucket) for buckets that contain more than one node."""
        node_buckets = self.nodes.select(
            "node", "shingles", F.explode("bands").alias("bucket")
        )
        buckets = node_buckets.groupBy("bucket").agg(
            F.count("*").alias("members"), F.min("node").alias("leader")
        )
        num_bands, _ = self.similarity.banding()
        shared_buckets = self.scratch.save(buckets.filter("members > 1"))
        return join_groups(
            node_buckets, shared_buckets, ["bucket"], "node", self.documents * num_bands
        )

    def with_totals(self, nodes: DataFrame, key: str, **totals: Column) -> DataFrame:
        """Group nodes by ``key`` and add the group size (``members``) and the given aggregates to each node."""
        aggregates = (
            expr.alias(name)
            for name, expr in {"members": F.count("*"), **totals}.items()
        )
        groups, num_nodes = self.scratch.measure(
            nodes.groupBy(key).agg(*aggregates), F.sum("members")
        )
        return join_groups(nodes, groups, [key], "node", num_nodes)

    def blocks(self, labels: DataFrame) -> DataFrame:
        """Assign each node a ``block`` by hashing each label's nodes into enough ``parts`` for the size limits."""
        limits = self.similarity
        num_parts = F.ceil(
            F.greatest(
                F.col("members") / limits.block_texts,
                F.col("weight") / limits.block_shingles,
            )
        )
        return self.scratch.save(
            self.with_totals(labels, "label", weight=F.sum("shingles"))
            .withColumns(
                {
                    "parts": num_parts,
                    "part": F.pmod(F.xxhash64("node", "label"), num_parts),
                }
            )
            .select(
                "node",
                "label",
                "parts",
                "part",
                _block_key(F.col("part")).alias("block"),
            )
        )

    def visits(self, blocks: DataFrame) -> DataFrame:
        """Assign nodes to tiles: pair each node's ``block`` with every ``other`` block holding a candidate match.

        Near duplicates share most of their buckets. When many of a block's nodes fall in one bucket, a single row
        requests the entire block, instead of one row per node per band.

        A negative label marks a large cluster. Its blocks are already known to be connected and are not compared
        with each other.
        """
        cluster = F.when(F.col("label") < 0, F.col("label")).alias("crowd")
        window = Window.partitionBy("bucket", "block")
        node_count = F.count("*").over(window)
        is_first = F.col("node") == F.min("node").over(window)
        whole_block_threshold = max(WHOLE_BLOCK_SHARE * self.similarity.block_texts, 2)
        probes = self.scratch.save(
            self.candidates.select("node", "bucket", "members")
            .join(blocks.select("node", "block", cluster), "node")
            .withColumns(
                {
                    "count": node_count,
                    "is_first": is_first,
                    "for_block": node_count > whole_block_threshold,
                }
            )
            .filter("is_first OR NOT for_block")
        )
        targets = probes.filter("is_first").selectExpr(
            "bucket", "members", "count", "block AS other", "crowd AS theirs"
        )
        requests = self.scratch.save(
            join_groups(
                probes.drop("members", "count"),
                targets,
                ["bucket"],
                "node",
                self.memberships,
            )
            .filter("(block != other OR count > 1) AND (crowd = theirs) IS NOT TRUE")
            .selectExpr("IF(for_block, NULL, node) AS node", "block", "other")
            .distinct()
        )
        whole_blocks = (
            requests.filter("node IS NULL")
            .drop("node")
            .join(blocks.select("node", "block"), "block")
        )
        return requests.dropna().unionByName(whole_blocks).distinct()

    def verify(
        self, assignments: DataFrame, reporter: TileReporter, schema: str
    ) -> DataFrame:
        """Group texts by tile, verify the candidate pairs, and pass each tile's links to ``reporter``."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            bands = (
                tile["bands"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(tile), -1)
            )
            links = find_verified_links(
                tile["text"].combine_chunks(),
                bands,
                tile["block"].to_numpy(),
                similarity,
            )
            return reporter(tile, *links)

        tiles = assignments.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        # Spark sizes tasks by bytes, and near duplicates compress so well that it would create too few.
        tile_texts = repartition_for_fan_out(
            self.texts.join(tiles, "node"), "low", "high"
        )
        return tile_texts.groupBy("low", "high").applyInArrow(verify_tile, schema)

    def linked_nodes(self, assignments: DataFrame) -> tuple[DataFrame, int]:
        """Return one row per linked node per tile, along with the row count."""
        edges = self.verify(
            assignments, _report_nodes, "node long, neighbour long, links long"
        )
        return self.scratch.measure(edges, F.count("*"))

    def classes(self, edges: DataFrame, num_edges: int) -> DataFrame:
        """Return each node with its connected component's representative (``keeper``) and ``class_size``."""
        nodes = self.scratch.save(
            self.nodes.drop("bands")
            .join(connected_components(edges, num_edges, self.scratch), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        return self.with_totals(
            nodes, "component", keeper=F.min("first"), class_size=F.sum("copies")
        )

    def by_document(self, nodes: DataFrame) -> DataFrame:
        """Join each input row's key and id to the columns of its node."""
        nodes = self.scratch.save(nodes.withColumn("members", F.col("copies")))
        document_keys = self.sketches.select(ROW_KEY, "doc_id", *FINGERPRINT)
        return join_groups(document_keys, nodes, FINGERPRINT, ROW_KEY, self.documents)


def similarity_classes(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the link count and similarity class (connected component) of each ``doc_id`` and ``text`` row.

    ``n_links`` is the number of other rows with a similarity at or above the threshold. ``class_id`` is the
    minimum id in the class and ``class_size`` is its row count. ``copy_of`` is the minimum id among rows with an
    identical shingle set.

    Null, empty and blank texts have no shingles and no links. Duplicate rows are treated like any other exact
    copies. ``class_id`` is null only if every id in the class is null. Other columns are ignored, and empty input
    produces empty output.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as scratch:
        ctx = _JoinContext(documents, similarity, scratch)
        edges, num_edges = ctx.linked_nodes(ctx.visits(ctx.blocks(ctx.labels)))
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        classes = ctx.by_document(
            ctx.classes(edges, num_edges).join(link_counts, "node", "left")
        ).selectExpr(
            "doc_id",
            "IF(shingles > 0, keeper.doc_id, doc_id) AS class_id",
            "IF(shingles > 0, copies - 1 + coalesce(links, 0), 0) AS n_links",
            "IF(shingles > 0, class_size, 1) AS class_size",
            "IF(shingles > 0, first.doc_id, doc_id) AS copy_of",
        )
        return materialise(classes)


def similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each similar pair of distinct shingle sets once, as ``doc_id``, a greater ``other_id`` and ``jaccard``.

    A shingle set is identified by its minimum id, which is ``copy_of`` in ``similarity_classes``; see that function
    for edge cases. Unlike its output, this one grows quadratically with the size of a near-duplicate cluster.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as scratch:
        ctx = _JoinContext(documents, similarity, scratch)
        assignments = ctx.visits(ctx.blocks(ctx.labels))
        pairs = ctx.verify(
            assignments, _report_pairs, "one long, other long, jaccard double"
        )
        ids = F.array_sort(F.array("one", "other"))
        return materialise(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")
        )


def _find_large_clusters(ctx: _JoinContext, blocks: DataFrame) -> DataFrame:
    """Return the nodes of large clusters that can be found in linear time, with their cluster id (``crowd``).

    When a label spans several blocks, each block is compared only with itself and the next one. If the texts are
    similar, this connects nearly all of them, and the remaining tiles between them cannot change the class.
    """
    part = F.col("part")
    adjacent = F.sequence(
        F.greatest(part - 1, F.lit(0)), F.least(part + 1, F.col("parts") - 1)
    )
    tiles = blocks.filter("parts > 1").select(
        "node", "block", F.explode(F.transform(adjacent, _block_key)).alias("other")
    )
    components = ctx.with_totals(
        connected_components(*ctx.linked_nodes(tiles), ctx.scratch), "component"
    )
    large_clusters = components.filter(
        F.col("members") >= ctx.similarity.block_texts / 2
    )
    return ctx.scratch.save(
        large_clusters.select("node", F.col("component").alias("crowd"))
    )


def _connecting_edges(ctx: _JoinContext) -> tuple[DataFrame, int]:
    """Return edges with the same connected components as the full link graph, and their approximate count."""
    blocks = ctx.blocks(ctx.labels)
    num_multi_block_nodes = blocks.filter("parts > 1").count()
    if not num_multi_block_nodes:
        return ctx.linked_nodes(ctx.visits(blocks))
    clusters = _find_large_clusters(ctx, blocks)
    labels = ctx.labels.join(clusters, "node", "left").withColumn(
        "label", F.coalesce(-1 - F.col("crowd"), "label")
    )
    edges, num_edges = ctx.linked_nodes(ctx.visits(ctx.blocks(labels)))
    return (
        edges.select("node", "neighbour").union(clusters),
        num_edges + num_multi_block_nodes,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each class of ``similarity_classes`` unchanged.

    Rows with the same id and text are reduced to one. Texts with no words never count as duplicates and are all kept.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as scratch:
        ctx = _JoinContext(documents, similarity, scratch)
        clustered = ctx.by_document(
            ctx.classes(*_connecting_edges(ctx)).filter(
                "class_size > 1 AND shingles > 0"
            )
        )
        keys = materialise(
            clustered.groupBy(
                ROW_KEY, F.expr(f"{ROW_KEY} = keeper.{ROW_KEY} AS kept")
            ).count()
        )
    repeated = lookup_join(
        wrap_rows_with_key(documents, _document_key()),
        keys.filter("kept AND count > 1"),
        [ROW_KEY],
        "semi",
    )
    deduped = repeated.groupBy(ROW_KEY).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return anti_join_by_row_key(
        documents, _document_key(), keys.filter("NOT kept OR count > 1")
    ).union(deduped.select("row.*"))
