"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.llm import jaccard_join, queries
from farelake.llm.groups import connected_components, join_groups
from farelake.llm.minhash import SimilaritySettings, sketch
from farelake.llm.scratch import scratch_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_words,
    table,
    collect_multiset,
    with_conflicting_columns,
)

SMALL_BLOCKS = SimilaritySettings(block_texts=8)


def get_shingles(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
    )


def brute_force_similar_pairs(rows):
    shingles = [get_shingles(text) for _, text in rows]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    scores = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [(a, b, jaccard) for a, b, jaccard in scores if jaccard >= 0.8]


def expected_clusters(rows):
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b, _ in brute_force_similar_pairs(rows):
        degrees.update([a, b])
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    cluster_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]
    return Counter(
        (rows[i][0], cluster_ids[i], degrees[i], len(clusters[i]))
        for i in range(len(rows))
    )


def replace_random_words(words, seed, n_edits):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"x{seed}" if i in positions else word for i, word in enumerate(words)
    )


def build_corpus():
    """Build rows with near and exact duplicates, a similarity chain, pairs at and just below the threshold, and edge cases."""
    base, chain, at_threshold, below_threshold = (
        generate_words(name, 200) for name in ("crowd", "chain", "edge", "below")
    )
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(70)]
    texts += [" ".join(chain[start : start + 84]) for start in range(0, 110, 7)]
    texts += [
        " ".join(at_threshold[:104]),
        " ".join(at_threshold[:84]),
        " ".join(below_threshold[:104]),
        " ".join(below_threshold[:83]),
    ]
    texts += [
        "Only three words",
        "only  THREE\nwords",
        "only three",
        " ".join(generate_words("long", 30_000)),
    ]
    texts += [
        replace_random_words(generate_words("long", 30_000), 1, 20),
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words("copy", 60))] * 40,
    ]
    random.Random(0).shuffle(texts)
    null_id_text = " ".join(generate_words("nameless", 30))
    return [
        *enumerate(texts),
        (None, " ".join(base)),
        (None, null_id_text),
        (0, "the same id"),
        *[(900, "a b c d")] * 2,
    ]


def test_clusters_and_edge_counts_match_brute_force(spark, as_if_large):
    rows = build_corpus()
    actual_df = jaccard_join.similarity_classes(
        with_conflicting_columns(table(spark, rows), "class_id"), SMALL_BLOCKS
    )
    assert collect_multiset(actual_df.drop("copy_of")) == expected_clusters(rows)


def test_similar_pairs_of_distinct_texts_are_returned_once(spark):
    rows = list(
        {
            get_shingles(text): (doc_id, text)
            for doc_id, text in reversed(build_corpus()[:-5])
        }.values()
    )
    expected = Counter(
        (*sorted([rows[a][0], rows[b][0]]), jaccard)
        for a, b, jaccard in brute_force_similar_pairs(rows)
    )
    assert 0.8 in {jaccard for _, _, jaccard in expected}
    assert (
        collect_multiset(
            jaccard_join.similar_pairs(table(spark, build_corpus()[:-5]), SMALL_BLOCKS)
        )
        == expected
    )


@pytest.mark.parametrize(
    "similarity", [SMALL_BLOCKS, SimilaritySettings()], ids=["crowded", "roomy"]
)
def test_deduplication_keeps_one_row_per_cluster(spark, similarity):
    rows = build_corpus()
    deduplicated = jaccard_join.drop_near_duplicates(
        with_conflicting_columns(table(spark, rows)), similarity
    ).collect()
    expected = Counter(
        doc_id
        for doc_id, class_id, _, _ in expected_clusters(rows)
        if doc_id == class_id
    )
    assert Counter(row.doc_id for row in deduplicated) == expected
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(
        rows
    ) and preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.similarity_classes(table(spark, [])).collect() == []


def test_query_matches_brute_force_clusters(spark, samples, sample_texts):
    assert collect_multiset(
        queries.near_duplicate_classes(spark, samples)
    ) == expected_clusters(list(sample_texts.items()))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_uses_fewest_bands_that_meet_target_recall(threshold):
    bands, rows_per_band = SimilaritySettings(threshold, recall=0.999).banding()
    miss_probability = 1 - threshold**rows_per_band
    assert (
        bands * rows_per_band <= 256
        and miss_probability**bands <= 0.001 < miss_probability ** (bands - 1)
    )


def test_rejects_unachievable_recall():
    with pytest.raises(InputError, match="recall"):
        SimilaritySettings(0.5, max_hashes=4)


def test_band_collision_rate_matches_independent_hashes():
    similarity = SimilaritySettings()
    collision_counts = []
    for seed in range(400):
        words = generate_words(seed, 104)
        left_bands, right_bands = sketch(
            pa.array([" ".join(words), " ".join(words[:84])]), similarity
        )[-1].to_pylist()
        collision_counts.append(len(set(left_bands) & set(right_bands)))
    bands, rows_per_band = similarity.banding()
    assert min(collision_counts) > 0
    assert sum(collision_counts) / len(collision_counts) == pytest.approx(
        bands * 0.8**rows_per_band, rel=0.05
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 900),
    ]
    with scratch_tables(spark, "components") as scratch:
        edges_df = table(spark, edges, "node long, neighbour long")
        actual = dict(connected_components(edges_df, len(edges), scratch).collect())
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [500, *range(400, 450)], 400
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id"))
    )
    joined_df = join_groups(
        skewed_df,
        skewed_df.groupBy("key").agg(F.count("*").alias("members")),
        ["key"],
        "id",
        6_000,
    )
    partition_sizes = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 3_000
