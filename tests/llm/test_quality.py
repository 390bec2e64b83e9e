"""Tests for quality rules, checking counts against plain Python and the robust fit against an exact NumPy fit."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.llm import outliers, quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_words,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t\n\v\f\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def reference_mcd_distances(points, support_fraction):
    """Compute minimum covariance determinant (MCD) distances using random restarts and a full sort in each C-step."""
    rng, fits = np.random.default_rng(1), []
    for _ in range(30):
        support = rng.choice(len(points), 6, replace=False)
        for _ in range(30):
            centred = points - points[support].mean(axis=0)
            covariance = np.cov(points[support].T, bias=True)
            squared_distances = np.einsum(
                "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
            )
            support = np.argsort(squared_distances)[
                : int(len(points) * support_fraction)
            ]
        fits.append((np.linalg.det(covariance), squared_distances))
    _, squared_distances = min(fits, key=lambda fit: fit[0])
    return np.sqrt(
        squared_distances
        * outliers.chi_squared_cdf(
            outliers.chi_squared_quantile(support_fraction, 3), 5
        )
        / support_fraction
    )


def test_counts_and_base_rules_on_edge_cases(spark):
    repeated = generate_words("twice", 15)
    unique = generate_words("once", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n\na b\n a b\na b\n \n \n",
        "<a|b> 5% #1 **$**",
    ]
    texts += [
        " ".join(words)
        for words in (
            unique,
            unique[:49],
            repeated + unique[:30] + repeated,
            repeated + unique[:29] + repeated,
        )
    ]
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    texts += [
        " ".join(generate_words("long", 200_000)),
        " ".join(random.Random(0).choices("abcdefg", k=300)),
    ]
    documents_df = with_conflicting_columns(
        table(
            spark,
            [(i, text, None, None) for i, text in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        )
    )
    for row in quality.evaluate_quality(documents_df).collect():
        assert [row[name] for name in COUNT_COLUMNS] == expected_counts(
            texts[row.doc_id]
        )
        assert max(row.n_capitals, row.n_non_letters) <= row.word_chars
        assert row.kept is not None and not (row.kept and row.base_failed)


def test_non_bmp_characters_count_once(spark):
    (row,) = (
        spark.range(1)
        .select(quality.compute_text_statistics(F.lit("𝐀𝐚 🙂🙂 𠀀, É1")))
        .first()
    )
    assert (row.word_chars, row.n_capitals, row.n_non_letters) == (8, 2, 4)


def test_robust_fit_matches_reference_with_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    mixing_matrix = np.array([[1, 0.9, 0], [0, 0.3, 0], [0, 0.2, 1]])
    groups = {
        name: rng.normal(size=(1_500, 3)) @ mixing_matrix + shift
        for name, shift in (("a", 0), ("b", 0.5))
    }
    # These outliers are in range for each feature but violate the correlation between the first two.
    groups["a"][:300] = rng.normal([1.8, -1.8, 0], 0.2, (300, 3))
    rows = [
        (i, name, *point)
        for name, points in groups.items()
        for i, point in enumerate(points.tolist())
    ]
    points_df = table(
        spark, rows, "at long, source string, x double, y double, z double"
    ).withColumn("lang", F.lit("en"))
    features = [outliers.Feature(F.col(name), 1e-3) for name in "xyz"]
    settings = outliers.OutlierSettings(target_rows=0)
    scored_df = outliers.with_robust_distance(
        points_df, features, ["lang"], ["source"], F.lit(True), settings
    )
    actual = sorted(scored_df.collect())
    for name, group_points in groups.items():
        distances = np.array([row.distance for row in actual if row.source == name])
        assert (
            np.median(
                np.abs(distances / reference_mcd_distances(group_points, 0.75) - 1)
            )
            < 0.02
        )
    outlier_counts = Counter(
        (row.source, row.at < 300) for row in actual if row.outlier
    )
    assert outlier_counts.pop(("a", True)) == 300 and outlier_counts.total() < 15


def test_style_outliers_are_detected_per_group(spark, as_if_large):
    rows = [(i, " ".join(generate_words(i, 80)), "en", "news") for i in range(200)]
    rows += [
        (i, " ".join(generate_words(i, 80)).upper(), "en", "telegrams")
        for i in range(200, 400)
    ]
    rows += [
        (i, " ".join(generate_words(i, 80)), "en", None) for i in range(400, 1_000)
    ]
    rows += [rows[0], (None, " ".join(generate_words("nameless", 80)), "en", "news")]
    rows += [(2_000, " | ".join(generate_words(0, 80)), None, "x")]
    outlier_rows = [
        (0, " ".join(generate_words("loud", 80)).upper(), "en", "news"),
        (None, "$$ ".join(generate_words(1, 80)), "en", "tiny"),
    ]
    documents_df = with_conflicting_columns(
        table(
            spark, [*rows, *outlier_rows, (None, None, "en", "news")], DOCUMENTS_SCHEMA
        ),
        "kept",
    )
    actual = quality.drop_low_quality(
        documents_df, settings=outliers.OutlierSettings(target_rows=5, max_steps=2)
    ).collect()
    assert Counter(tuple(row)[:4] for row in actual) == Counter(
        rows
    ) and preserves_conflicting_columns(actual)


def test_chi_squared_quantiles_match_reference_values():
    assert outliers.chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert outliers.chi_squared_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_query_matches_reference_counts_and_quality_labels(
    spark, samples, sample_texts
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, samples).collect()
    }
    for doc_id, text in sample_texts.items():
        assert [rows_by_id[doc_id][name] for name in COUNT_COLUMNS] == expected_counts(
            text
        )
    labels = pq.read_table(f"{samples}/labels.parquet").to_pylist()
    labelled_rows = (
        (label["quality"], rows_by_id[label["doc_id"]]) for label in labels
    )
    confusion_matrix = Counter(
        (quality_label, row.kept)
        for quality_label, row in labelled_rows
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
