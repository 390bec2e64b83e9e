"""Tests for benchmark decontamination against hand-computed results and a brute-force search."""

import random

from farelake.llm import decontamination, queries
from farelake.operators.joins import BROADCAST_THRESHOLD_CONF
from tests.llm.corpora import (
    assert_matches_sql,
    preserves_conflicting_columns,
    generate_words,
    table,
    collect_multiset,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = generate_words("question", 20)
FILLER = generate_words("filler", 300)


def benchmark_df(spark):
    items = [
        (9, " ".join(QUESTION)),
        (10, "Été, Short-Item!"),
        (10, "été short item"),
        (None, "nameless"),
        (3, None),
    ]
    return table(spark, [*items, (4, "?!")], ITEMS_SCHEMA)


def test_reports_hit_spans_and_applies_five_percent_threshold(spark):
    expected = {
        " ".join(QUESTION[:12]): (12, 0, [], [], False),
        " ".join(FILLER[:247] + QUESTION[3:16]): (260, 13, ["9"], [(247, 260)], True),
        " ".join(FILLER[:248] + QUESTION[3:16]): (261, 13, ["9"], [(248, 261)], False),
        "_".join(QUESTION).upper()
        + "\nx Été SHORT...item": (24, 23, ["10", "9"], [(0, 20), (21, 24)], True),
        "ÉTÉ short item": (3, 0, [], [], False),
        "a nameless one": (3, 1, [], [(1, 2)], True),
        " ".join(QUESTION * 5_000): (100_000, 100_000, ["9"], [(0, 100_000)], True),
        "?!": (0, 0, [], [], False),
        "": (0, 0, [], [], False),
        None: (0, 0, [], [], False),
    }
    documents_df = with_conflicting_columns(
        table(spark, [(None, text) for text in expected] * 2), "n_hit"
    )
    actual = decontamination.with_contamination(
        documents_df, benchmark_df(spark)
    ).collect()
    assert len(actual) == 2 * len(expected) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.hit_spans,
            row.contaminated,
        ) == expected[row.text]
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df(spark))
    assert collect_multiset(clean_df.select("text")) == {
        (text,): 2 for text, outcome in expected.items() if not outcome[-1]
    }


def test_span_removal_preserves_surrounding_text(spark):
    expected = {
        f"  Before: {', '.join(QUESTION).title()}. After; été short item": "  Before: After; ",
        "Nameless, first.": "first.",
        " untouched\n": " untouched\n",
        None: None,
    }
    clean_df = decontamination.remove_contaminated_spans(
        table(spark, enumerate(expected)), benchmark_df(spark)
    )
    assert dict(clean_df.collect()) == dict(enumerate(expected.values()))


def test_finds_all_hits_when_benchmark_exceeds_broadcast_threshold(spark, as_if_large):
    rng = random.Random(0)
    items = [rng.choices("ab", k=length) for length in (5, 7, 9, 13, 14, 30)]
    texts = [rng.choices("ab", k=rng.randint(0, 200)) for _ in range(40)]
    ngrams = [item[i : i + 13] for item in items for i in range(max(len(item) - 12, 1))]

    def count_matched_words(words):
        matches = (
            (i, len(ngram))
            for ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        )
        return len({i + offset for i, width in matches for offset in range(width)})

    spark.conf.set(BROADCAST_THRESHOLD_CONF, "2000")
    actual_df = decontamination.with_contamination(
        table(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert dict(actual_df.select("doc_id", "n_hit").collect()) == dict(
        enumerate(map(count_matched_words, texts))
    )


def test_empty_tables(spark):
    assert (
        decontamination.drop_contaminated(
            table(spark, []), benchmark_df(spark)
        ).collect()
        == []
    )
    assert decontamination.drop_contaminated(
        table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, "a")]


def test_query_matches_reference_sql(spark, samples):
    assert_matches_sql(
        queries.benchmark_overlap(spark, samples),
        queries.read_reference_sql("benchmark_overlap"),
        samples,
    )
