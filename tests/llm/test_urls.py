"""Tests for URL rules on hand-written cases and for the classifier on held-out hosts. All hosts are synthetic."""

import numpy as np
import pytest

from farelake.errors import InputError
from farelake.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import (
    preserves_conflicting_columns,
    get_physical_plan,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(seed, count):
    templates = [
        ("https://{}-casino.example/{}", True),
        ("http://www.{}.example/cheap-pills/{}", True),
        ("https://{}-library.example/{}", False),
        ("http://www.{}.example/news/{}", False),
        ("https://{}.example/{}", False),
    ]
    rows = (
        (templates[i % len(templates)], generate_words((seed, i), 2))
        for i in range(count)
    )
    return [(template.format(*words), blocked) for (template, blocked), words in rows]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(table(spark, [], LABELLED_URLS_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "https://example.com/en/a": ("example.com", "/en/a", "example.com/en/", BLOCK),
        "https://M.Example.COM/en/?q=/x#y": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://É.org#://example.com/en/": ("É.org", "", None, ALLOW),
        "https://tie.org/\n"
        + "x" * 500_000: ("tie.org", "/\n" + "x" * 500_000, "tie.org/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(url,) for url in expected] * 2, "url string"), "host", "Verdict"
    )
    classified_df = classify_urls(
        pages_df,
        untrained,
        [*RULES, UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "tie.org")],
    )
    assert get_physical_plan(classified_df).count("Exchange") == get_physical_plan(
        pages_df
    ).count("Exchange")
    actual = classified_df.collect()
    assert len(actual) == 2 * len(expected) and preserves_conflicting_columns(actual)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in actual
    )


def test_classifier_generalises_to_unseen_hosts_and_rules_override_it(spark):
    invalid_examples = [
        (None, True),
        ("https://x.example/", None),
        ("https://x.example/" + "x" * 500, True),
    ]
    model = fit_url_model(
        table(
            spark,
            generate_labelled_urls("train", 200) + invalid_examples,
            LABELLED_URLS_SCHEMA,
        )
    )
    assert model.examples == 200
    held_out = [*generate_labelled_urls("test", 500), ("https://my-casino.com/", False)]
    predictions = classify_urls(
        table(spark, held_out, LABELLED_URLS_SCHEMA), model, RULES
    ).collect()
    assert (
        np.mean([(row.verdict == BLOCK) == row.blocked for row in predictions]) >= 0.98
    )
    assert [
        (row.verdict, row.block_score > 0.5) for row in predictions if row.rule
    ] == [(ALLOW, True)]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = generate_labelled_urls("train", 300)
    model, reordered_model = (
        fit_url_model(table(spark, examples, LABELLED_URLS_SCHEMA), max_examples=50)
        for examples in (rows, rows[::-1] * 2)
    )
    assert model.examples == 50 and np.array_equal(
        model.weights, reordered_model.weights
    )


def test_handles_empty_input_and_rejects_invalid_rules(spark, untrained):
    assert classify_urls(table(spark, [], "url string"), untrained).collect() == []
    with pytest.raises(InputError, match="verdict"):
        classify_urls(
            table(spark, [], "url string"), untrained, [UrlRule("maybe", "com")]
        )
