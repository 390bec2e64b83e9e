"""Tests for licence detection against hand-written cases and brute-force Dice scores for all text-template pairs."""

import random
import textwrap

import pytest

from farelake.llm import licence_templates as known
from farelake.llm import queries
from farelake.llm.licences import with_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_words,
    table,
    with_conflicting_columns,
)


def test_detects_licence_files_headers_and_notices(spark):
    body = "\n".join(" ".join(generate_words(line, 12)) for line in range(300))
    bsd_3_clause = known.BSD.format(third_clause=known.BSD_THIRD_CLAUSE).replace(
        "the copyright holder", "Made Up Ltd"
    )
    rights_reserved_text = (
        f"{body}\nAll rights reserved.\n{textwrap.indent(bsd_3_clause, '# ')}"
    )
    expected = {
        f"MIT License\n\nCopyright (c) 2026 Made Up\n\n{textwrap.fill(known.MIT, 40)}": [
            "MIT"
        ],
        f"/*\n{textwrap.indent(known.APACHE_HEADER, ' * ')}\n */\n{body}": [
            "Apache-2.0"
        ],
        rights_reserved_text: ["BSD-3-Clause", known.ALL_RIGHTS_RESERVED],
        known.BSD.format(third_clause=""): ["BSD-2-Clause"],
        known.GNU_HEADER.format(name="GNU General Public License", version="2"): [
            "GPL-2.0"
        ],
        f"{body}. This work is licenced under the GNU General Public Licence v3.0! {body}": [
            "GPL-3.0"
        ],
        f"Licensed under CC BY-NC 4.0.\n{body}\n// SPDX-License-Identifier: MIT": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "The premises are licensed under the liquor act. The MIT campus is nearby.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    documents_df = with_conflicting_columns(
        table(spark, [(None, text) for text in expected] * 2), "licence"
    )
    scanned_df = with_licences(documents_df)
    assert get_physical_plan(scanned_df).count("Exchange") == get_physical_plan(
        documents_df
    ).count("Exchange")
    assert "Python" not in get_physical_plan(scanned_df)
    actual = scanned_df.collect()
    assert len(actual) == 2 * len(expected) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (row.licences, row.licence) == (
            expected[row.text],
            next(iter(expected[row.text]), None),
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    words = generate_words("licence", 100)
    templates = [
        known.Template(f"L{length:03}", " ".join(words[:length]))
        for length in (1, 4, 13, 31, 100)
    ]
    texts = [words[:length] for length in range(101)]
    texts += [
        [word for word in words[: rng.randint(2, 100)] if rng.random() > 0.1]
        for _ in range(100)
    ]

    def find_best_match(tokens):
        text_bigrams = set(zip(tokens, tokens[1:]))
        template_bigrams = {
            name: set(zip(body.split(), body.split()[1:]))
            for name, body in templates[1:]
        }
        neg_dice, name = min(
            (
                -2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams)),
                name,
            )
            for name, bigrams in template_bigrams.items()
        )
        return (name, -neg_dice) if -neg_dice >= threshold else (None, None)

    actual = with_licences(
        table(spark, enumerate(map(" ".join, texts))), templates, threshold=threshold
    ).collect()
    assert {row.doc_id: (row.licence, row.dice) for row in actual} == dict(
        enumerate(map(find_best_match, texts))
    )


def test_handles_empty_input_and_empty_template_list(spark):
    assert (
        with_licences(table(spark, []), [known.Template("MIT", known.MIT)]).collect()
        == []
    )
    assert with_licences(table(spark, [(1, known.MIT)]), []).first().licences == []


def test_query_detects_all_notices_without_false_positives(
    spark, samples, sample_texts
):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": known.ALL_RIGHTS_RESERVED,
    }
    for row in queries.document_licences(spark, samples).collect():
        declared_licences = {
            notices[line]
            for line in sample_texts[row.doc_id].split("\n")
            if line in notices
        }
        assert row.licences == ",".join(sorted(declared_licences))
