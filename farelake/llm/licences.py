"""Licence detection: match text passages to licence templates by the Dice coefficient of their word bigrams.

A licence can be a whole file, a file header, or a single sentence on a page. Each text is therefore split into
segments (lines and sentences). The candidate passages are the full text, each segment that resembles the
templates, and each run of consecutive such segments.

Two bigram sets of sizes a and b score at most 2 * min(a, b) / (a + b). This bounds the template sizes a passage
can match, so other templates are pruned before intersecting. The scan is a single expression with no shuffle.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.functions.arrays import bind, first_item, named_struct
from farelake.llm.licence_templates import Template, built_in_templates
from farelake.llm.rows import positions_to_spans, clean_text_column, with_struct_fields

THRESHOLD = 0.8
WORD = r"[a-z\p{L}\p{N}]+(?:\.[0-9]+)?"
BREAK = r"\n|[.!?]\s"
# Regex replacements that normalise equivalent spellings. For example, "Version 2.0" and "v2" both become "2".
NORMALISATION_RULES = {
    "licenc": "licens",
    "https:": "http:",
    r"v(?<![a-z]v)(?:ersion|\.)?\s?(?=[0-9])": "",
    r"\.0\b": "",
}
# Minimum fraction of a candidate segment's bigrams found in the templates. Allows for copyright holders' names.
MIN_KNOWN_FRACTION = 1 / 3
ROUNDING_TOLERANCE = 1e-9


def _pieces(text: Column) -> Column:
    """Tokenise each line or sentence into normalised words, dropping comment markers, punctuation and empty arrays."""
    text = F.lower(text)
    for pattern, replacement in NORMALISATION_RULES.items():
        text = F.regexp_replace(text, pattern, replacement)
    segments = F.transform(
        F.split(text, BREAK),
        lambda segment: F.regexp_extract_all(segment, F.lit(WORD), 0),
    )
    return F.filter(segments, lambda words: F.size(words) > 0)


def _bigrams(words: Column) -> Column:
    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, i: F.xxhash64(F.get(words, i), word),
        )

    return bind(words, hash_bigrams)


def _compile_templates(
    spark: SparkSession, templates: list[Template], threshold: float
) -> list[dict]:
    """Compute each template's bigrams and passage size bounds, using the same tokenisation as for documents."""
    template_array = F.from_json(
        F.lit(json.dumps([list(template) for template in templates])),
        "array<array<string>>",
    )
    compiled = (
        spark.range(1, numPartitions=1)
        .select(F.explode(template_array).alias("template"))
        .select(
            F.col("template")[0],
            F.array_distinct(_bigrams(F.flatten(_pieces(F.col("template")[1])))),
        )
        .collect()
    )
    min_ratio = threshold / (2 - threshold) - ROUNDING_TOLERANCE
    return [
        {
            "licence": licence,
            "bigrams": bigrams,
            "least": len(bigrams) * min_ratio,
            "most": len(bigrams) / min_ratio,
        }
        for licence, bigrams in compiled
        if licence and bigrams
    ]


def _extract_passages(segments: Column, vocabulary: list[int]) -> Column:
    """Return the candidate passages, each as an array of words."""

    def is_candidate(bigrams: Column) -> Column:
        return F.size(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        ) >= MIN_KNOWN_FRACTION * F.size(bigrams)

    def build_passages(positions: Column) -> Column:
        spans = F.filter(
            positions_to_spans(positions), lambda span: span["end"] - span["start"] > 1
        )
        runs = F.transform(
            spans,
            lambda run: F.flatten(
                F.slice(segments, run["start"] + 1, run["end"] - run["start"])
            ),
        )
        return F.concat(
            F.transform(positions, lambda i: F.get(segments, i)),
            runs,
            F.array(F.flatten(segments)),
        )

    indices = F.array_compact(
        F.transform(
            segments, lambda words, i: F.when(bind(_bigrams(words), is_candidate), i)
        )
    )
    return F.filter(bind(indices, build_passages), lambda words: F.size(words) > 1)


def _best_match(bigrams: Column, templates: Column) -> Column:
    """Return the match with the highest Dice coefficient among templates that pass the size filter, or null."""
    num_bigrams = F.size(bigrams)

    def score_template(template: Column) -> Column:
        def build_match(overlap: Column) -> Column:
            dice = 2 * overlap / (num_bigrams + F.size(template["bigrams"]))
            return named_struct(
                rank=-dice,
                licence=template["licence"],
                dice=dice,
                shared_bigrams=overlap,
            )

        return bind(
            F.size(F.array_intersect(bigrams, template["bigrams"])), build_match
        )

    candidates = F.filter(
        templates,
        lambda template: num_bigrams.between(template["least"], template["most"]),
    )
    return F.array_min(F.transform(candidates, score_template))


def _summarise_matches(matches: Column) -> Column:
    return named_struct(
        licence=first_item(matches)["licence"],
        dice=first_item(matches)["dice"],
        licences=F.sort_array(F.array_distinct(matches["licence"])),
        licence_matches=F.transform(matches, lambda match: match.dropFields("rank")),
    )


def with_licences(
    documents: DataFrame,
    templates: Iterable[Template] | None = None,
    *,
    threshold: float = THRESHOLD
) -> DataFrame:
    """Add the licences detected in each row's ``text``, using the built-in templates by default.

    A passage matches the template with the highest Dice coefficient, provided it is at least ``threshold``.
    ``licence_matches`` lists the distinct matches in descending order of shared bigrams, so a full licence ranks
    higher than an "All rights reserved" line above it. Ties are broken alphabetically by licence name.
    ``licence`` and ``dice`` come from the top match, and ``licences`` lists all matched licence names.

    If nothing matches, as with null or empty text, the array columns are empty and the others are null. Rows are
    scanned independently, and empty input produces empty output. Templates with no name or fewer than two words
    are ignored.
    """
    if not 0.5 <= threshold <= 1:
        raise InputError("the threshold must be from 0.5 to 1")
    templates = built_in_templates() if templates is None else list(templates)
    compiled = _compile_templates(documents.sparkSession, templates, threshold)
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    template_schema = "array<struct<licence: string, bigrams: array<long>, least: double, most: double>>"
    template_array = F.from_json(F.lit(json.dumps(compiled)), template_schema)

    def match_passage(words: Column) -> Column:
        return bind(
            F.array_distinct(_bigrams(words)),
            lambda bigrams: _best_match(bigrams, template_array),
        )

    passages = bind(
        _pieces(clean_text_column("text")),
        lambda segments: _extract_passages(segments, vocabulary),
    )
    matches = F.filter(
        F.transform(passages, match_passage), lambda match: match["dice"] >= threshold
    )
    ranked = F.transform(
        matches,
        lambda match: match.withField("rank", -match["shared_bigrams"] - match["dice"]),
    )
    return with_struct_fields(
        documents, bind(F.sort_array(F.array_distinct(ranked)), _summarise_matches)
    )
