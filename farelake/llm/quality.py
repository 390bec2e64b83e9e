"""Quality filters that reject texts that are too short, too repetitive, or outliers for their language and source."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import bind, named_struct
from farelake.llm.outliers import Feature, OutlierSettings, with_robust_distance
from farelake.llm.rows import (
    ROW_KEY,
    anti_join_by_row_key,
    expand_struct,
    row_key,
    clean_text_column,
)
from farelake.workspace import materialise

# Characters are listed individually because Java uses a lookup table for them but checks ranges sequentially.
SPACE = r" \t\n\x0B\f\r"
WORD = f"[^{SPACE}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = rf"(?![{string.ascii_letters}{SPACE}])[^\p{{L}}\p{{M}}]"
REPEAT_NGRAM_SIZE = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i + 1)))
            | (key(item) == key(F.get(sorted_items, i - 1))),
        )

    return bind(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting numbers is far cheaper than sorting strings, so each n-gram's hash and position are packed into a long.
    Only n-grams with duplicate hashes are then compared by text.
    """

    def pack_ngram(start: Column) -> Column:
        ngram_hash = F.hash(
            *(F.get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return named_struct(
            text=F.concat_ws(" ", F.slice(words, start + 1, REPEAT_NGRAM_SIZE)),
            start=start,
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)
    candidates = _find_duplicates_by_key(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    positions = F.transform(
        duplicates,
        lambda ngram: F.array(
            *(ngram["start"] + offset for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE,
        F.size(F.array_distinct(F.flatten(positions))),
    ).otherwise(0)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are separated by ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams that occur
    more than once, including the first occurrence.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        }
        return named_struct(
            **{name: column.cast("long") for name, column in counts.items()}
        )

    def split_and_count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return bind(
            words,
            lambda words: bind(lines, lambda lines: build_counts(text, words, lines)),
        )

    return bind(text, split_and_count)


def _build_features() -> list[Feature]:
    """Build length-independent features. The arcsine square root transform stabilises the variance of proportions."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(ratio(numerator, denominator)))

    # A single refrain or quotation affects the line and n-gram ratios far more than any character ratio.
    return [
        Feature(F.log1p(ratio("word_chars", "n_words")), resolution=0.05),
        Feature(arcsine_ratio("n_symbols", "word_chars"), resolution=0.05),
        Feature(arcsine_ratio("n_capitals", "word_chars"), resolution=0.05),
        Feature(arcsine_ratio("n_non_letters", "word_chars"), resolution=0.1),
        Feature(arcsine_ratio("n_dup_lines", "n_lines"), resolution=0.2),
        Feature(arcsine_ratio("n_repeat_words", "n_words"), resolution=0.2),
    ]


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def _evaluate_documents(
    documents: DataFrame,
    min_words: int,
    max_repeat_percent: int,
    settings: OutlierSettings,
) -> DataFrame:
    counts = expand_struct(compute_text_statistics(clean_text_column("text")))
    statistics_df = materialise(
        documents.select(
            _document_key().alias(ROW_KEY), "doc_id", "lang", "source", counts
        )
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = with_robust_distance(
        statistics_df, _build_features(), ["lang"], ["source"], ~base_failed, settings
    )
    return scored_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("outlier")}
    ).drop("outlier")


def evaluate_quality(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    settings: OutlierSettings = OutlierSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, ``compute_text_statistics`` counts and quality flags.

    ``base_failed`` flags texts with too few words or too many repeated words; null and empty texts have zero words.
    Other texts get a robust ``distance`` from their language and source group, and are ``kept`` unless they are
    outliers. A null language or source forms its own group, and the only text in a language is never an outlier.
    Duplicate rows each count and get the same result. Other columns are ignored. Empty input produces empty output.
    """
    return _evaluate_documents(documents, min_words, max_repeat_percent, settings).drop(
        ROW_KEY
    )


def drop_low_quality(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    settings: OutlierSettings = OutlierSettings(),
) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, unchanged. Rows with null or duplicate ids are scored on their own text."""
    rejected_df = _evaluate_documents(
        documents, min_words, max_repeat_percent, settings
    ).filter("NOT kept")
    return anti_join_by_row_key(documents, _document_key(), rejected_df)
