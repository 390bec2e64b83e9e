"""Benchmark decontamination: find test items in training text and remove the matching spans or documents.

Texts are compared word by word, after lowercasing ASCII letters and dropping ASCII punctuation and whitespace. A
*window* is a word 13-gram from an item, or the entire item if it is shorter. Window hashes are broadcast, so the
corpus is scanned map-side and only verified hits are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.functions.arrays import bind, coalesce_empty, named_struct
from farelake.llm.rows import (
    ROW_KEY,
    ascii_lower,
    left_join_by_row_key,
    anti_join_by_row_key,
    expand_struct,
    row_key,
    positions_to_spans,
    clean_text_column,
    wrap_rows_with_key,
)
from farelake.operators.joins import get_broadcast_threshold, lookup_join
from farelake.workspace import materialise, materialise_with_metrics

# Listed individually because Java regex uses a lookup table for single characters but checks ranges sequentially.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Overhead per word or item id in a broadcast row, in addition to its text.
BYTES_PER_ELEMENT = 16


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(clean_text_column("text")), F.lit(WORD), 0)


def _document_key() -> Column:
    return row_key("doc_id", "text")


def _build_window_blocks(benchmark: DataFrame, window_words: int) -> list[DataFrame]:
    """Return the distinct windows and their item ids, split into blocks small enough to broadcast."""
    items = benchmark.select(
        expand_struct(
            named_struct(
                item_id=F.col("item_id").cast("string"), words=_extract_words()
            )
        )
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    elements = F.concat("window", "item_ids")
    windows, metrics = materialise_with_metrics(
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("window_hash", F.xxhash64("window")),
        size=F.sum(
            F.octet_length(F.concat_ws("", elements))
            + BYTES_PER_ELEMENT * F.size(elements)
        ),
    )
    block_count = math.ceil((metrics["size"] or 1) / get_broadcast_threshold(benchmark))
    return [
        windows.filter(F.pmod("window_hash", F.lit(block_count)) == block)
        for block in range(block_count)
    ]


def _find_hits(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per window occurrence. The word arrays stay in one codegen stage and are never copied."""
    first_words = windows.select(
        F.col("window")[0].alias("word"), F.size("window").alias("length")
    ).distinct()
    candidate = F.slice("words", F.col("start") + 1, "length")
    return (
        documents.select(
            expand_struct(
                named_struct(**{ROW_KEY: _document_key()}, words=_extract_words())
            )
        )
        .select(ROW_KEY, "words", F.posexplode("words").alias("start", "word"))
        .join(F.broadcast(first_words), "word")
        .join(F.broadcast(windows), F.xxhash64(candidate) == F.col("window_hash"))
        # An equality predicate would become a join key and be evaluated for every probe instead of every hit.
        .filter(F.array_contains(F.array("window"), candidate))
        .select(
            ROW_KEY,
            F.size("words").cast("long").alias("n_words"),
            "start",
            "length",
            "item_ids",
        )
    )


def _aggregate_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per document with a hit. Aggregation state is bounded by document length and benchmark size."""
    if window_words < 1:
        raise InputError("a window needs at least one word")
    block_hits = [
        materialise(_find_hits(documents, block))
        for block in _build_window_blocks(benchmark, window_words)
    ]
    hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)

    def collect_sorted_union(array_column: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_column))))

    return (
        reduce(DataFrame.unionByName, block_hits)
        .groupBy(ROW_KEY, "n_words")
        .agg(
            named_struct(
                positions=collect_sorted_union(hit_positions),
                item_ids=collect_sorted_union("item_ids"),
            ).alias("found")
        )
        .select(ROW_KEY, "n_words", expand_struct(F.col("found")))
        .withColumns(
            {
                "n_hit": F.size("positions").cast("long"),
                "hit_spans": positions_to_spans(F.col("positions")),
            }
        )
        .drop("positions")
    )


def _is_contaminated(percent: float) -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Annotate documents (``doc_id``, ``text``) with their overlap with a benchmark (``item_id``, ``text``).

    ``n_words`` is the document's word count, ``n_hit`` counts the words covered by a matching window, and
    ``hit_spans`` gives their ranges as zero-based word offsets. ``item_ids`` lists the matching items, sorted as
    strings. A document is ``contaminated`` if hits cover at least ``percent`` percent of its words.

    Null and empty texts have no words in either input. Each row is evaluated on its own text, even if its id is null
    or duplicated. Item ids are deduplicated, and items with a null id produce hits but aren't listed. An empty
    benchmark produces no hits.
    """
    return (
        left_join_by_row_key(
            documents,
            _document_key(),
            _aggregate_hits(documents, benchmark, window_words),
        )
        .withColumns(
            {
                "n_words": F.coalesce(
                    "n_words", F.regexp_count(clean_text_column("text"), F.lit(WORD))
                ),
                "item_ids": coalesce_empty(F.col("item_ids")),
                "n_hit": F.coalesce("n_hit", F.lit(0)),
                "hit_spans": coalesce_empty(F.col("hit_spans")),
            }
        )
        .withColumn("contaminated", _is_contaminated(percent))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag as contaminated, leaving the rest unchanged."""
    contaminated = _aggregate_hits(documents, benchmark, window_words).filter(
        _is_contaminated(percent)
    )
    return anti_join_by_row_key(documents, _document_key(), contaminated)


def _remove_spans(text: Column, spans: Column) -> Column:
    def keep_outside_spans(segments: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(segments)))
        return F.flatten(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(segments, start + 1, end - start),
            )
        )

    segments = F.regexp_extract_all(text, F.lit(f"{WORD}[{SEPARATORS}]*"), 0)
    return F.concat_ws(
        "",
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0),
        bind(segments, keep_outside_spans),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing punctuation and whitespace from ``text``, keeping every row.

    Texts without a hit, including nulls, are unchanged. See ``with_contamination`` for the matching rules.
    """
    spans = _aggregate_hits(documents, benchmark, window_words).select(
        ROW_KEY, "hit_spans"
    )
    joined = lookup_join(
        wrap_rows_with_key(documents, _document_key()), spans, [ROW_KEY], "left"
    )
    text = F.col("row.text")
    cleaned_text = F.when(F.col("hit_spans").isNull(), text).otherwise(
        _remove_spans(text, F.col("hit_spans"))
    )
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
