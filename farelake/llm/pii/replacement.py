"""Pseudonymise a corpus using a consistent one-to-one mapping from entities to surrogates.

Texts are scanned within their partitions. Only the mentions are shuffled: to deduplicate entities, to resolve
surrogate collisions, and to join the surrogates back to their documents.

Mentions are written to ``spark.checkpoint.dir`` in clear text, so secure that directory like the corpus itself.
"""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.functions.arrays import coalesce_empty, named_struct
from farelake.llm.batches import with_computed
from farelake.llm.pii import names
from farelake.llm.pii.entities import build_prefilter_pattern, find_mentions
from farelake.llm.pii.surrogates import generate_surrogate, format_surrogate
from farelake.llm.rows import (
    ROW_KEY,
    get_columns_except,
    row_key,
    clean_text_column,
    wrap_rows_with_key,
)
from farelake.operators.joins import lookup_join
from farelake.workspace import materialise, materialise_with_metrics

ENTITY_KEY = ["kind", "value"]
MENTION = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("value", pa.string()),
    ]
)
# Inclusive attempt range per pass. Nearly all entities succeed on the first attempt; the rest retry in batches.
ATTEMPT_RANGES = [(0, 0), *((start, start + 15) for start in range(1, 256, 16))]


def _detect_mentions(documents: DataFrame, given_names: Mapping[str, str]) -> DataFrame:
    prefilter_pattern = build_prefilter_pattern(given_names)

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        mentions = [
            find_mentions(text.as_py(), given_names) if is_candidate else []
            for text, is_candidate in zip(texts, mask)
        ]
        return [pa.array(mentions, pa.list_(MENTION))]

    texts_df = documents.select(
        row_key("doc_id", "text").alias(ROW_KEY),
        clean_text_column("text").alias("text"),
    )
    schema = "mentions array<struct<start: int, end: int, kind: string, value: string>>"
    return with_computed(texts_df, F.col("text"), schema, detect_batch).select(
        ROW_KEY, F.inline("mentions")
    )


def _generate_candidates(
    entities_df: DataFrame, key: bytes, first_attempt: int, last_attempt: int
) -> DataFrame:
    def generate_batch(requests: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    generate_surrogate(key, **request)
                    for request in requests.to_pylist()
                ],
                pa.string(),
            )
        ]

    attempts_df = entities_df.withColumn(
        "attempt", F.explode(F.sequence(F.lit(first_attempt), F.lit(last_attempt)))
    )
    return with_computed(
        attempts_df,
        F.struct(*ENTITY_KEY, "attempt"),
        "surrogate string",
        generate_batch,
    )


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that differs from every entity's value.

    On a collision, the entity with the earliest attempt and then the smallest value gets the surrogate, and the
    others retry. The result therefore depends on the key and the set of entities, but not on row order.
    """
    pending_df = materialise(entities_df.select(*ENTITY_KEY).dropna().distinct())
    reserved_df = pending_df.select(F.col("value").alias("surrogate"))
    assigned_df = None
    for first_attempt, last_attempt in ATTEMPT_RANGES:
        resolved_df = materialise(
            _generate_candidates(pending_df, key, first_attempt, last_attempt)
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *ENTITY_KEY)).alias("claim"))
            .join(reserved_df, "surrogate", "left_anti")
            .groupBy("claim.kind", "claim.value")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned_df = (
            resolved_df if assigned_df is None else assigned_df.union(resolved_df)
        )
        pending_df, metrics = materialise_with_metrics(
            pending_df.join(resolved_df, ENTITY_KEY, "left_anti"), entities=F.count("*")
        )
        if not metrics["entities"]:
            return assigned_df
        reserved_df = reserved_df.union(resolved_df.select("surrogate"))
    raise InputError(
        f"{metrics['entities']} entities found no free stand-in, because their format is used up"
    )


def _rewrite(documents: pa.Array) -> list[pa.Array]:
    def apply_edits(text: str, edits: list[dict]) -> str:
        parts, offset = [], 0
        for edit in edits:
            start, end = edit["start"], edit["end"]
            parts += [
                text[offset:start],
                format_surrogate(edit["surrogate"], edit["kind"], text[start:end]),
            ]
            offset = end
        return "".join([*parts, text[offset:]])

    return [
        pa.array(
            [
                document and apply_edits(**document)
                for document in documents.to_pylist()
            ],
            pa.string(),
        )
    ]


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    *,
    given_names: Mapping[str, str] = names.GIVEN_NAMES,
    report: bool = True,
) -> DataFrame:
    """Replace PII in each row's ``text`` with surrogates. With ``report``, add ``n_replaced`` and ``replaced_kinds``.

    Covers e-mail, IP and street addresses, phone, card, bank account and social security numbers, credentials,
    and names that follow a title or start with one of ``given_names``, which maps lower-case names to ``female_name``
    or ``male_name``. Each entity has one surrogate across the corpus. Given and family names are separate entities,
    so a later "Ms Smith" still matches "Mary Smith". Anyone with the ``key`` can test guessed values, so keep it secret.

    Texts without entities, including nulls, are unchanged. Each row is rewritten from its own text, even
    if its ``doc_id`` is null or duplicated. Empty input produces empty output.
    """
    if not key:
        raise InputError("the key must not be empty")
    mentions_df = materialise(_detect_mentions(documents, given_names))
    edits_df = (
        lookup_join(mentions_df, assign_surrogates(mentions_df, key), ENTITY_KEY)
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "kind", "surrogate"))
            ).alias("edits")
        )
    )
    joined_df = lookup_join(
        wrap_rows_with_key(documents, row_key("doc_id", "text")),
        edits_df,
        [ROW_KEY],
        "left",
    )
    text = F.col("row.text")
    edits = coalesce_empty(F.col("edits"))
    rewrite_input = F.when(
        F.size(edits) > 0,
        named_struct(text=F.make_valid_utf8(text.cast("string")), edits=edits),
    )
    rewritten_df = with_computed(joined_df, rewrite_input, "rewritten string", _rewrite)
    row = F.col("row").withField("text", F.coalesce("rewritten", text))
    report_columns = {
        "n_replaced": F.size(edits).cast("long"),
        "replaced_kinds": F.sort_array(F.array_distinct(edits["kind"])),
    }
    added_columns = report_columns if report else {}
    return rewritten_df.select(
        *(
            row[name].alias(name)
            for name in get_columns_except(documents, added_columns)
        ),
        *(column.alias(name) for name, column in added_columns.items()),
    )
