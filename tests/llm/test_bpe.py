"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.errors import InputError
from farelake.llm import bpe, queries, tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_words,
    table,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [*" \n\t'sé.<|>1a\u00a0\u2003漢", "'ll", "<|endoftext|>", " the"]
)
TEXTS = st.lists(FRAGMENTS | st.characters(exclude_categories=["Cs"]), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def definition(tokenizer_folder):
    return json.loads((tokenizer_folder / "byte_bpe_50k.json").read_text())


@pytest.fixture(scope="module")
def encoder(definition):
    return tokenizer.PieceEncoder(bpe.BytePairEncoder(definition), definition)


@pytest.fixture(scope="module")
def decoder(definition):
    return bpe.BytePairDecoder(definition)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encode_matches_reference(encoder, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=200, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_reference(decoder, library_tokenizer, ids):
    decoded = decoder.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_word_boundaries_match_reference_for_recent_unicode_letters(
    encoder, library_tokenizer
):
    # After a letter, "'s" is a single token. After a symbol, the apostrophe is grouped with that symbol.
    code_points = [*range(0x80, 0xD800, 29), *range(0xE000, 0x34000, 29)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_merges_apply_by_rank_then_left_to_right(definition):
    vocabulary = {
        token: token_id
        for token, token_id in definition["model"]["vocab"].items()
        if len(token) == 1
    }
    vocabulary |= {"bc": 900, "aa": 901, "ab": 902, "abc": 903}
    merges = ["b c", "a a", "a b", "a bc"]
    small_encoder = bpe.BytePairEncoder(
        definition | {"model": {"type": "BPE", "vocab": vocabulary, "merges": merges}}
    )
    assert small_encoder.merge(b"abc") == [903]
    assert small_encoder.merge(b"aaa") == [901, vocabulary["a"]]
    assert small_encoder.merge(b"aaab") == [901, 902]
    assert small_encoder.merge(b"") == []


def test_cache_eviction_does_not_change_token_ids(
    definition, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 2_000)
    small_cache_encoder = tokenizer.PieceEncoder(
        bpe.BytePairEncoder(definition), definition
    )
    for seed in (1, 2, 1):
        text = " ".join(generate_words(seed, 300))
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            library_tokenizer.encode(text).ids
        ]


def test_edge_case_rows_round_trip_without_shuffle(spark, library_tokenizer):
    input_df = with_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "N_Tokens"
    )
    decoded_df = bpe.with_decoded_text(bpe.with_token_ids(input_df))
    assert get_physical_plan(decoded_df).count("Exchange") == get_physical_plan(
        input_df
    ).count("Exchange")
    actual = decoded_df.collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS) and preserves_conflicting_columns(
        actual
    )
    for row in actual:
        assert row.token_ids == library_tokenizer.encode(row.text or "").ids
        assert (row.n_tokens, row.decoded_text) == (len(row.token_ids), row.text or "")


def test_decode_skips_null_and_unknown_ids(spark):
    input_df = table(
        spark,
        [(1, None), (2, [None, -5, 64, 10**9])],
        "doc_id long, token_ids array<long>",
    )
    assert dict(
        bpe.with_decoded_text(input_df).select("doc_id", "decoded_text").collect()
    ) == {1: "", 2: "a"}


def test_empty_input_returns_no_rows(spark):
    assert bpe.with_decoded_text(bpe.with_token_ids(table(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_folder):
    with pytest.raises(InputError, match="byte-level"):
        bpe.with_token_ids(
            table(spark, []), str(tokenizer_folder / "word_bpe_49k.json")
        )


def test_round_trip_query_digests_match_reference(
    spark, samples, sample_texts, library_tokenizer
):
    def build_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = queries.bpe_round_trip(spark, samples).collect()
    assert sorted(actual) == sorted(
        build_expected_row(doc_id, text) for doc_id, text in sample_texts.items()
    )


@pytest.mark.parametrize("packed", [False, True])
def test_fused_round_trip_uses_one_python_worker_and_matches_unfused(spark, packed):
    encoded_df = bpe.with_token_ids(
        table(spark, list(enumerate(EDGE_CASE_TEXTS))), packed=packed
    )
    fused_df = bpe.with_decoded_text(encoded_df)
    unfused_df = bpe.with_decoded_text(encoded_df.select("*"))
    assert [
        get_physical_plan(df).count("ArrowEvalPython") for df in (fused_df, unfused_df)
    ] == [1, 2]
    assert fused_df.schema == unfused_df.schema
    assert sorted(fused_df.collect()) == sorted(unfused_df.collect())


def test_full_cache_retains_newly_frequent_word(definition, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 2_000)
    tokenize = bpe.BytePairEncoder(definition)
    cache_misses = []
    small_cache_encoder = tokenizer.PieceEncoder(
        lambda pieces: cache_misses.extend(pieces) or tokenize(pieces), definition
    )
    for i in range(400):
        small_cache_encoder.encode(
            pa.array([f"rare{i}", "frequent" if i >= 60 else ""])
        )
    assert cache_misses.count("frequent") == 1
