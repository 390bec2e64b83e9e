"""Tests for slicing large batches. Operators receive slices that share buffers and have non-zero offsets."""

import json

import pyarrow as pa

from farelake.llm import bpe, tokenizer
from farelake.llm.batches import slices
from farelake.llm.minhash import SimilaritySettings, sketch
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

TEXTS = pa.array(
    [
        *EDGE_CASE_TEXTS[1:],
        *(" ".join(generate_words(seed, seed * 3)) for seed in range(30)),
    ]
)


def compute_in_slices(compute, batch: pa.Array) -> list:
    return [
        value for chunk in slices(batch, 1_000) for value in compute(chunk).to_pylist()
    ]


def test_slices_respect_size_limit_without_splitting_rows():
    chunks = list(slices(TEXTS, 1_000))
    assert len(chunks) > 10 and all(
        len(chunk) == 1 or chunk.nbytes <= 1_000 for chunk in chunks
    )
    assert pa.concat_arrays(chunks) == TEXTS


def test_sketches_are_independent_of_slicing():
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            sketch(texts, SimilaritySettings()), ["high", "low", "shingles", "bands"]
        )

    assert (
        compute_in_slices(compute_sketches, TEXTS)
        == compute_sketches(TEXTS).to_pylist()
    )
    assert compute_sketches(TEXTS).field("shingles").to_pylist()[:4] == [0, 0, 0, 1]


def test_tokenization_is_independent_of_slicing(tokenizer_folder):
    definition = json.loads((tokenizer_folder / "byte_bpe_50k.json").read_text())
    encoder = tokenizer.PieceEncoder(bpe.BytePairEncoder(definition), definition)
    ids = encoder.encode(TEXTS)
    assert compute_in_slices(encoder.encode, TEXTS) == ids.to_pylist()
    for column in (
        ids,
        tokenizer.build_token_ids_array(*tokenizer.flatten_token_ids(ids), packed=True),
    ):
        assert (
            compute_in_slices(bpe.BytePairDecoder(definition).decode, column)
            == TEXTS.to_pylist()
        )
