"""Byte-level byte-pair encoding and decoding from a tokenizer's vocabulary and merge list."""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from farelake.errors import InputError
from farelake.llm.batches import (
    from_raw_bytes,
    to_raw_bytes,
    with_computed,
    with_derived,
)
from farelake.llm.rows import clean_text_column
from farelake.llm.tokenizer import (
    PieceEncoder,
    flatten_token_ids,
    build_token_ids_array,
    get_token_ids_type,
    is_plain_byte_level,
    read_tokenizer_definition,
)

# Standard pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_SPLITTER = Split(Regex(WORDS.pattern), "isolated")
# Bytes that map to the same code point in the vocabulary. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _byte_by_character() -> dict[str, int]:
    non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def split_words(text: str) -> list[str]:
    """Pre-tokenize text into words. Merges never cross word boundaries.

    Outside ASCII, the letter and digit classes depend on the regex engine's Unicode version. Non-ASCII text uses
    the tokenizers library's engine, so results match that library even for recently added scripts.
    """
    return (
        WORDS.findall(text)
        if text.isascii()
        else [word for word, _ in WORD_SPLITTER.pre_tokenize_str(text)]
    )


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    is_plain_bpe = is_plain_byte_level(definition) and not any(
        model.get(option) for option in UNSUPPORTED_OPTIONS
    )
    if not is_plain_bpe or _byte_by_character().keys() - model["vocab"].keys():
        raise InputError(
            "the tokenizer must be a byte-level BPE with all 256 bytes and no normaliser or word marks"
        )


class BytePairEncoder:
    """Encodes text to the same token ids as the tokenizers library, given the same tokenizer file."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        vocabulary = definition["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        self._byte_ids = {
            byte: vocabulary[character]
            for character, byte in _byte_by_character().items()
        }
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[left + right] for left, right in merges]
        self._added_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word in O(n log n), lowest rank first, breaking ties from left to right.

        Symbols form a doubly linked list, and a min-heap holds the rank and position of every mergeable pair.
        A merge leaves stale heap entries for adjacent pairs. These are deleted lazily: a popped entry is skipped
        if its rank no longer matches the pair at its position.
        """
        get_rank = self._ranks.get
        merged_ids = self._merged_ids
        # The trailing None is a sentinel for both ends: before the first symbol (index -1) and after the last.
        symbols = [*map(self._byte_ids.get, word), None]
        next_indices = list(range(1, len(symbols) + 1))
        prev_indices = list(range(-1, len(symbols) - 1))
        ranks = [*map(get_rank, pairwise(symbols)), None]
        # Pack rank and position into one integer, which is faster to compare than a tuple.
        stride = len(symbols)
        heap = [
            rank * stride + left for left, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), stride)
            if ranks[left] != rank:
                continue
            right = next_indices[left]
            symbols[left] = merged_id = merged_ids[rank]
            symbols[right] = ranks[right] = None
            prev_index = prev_indices[left]
            next_index = next_indices[right]
            next_indices[left], prev_indices[next_index] = next_index, left
            ranks[prev_index] = rank = get_rank((symbols[prev_index], merged_id))
            if rank is not None:
                heappush(heap, rank * stride + prev_index)
            ranks[left] = rank = get_rank((merged_id, symbols[next_index]))
            if rank is not None:
                heappush(heap, rank * stride + left)
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, text: str) -> list[int]:
        """Encode text to token ids. Added tokens, such as the end-of-text marker, map directly to their ids."""
        ids = []
        for part in self._added.split(text):
            if part in self._added_ids:
                ids.append(self._added_ids[part])
            else:
                for word in split_words(part):
                    ids += self.merge(word.encode())
        return ids

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self.encode(text) for text in texts]


class BytePairDecoder:
    """Decodes token ids by concatenating their vocabulary strings."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        char_to_byte = _byte_by_character()
        token_to_id = definition["model"]["vocab"] | {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        # Reserve an extra empty entry for out-of-vocabulary ids.
        token_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
        self._strings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each packed or unpacked list of token ids to text."""
        id_offsets, ids = flatten_token_ids(id_lists)
        unknown_id = len(self._strings) - 1
        byte_offsets, data = to_raw_bytes(
            self._strings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        texts = from_raw_bytes(byte_offsets[id_offsets], data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def with_token_ids(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and the count ``n_tokens``. Requires no shuffle.

    Null and empty texts produce no tokens. Rows are encoded independently, so document ids may be null or duplicated.
    If ``packed`` is set, token ids are stored as little-endian unsigned 32-bit integers instead of a list.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(spark, tokenizer_path)
    encoder = spark.sparkContext.broadcast(
        PieceEncoder(BytePairEncoder(definition), definition)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        offsets, ids = flatten_token_ids(encoder.value.encode(texts))
        return [build_token_ids_array(offsets, ids, packed), pa.array(np.diff(offsets))]

    return with_computed(
        documents,
        clean_text_column(text_column),
        f"token_ids {get_token_ids_type(packed)}, n_tokens long",
        encode,
    )


def with_decoded_text(
    df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    ids_column_name: str = "token_ids",
) -> DataFrame:
    """Add ``decoded_text`` from a column of packed or unpacked token ids. Special tokens are included in the text.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become
    the replacement character.
    """
    spark = df.sparkSession
    decoder = spark.sparkContext.broadcast(
        BytePairDecoder(read_tokenizer_definition(spark, tokenizer_path))
    )
    return with_derived(
        df,
        ids_column_name,
        "decoded_text string",
        lambda ids: [decoder.value.decode(ids)],
    )
