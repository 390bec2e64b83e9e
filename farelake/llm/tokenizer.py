"""Load tokenizer definitions and encode text in batches, caching results so each distinct word is tokenized once."""

import json
import os
import string
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farelake.errors import InputError
from farelake.llm.batches import (
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    slices,
)
from farelake.sources.locations import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 24 * 1024**2
# Tokenization allocates Python objects roughly 100 times the size of the input text.
TOKENIZE_BATCH_BYTES = 128 * 1024

NEVER, ALWAYS, AFTER_TWO_BYTE_CHARACTER = range(3)

TokenizeFn = Callable[[list[str]], list[list[int]]]


def read_tokenizer_definition(spark: SparkSession, path: str | None = None) -> dict:
    """A tokenizer's JSON file, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.

    A path without a scheme is on this machine. Executors never need the file.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InputError(f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}")
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_TOKENIZER_FILE}"
    file = Location(spark, path if ":/" in path else f"file:{os.path.abspath(path)}")
    if not file.is_file():
        raise InputError(f"tokenizer {file.url} doesn't exist")
    return json.loads(file.read_text(""))


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether this is a BPE tokenizer that pre-tokenizes unmodified text with the standard byte-level regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table marking the byte pairs that the byte-level regex splits in every context."""

    def byte_values(characters: str) -> list[int]:
        return list(characters.encode())

    table = np.full((256, 256), NEVER, np.uint8)
    table[
        np.ix_(
            byte_values(string.ascii_letters + string.digits),
            byte_values(string.punctuation + string.whitespace),
        )
    ] = ALWAYS
    table[np.ix_(byte_values(string.punctuation), byte_values(string.whitespace))] = (
        ALWAYS
    )
    table[np.ix_(range(0x80, 0xC0), byte_values(string.whitespace))] = (
        AFTER_TWO_BYTE_CHARACTER
    )
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            table[pair] = NEVER
    return table.ravel()


class TextEncoder:
    """Encodes a batch of non-null texts as token ID lists by passing each full text to ``tokenize``."""

    def __init__(self, tokenize: TokenizeFn):
        self._tokenize = tokenize

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        list_type = pa.list_(pa.int32())
        chunks = slices(texts.cast(pa.string()), TOKENIZE_BATCH_BYTES)
        encoded = [
            pa.array(self._tokenize(chunk.to_pylist()), list_type) for chunk in chunks
        ]
        return pa.concat_arrays(encoded) if encoded else pa.array([], list_type)


class PieceEncoder(TextEncoder):
    """Caching encoder for plain byte-level tokenizers that matches ``TextEncoder`` at a fraction of the cost.

    Tokens never cross word boundaries, so texts are split there and only pieces missing from the per-process cache
    are passed to ``tokenize``. A full cache evicts the least frequently used 25% of its pieces, counted by batch.
    """

    def __init__(self, tokenize: TokenizeFn, definition: dict):
        super().__init__(tokenize)
        self._cuts = _build_split_table(
            [token["content"] for token in definition["added_tokens"]]
        )
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def _piece_offsets(
        self, text_offsets: np.ndarray, content: np.ndarray
    ) -> np.ndarray:
        split_rules = self._cuts[content[:-1].astype(np.uint16) << 8 | content[1:]]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = split_rules == ALWAYS
        # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range with no whitespace characters.
        is_boundary[2:-1] |= (
            (split_rules[1:] == AFTER_TWO_BYTE_CHARACTER)
            & (content[:-2] >= 0xC3)
            & (content[:-2] <= 0xDF)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct ``pieces``. The hash table is built from them, as the cache is much larger."""
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = pieces.take(misses)
        self._ids = pa.concat_arrays([self._ids, super().encode(uncached_pieces)])
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._uses = np.concatenate(
            [self._uses, np.zeros(len(uncached_pieces), np.int32)]
        )
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _make_room(self) -> None:
        while self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            top_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 3 // 4
            ]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(top_indices),
                self._ids.take(top_indices),
                self._uses[top_indices],
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        text_offsets, content = to_raw_bytes(texts)
        piece_offsets = self._piece_offsets(text_offsets, content)
        pieces = from_raw_bytes(piece_offsets, content).dictionary_encode()
        ids_by_piece = self._ids_of(pieces.dictionary).take(pieces.indices)
        self._make_room()
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(first_piece_indices), ids_by_piece.values
        )


class LibraryTokenizer:
    """A ``TokenizeFn`` backed by the tokenizers library. It does not add special tokens, pad or truncate."""

    def __init__(self, definition: dict):
        self._tokenizer = Tokenizer.from_str(
            json.dumps(definition | {"truncation": None, "padding": None})
        )
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def __call__(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def create_batch_encoder(tokenize: TokenizeFn, definition: dict) -> TextEncoder:
    """Create the fastest encoder that exactly reproduces this tokenizer's output."""
    return (
        PieceEncoder(tokenize, definition)
        if is_plain_byte_level(definition)
        else TextEncoder(tokenize)
    )


def get_token_ids_type(packed: bool) -> str:
    """Return the Spark type of a token ID column: an array, or little-endian uint32 bytes if ``packed``."""
    return "binary" if packed else "array<int>"


def build_token_ids_array(
    offsets: np.ndarray, ids: np.ndarray, packed: bool
) -> pa.Array:
    """Build the Arrow array for a token ID column from flattened IDs and row offsets."""
    if packed:
        return from_raw_bytes(offsets * 4, ids.astype("<u4"))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))


def flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``build_token_ids_array`` for either column type. Null lists become empty and null IDs become -1."""
    if pa.types.is_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return lengths_to_offsets(lengths), column.flatten().fill_null(-1).to_numpy()
    offsets, content = to_raw_bytes(column.fill_null(b""))
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return offsets // 4, content.view("<u4")
