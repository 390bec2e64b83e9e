"""Word shingling, MinHash LSH banding and exact Jaccard similarity for a batch of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from farelake.errors import InputError
from farelake.llm.batches import lengths_to_offsets

# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with well-mixed bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking similar texts, including the Jaccard threshold and the target recall at that threshold.

    Texts are compared in blocks of about ``block_texts`` texts or ``block_shingles`` shingles, whichever limit is
    reached first. Block size bounds memory per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    max_hashes: int = 256
    block_texts: int = 512
    block_shingles: int = 400_000

    def __post_init__(self):
        sizes = (self.shingle_words, self.block_texts, self.block_shingles)
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise InputError(
                "threshold must be in (0, 1], recall in (0, 1), and all sizes positive"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band that achieve ``recall`` with the fewest false positives.

        Texts with similarity s share a band with probability 1 - (1 - s**rows)**bands. More rows make this S-curve
        steeper, so choose the largest row count for which the required bands fit within ``max_hashes``.
        """
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if miss_prob ** (self.max_hashes // rows_per_band) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise InputError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall} at {self.threshold}"
        )


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the columns into one order-sensitive 64-bit hash per row."""
    state = np.uint64(0)
    for column in columns:
        state = (state ^ column) * MULTIPLIER
        state ^= state >> 32
    return state


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` lowercased words, as sorted 64-bit hashes.

    Texts are split on whitespace. A text shorter than ``width`` yields one shingle, or none if it has no words.
    """
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    words = pc.utf8_split_whitespace(trimmed)
    word_counts = words.value_lengths().to_numpy()
    encoded = words.flatten().dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )

    # Pad each text with zeros so that shingles do not cross text boundaries.
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    positions = np.arange(len(encoded)) + np.repeat(
        np.arange(len(word_counts)) * width, word_counts
    )
    padded[positions] = word_hashes[encoded.indices.to_numpy()]
    shingles = _combine_hashes(
        [padded[shift : len(padded) - width + shift] for shift in range(width)]
    )
    sizes = np.maximum(word_counts - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    return [
        _distinct(shingles[start : start + size]) for start, size in zip(offsets, sizes)
    ]


def _signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute MinHash signatures of non-empty sets. Multiplying by any odd number permutes the 32-bit integers."""
    signatures = np.empty((num_hashes, len(sets)), np.uint32)
    if sets:
        values = np.concatenate(sets).astype(np.uint32) | 1
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        permuted = np.empty_like(values)
        for hash_index, row in enumerate(signatures):
            multiplier = np.uint32(xxh3_64_intdigest(hash_index.to_bytes(4)) >> 32 | 1)
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets, out=row
            )
    return signatures.T


def sketch(texts: pa.Array, similarity: SimilaritySettings) -> list[pa.Array]:
    """Return each text's 128-bit shingle set fingerprint (as two halves), shingle count and band hashes."""
    num_bands, rows_per_band = similarity.banding()
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(s) for s in sets], np.int64)
    fingerprints = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
    signatures = _signatures(
        [s for s in sets if len(s)], num_bands * rows_per_band
    ).astype(np.uint64)
    band_hashes = _combine_hashes(
        [
            np.arange(1, num_bands + 1, dtype=np.uint64),
            *np.hsplit(signatures, rows_per_band),
        ]
    )
    band_offsets = pa.array(lengths_to_offsets((sizes > 0) * num_bands), pa.int32())
    band_lists = pa.ListArray.from_arrays(
        band_offsets, band_hashes.ravel().view(np.int64)
    )
    return [
        pa.array(fingerprints[0::2]),
        pa.array(fingerprints[1::2]),
        pa.array(sizes),
        band_lists,
    ]


def find_verified_links(
    texts: pa.Array,
    bands: np.ndarray,
    blocks: np.ndarray,
    similarity: SimilaritySettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices and the exact Jaccard similarity of each pair that shares a band and meets the threshold.

    If the texts come from one block, all pairs are considered. If they come from two, only cross-block pairs are.
    """
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingle_ids = np.split(
        encoded.indices.to_numpy().astype(np.intp), lengths_to_offsets(sizes)[1:-1]
    )
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    left_block = np.flatnonzero(blocks == blocks[0])
    right_block = np.flatnonzero(blocks != blocks[0])

    links = [(left_block[:0], left_block[:0], np.zeros(0))]
    for left in left_block:
        right_indices = right_block if len(right_block) else left_block[left + 1 :]
        candidates = right_indices[(bands[right_indices] == bands[left]).any(axis=1)]
        if not len(candidates):
            continue
        in_left_set[shingle_ids[left]] = True
        matches = in_left_set[
            np.concatenate([shingle_ids[right] for right in candidates.tolist()])
        ]
        in_left_set[shingle_ids[left]] = False
        overlap = np.add.reduceat(
            matches, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        jaccard = overlap / (sizes[left] + sizes[candidates] - overlap)
        is_linked = jaccard >= similarity.threshold
        links.append(
            (np.full(is_linked.sum(), left), candidates[is_linked], jaccard[is_linked])
        )
    return tuple(map(np.concatenate, zip(*links)))
