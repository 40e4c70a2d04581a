"""Compute shingle sets and MinHash signatures for batches of texts."""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.batches import numbers
from skyledger.llm.words import split_words

VALUE_BITS = 40

# Fibonacci hashing multiplier: the odd integer closest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct word shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words produces one shingle. A text with no words produces an empty set.
    """
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, numbers(words.vocabulary)), np.uint64
    )[words.ids]
    remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_size):
        mixed = shingles * _HASH_MULTIPLIER
        shingles = np.where(
            remaining_words > offset,
            (mixed ^ mixed >> 32) + np.roll(hashes, -offset),
            shingles,
        )
    ends = np.where(
        words.counts > 0,
        np.maximum(words.bounds[1:] - shingle_size, words.bounds[:-1]) + 1,
        0,
    )
    return [
        _sorted_unique(shingles[start:end]) for start, end in zip(words.bounds, ends)
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a matrix with one MinHash signature per shingle set.

    Each hash function permutes the shingle hashes with an odd multiplier and keeps the low bits of the minimum.
    """
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(f"{seed}/{i}") | 1 for i in range(num_hashes)],
        np.uint64,
    )
    min_hashes = np.full((len(shingle_sets), num_hashes), np.iinfo(np.uint64).max)
    for row, shingles in zip(min_hashes, shingle_sets):
        for start, end in pairwise(
            [*range(0, len(shingles), _SHINGLE_BATCH_SIZE), len(shingles)]
        ):
            np.minimum(
                row, (multipliers[:, None] * shingles[start:end]).min(axis=1), out=row
            )
    return (min_hashes % 2**VALUE_BITS).astype(np.int64)


def match_threshold(
    num_hashes: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the number of MinHash collisions required for a match (at least 1).

    This is the highest threshold that stays within ``false_negative_rate`` for pairs at exactly ``similarity``.
    """
    pmf = (
        math.comb(num_hashes, k) * similarity**k * (1 - similarity) ** (num_hashes - k)
        for k in range(num_hashes + 1)
    )
    return max(
        1, next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > false_negative_rate)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
