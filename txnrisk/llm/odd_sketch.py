"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips one bit. Samples
shared by two sets cancel in the XOR of their sketches, so the result encodes only the few samples that differ.
At high similarities, this is far more precise than using the same number of bits to store the samples directly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    hash_words,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_unique,
    split_words,
)

# A pair at the similarity threshold is rejected only if its estimate is more than this many standard deviations low.
_TOLERANCE = 5.0


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle yields one shingle."""
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    remaining_words = offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(
        len(hashes)
    )
    shingles = hashes.copy()
    for step in range(1, shingle_words):
        prefix_hashes = shingles[:-step]
        np.copyto(
            prefix_hashes,
            splitmix64(prefix_hashes) + hashes[step:],
            where=remaining_words[:-step] > step,
        )
    return [
        sorted_unique(
            shingles[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        for start, end in pairwise(offsets.tolist())
    ]


@dataclass(frozen=True)
class OddSketcher:
    """Computes ``samples`` MinHash values per set, hashing all into ``bits`` parity bits and a prefix into LSH bands.

    With the defaults, two sets with similarity 0.8 fail to share a band in only 3 cases per million.
    """

    samples: int = 512
    bits: int = 1024
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits % 64 or self.bands * self.band_rows > self.samples:
            raise ValueError(
                "bits must be a multiple of 64, and the bands must fit into the samples."
            )

    def minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Values are salted with the sample index, so different samples never collide."""
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        is_nonempty = np.diff(offsets) > 0
        values = (splitmix64(np.concatenate(shingle_sets)) >> 32).astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        sample_salts = np.arange(self.samples, dtype=np.uint64) << 32
        multipliers = (
            splitmix64(sample_salts + np.uint64(self.seed + 1)).astype(np.uint32) | 1
        )
        min_values = np.zeros((self.samples, len(shingle_sets)), np.uint64)
        permuted = np.empty_like(values)
        for sample, multiplier in zip(min_values, multipliers):
            sample[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return splitmix64(min_values.T + sample_salts)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        banded = minhashes[:, : self.bands * self.band_rows].reshape(
            len(minhashes), self.bands, self.band_rows
        )
        return banded.sum(axis=2).astype(np.int64)

    def sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the parity bitmaps as rows of 64-bit words."""
        bit_indices = (minhashes % self.bits).astype(np.int64) + self.bits * np.arange(
            len(minhashes)
        )[:, None]
        parity = np.zeros(self.bits * len(minhashes), np.uint8)
        np.add.at(parity, bit_indices.ravel(), np.uint8(1))
        return np.packbits(parity & 1).view(np.int64).reshape(len(minhashes), -1)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of every pair of left and right sketches from their Hamming distance."""
        hamming_distances = np.zeros((len(left), len(right)), np.int32)
        for left_word, right_word in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            hamming_distances += np.bitwise_count(left_word[:, None] ^ right_word)
        parity_bias = np.maximum(
            1 - 2 * np.arange(self.bits + 1) / self.bits, np.finfo(float).tiny
        )
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)[
            hamming_distances
        ]

    def lowest_estimate(self, similarity: float) -> float:
        """Return a conservative lower confidence bound on the estimate for two sets with the given similarity."""
        load = 4 * self.samples * (1 - similarity) / self.bits
        sampling_variance = similarity * (1 - similarity) / self.samples
        collision_variance = (
            (math.expm1(2 * load) - 2 * load) * self.bits / (4 * self.samples) ** 2
        )
        return similarity - _TOLERANCE * math.sqrt(
            sampling_variance + collision_variance
        )
