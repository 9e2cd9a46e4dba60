"""Shingle sets, min-max hash signatures, and exact comparison of a bounded group of sets.

Each permutation of the shingles yields two hash values, its minimum and its maximum. Each matches
between two sets with probability equal to their Jaccard similarity, so a signature needs half the
permutations of plain MinHash and has slightly lower variance (Ji, Li, Yan, Tian and Zhang, 2013).
Shingles are identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetledger.llm.batches import (
    Words,
    lengths_to_offsets,
    segment_positions,
    splitmix64,
)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. Each band has ``band_values`` hash values. The number of bands is
    chosen so that a pair exactly at the threshold shares no band with probability at most
    ``miss_rate``. That probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_values: int = 8
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")
        if self.band_values < 2 or self.band_values % 2:
            raise ValueError(
                "A permutation gives two values, so a band needs an even number"
            )

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_match_prob = (self.percent / 100) ** self.band_values
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
            if band_match_prob < 1
            else 1
        )


class ShingleSets(NamedTuple):
    """Sets of shingle hashes. Set ``i`` is the sorted slice ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build each text's set of ``shingle_words``-word shingles, lowercasing A to Z.

        A text with fewer words yields a single shingle, or none if it has no words.
        """
        words = Words.split(pc.ascii_lower(texts))
        positions = segment_positions(words.offsets)
        lengths = words.lengths()
        hashes = word_hashes = words.hashes()[words.codes]
        for lag in range(1, shingle_words):
            hashes = splitmix64(hashes) + np.roll(word_hashes, lag) * (positions >= lag)
        is_shingle_end = positions >= np.repeat(
            np.minimum(lengths, shingle_words) - 1, lengths
        )
        hashes = hashes[is_shingle_end]
        offsets = lengths_to_offsets(is_shingle_end)[words.offsets]
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][lengths > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(segment)
            for segment in np.split(self.hashes, self.offsets[1:-1])
        ]

    def signatures(self, num_permutations: int, seed: int) -> np.ndarray:
        """Return the minimum and maximum hash per set and permutation. Empty sets get zeros."""
        random_bits = splitmix64(
            splitmix64(np.full(num_permutations, seed, np.uint64))
            + _ordinals(num_permutations)
        )
        multipliers = (random_bits >> 32).astype(np.uint32) | 1
        increments = random_bits.astype(np.uint32)
        values = (splitmix64(self.hashes) >> 32).astype(np.uint32)
        is_nonempty = self.sizes() > 0
        starts = self.offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        signatures = np.zeros((len(is_nonempty), num_permutations, 2), np.uint32)
        for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            signatures[is_nonempty, i, 0] = np.minimum.reduceat(permuted, starts)
            signatures[is_nonempty, i, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def buckets(self, similarity: SimilarityConfig) -> np.ndarray:
        """Return the LSH bucket per set and band: a hash of the band's number and values."""
        permutations_per_band = similarity.band_values // 2
        signatures = self.signatures(
            similarity.bands * permutations_per_band, similarity.seed
        )
        min_max_pairs = signatures.view(np.uint64).reshape(
            len(signatures), similarity.bands, permutations_per_band
        )
        buckets = _ordinals(similarity.bands)
        for i in range(permutations_per_band):
            buckets = splitmix64(buckets) + min_max_pairs[:, :, i]
        return buckets.view(np.int64)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes."""
        sizes = self.sizes()
        order = np.argsort(self.hashes)
        hashes = self.hashes[order]
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_shared = ~(is_first[:-1] & is_first[1:])
        set_ids = set_ids[is_shared]
        shingle_ids = np.cumsum(is_first[:-1][is_shared]) - 1
        overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
        chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
        split_points = np.flatnonzero(np.diff(shingle_ids // chunk_width)) + 1
        for rows, columns in zip(
            np.split(set_ids, split_points),
            np.split(shingle_ids % chunk_width, split_points),
        ):
            incidence = np.zeros((len(sizes), columns.max(initial=0) + 1), np.float32)
            incidence[rows, columns] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, sizes)
        return overlaps

    def first_connected(self, percent: int) -> np.ndarray:
        """Return the lowest index in each set's connected component of the similarity graph."""
        sizes, overlaps = self.sizes(), self.overlaps()
        is_similar = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
        labels = is_similar.argmax(axis=1)
        while True:
            new_labels = np.where(is_similar, labels[labels], len(sizes)).min(axis=1)
            if np.array_equal(new_labels, labels):
                return labels
            labels = new_labels


def _ordinals(n: int) -> np.ndarray:
    return np.arange(1, n + 1, dtype=np.uint64)
