"""b-bit MinHash (Li and König, 2010) and exact Jaccard similarity over word shingles."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count
from xxhash import xxh3_64_intdigest

from feedsync.llm import ragged

# Maximum probability that LSH banding misses a pair at the threshold; it drops sharply above it.
_FALSE_NEGATIVE_RATE = 1e-5
# Reject a pair if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``words_per_shingle`` words forms a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    n_shingles = len(words) - width + 1
    shingles = hashes[:n_shingles].copy()
    for offset in range(1, width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += hashes[offset : offset + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def build_jaccard_adjacency(
    shingle_sets: list[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Build the adjacency matrix of sets with Jaccard similarity >= ``threshold_percent``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    set_ids = ragged.segment_ids(ragged.sizes_to_bounds(sizes))
    order = np.argsort(shingles)
    is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    set_ids = set_ids[order][equals_prev | equals_next]

    # Count intersections using the incidence matrix of shared shingles, one column block at a time.
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, columns.max(initial=-1) + 1, 4096):
        block = slice(*np.searchsorted(columns, [start, start + 4096]))
        incidence = np.zeros(
            (len(shingle_sets), columns[block][-1] + 1 - start), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    return 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while (
        (neighbour_min := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, neighbour_min)
        labels = labels[labels]
    return labels


@dataclass(frozen=True)
class MinHasher:
    """b-bit MinHash keeping the low ``bits`` bits of ``n_minima`` values (a multiple of 64)."""

    percent: int
    bits: int = 2
    n_minima: int = 256

    @cached_property
    def band_size(self) -> int:
        """The largest LSH band size within the false negative limit, which minimizes bucket size."""
        similarity = self.percent / 100

        def false_negative_rate(size: int) -> float:
            return (1 - similarity**size) ** (self.n_minima // size)

        return max(
            (n for n in range(1, 33) if false_negative_rate(n) <= _FALSE_NEGATIVE_RATE),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        standard_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return self.percent / 100 - _STANDARD_ERRORS * standard_error

    @cached_property
    def _factors(self) -> np.ndarray:
        return ragged.mix64(np.arange(1, self.n_minima + 1)).astype(np.uint32) | 1

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        hashes = ragged.mix64(shingles).astype(np.uint32)[:, None]
        minima = np.full(self.n_minima, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), 256):
            permuted = hashes[start : start + 256] * self._factors
            np.minimum(minima, permuted.min(axis=0), out=minima)
        return minima

    def sketch(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed signature and LSH band keys for each row of minima, as int64 arrays.

        Signatures are stored as bit planes: the lowest bit of every value, then the next, and so on.
        """
        hashes = ragged.mix64(np.arange(self.n_minima) << 32 | minima)
        bit_planes = np.hstack(
            [(hashes >> bit & 1).astype(bool) for bit in range(self.bits)]
        )
        banded = hashes[:, : self.n_minima // self.band_size * self.band_size]
        band_keys = banded.reshape(len(minima), -1, self.band_size).sum(axis=2)
        return np.packbits(bit_planes, axis=1).view(np.int64), band_keys.view(np.int64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between the ``left`` and ``right`` signatures."""
        left, right, longs_per_plane = (
            left.view(np.uint64),
            right.view(np.uint64),
            self.n_minima // 64,
        )
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for offset in range(longs_per_plane):
            indices = range(offset, self.bits * longs_per_plane, longs_per_plane)
            mismatches += np.bitwise_count(
                reduce(or_, (left[:, [i]] ^ right[:, i] for i in indices))
            )
        return self._corrected(mismatches)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity between two signature columns."""
        longs_per_plane = self.n_minima // 64

        def count_mismatches(offset: int) -> Column:
            diffs = (
                left[i].bitwiseXOR(right[i])
                for i in range(offset, self.bits * longs_per_plane, longs_per_plane)
            )
            return bit_count(reduce(lambda acc, x: acc.bitwiseOR(x), diffs))

        return self._corrected(sum(map(count_mismatches, range(longs_per_plane))))

    def _corrected(self, mismatches):
        """Convert mismatch counts to similarity, correcting for collisions (1 in 2 ** bits)."""
        return 1 - mismatches / (self.n_minima * (1 - 2.0**-self.bits))
