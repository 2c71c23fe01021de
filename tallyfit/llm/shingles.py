"""Task-local word shingling, min-max hash signatures and exact Jaccard clustering."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import hash_strings, sizes_to_offsets, sizes_to_row_indices

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_BATCH = 1024


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer words
    produces a single shingle containing all of them, and a text with no words produces none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    words = split.flatten().filter(is_word).dictionary_encode()
    hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    offsets = sizes_to_offsets(is_word)[split.offsets.to_numpy()]
    return [
        _hash_shingles(hashes[start:stop], shingle_size)
        for start, stop in pairwise(offsets)
    ]


class MinMaxHasher:
    """Computes signatures from the minimum and maximum shingle hash under each permutation.

    Two sets collide on either value with probability equal to their Jaccard similarity, so this
    needs half the hashing of MinHash (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
    """

    def __init__(self, bands: int, permutations_per_band: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (bands * permutations_per_band, 1)
        # An odd multiplier makes each affine map a permutation of the 32-bit integers.
        self._factors = rng.integers(2**32, size=shape, dtype=np.uint32) | 1
        self._shifts = rng.integers(2**32, size=shape, dtype=np.uint32)
        self._mixers = rng.integers(
            2**64, size=(bands, 2 * shape[0] // bands), dtype=np.uint64
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one (minimum, maximum) row per permutation. ``shingles`` must not be empty."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima, maxima = [], []
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            permuted = self._factors * values[start : start + SHINGLES_PER_BATCH]
            permuted += self._shifts
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.array([np.minimum.reduce(minima), np.maximum.reduce(maxima)]).T

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        band_signatures = self.signature(shingles).reshape(self._mixers.shape)
        return (band_signatures * (self._mixers | 1)).sum(axis=1).view(np.int64)


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are adjacent if they overlap with a Jaccard similarity of at least ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = _count_intersections(sets, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = (
        intersection * threshold.denominator >= union * threshold.numerator
    ) & (intersection > 0)
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _count_intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count shared shingles for each pair of different sets by multiplying incidence matrices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shared = np.flatnonzero(equals_prev | equals_next)
    set_ids = sizes_to_row_indices(sizes)[order[shared]]
    shingle_ids = np.cumsum(~equals_prev[shared]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, shingle_ids.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch = slice(*shingle_ids.searchsorted([start, start + SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(sets), SHINGLES_PER_BATCH), np.float32)
        incidence[set_ids[batch], shingle_ids[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
