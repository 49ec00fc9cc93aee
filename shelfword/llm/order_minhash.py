"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019)."""

import numpy as np

from shelfword.llm.hashing import RollingHash, mix64, count_prior_occurrences
from shelfword.llm.ragged import RaggedArray, counts_to_offsets, concat_ranges

POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each shingle of ``size`` words, in order. Shorter non-empty texts yield one shingle."""
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.offsets[1:], counts))
    return RaggedArray(
        RollingHash(words.values).spans(starts, ends), counts_to_offsets(counts)
    )


def label_occurrences(shingles: RaggedArray) -> RaggedArray:
    """Rehash each shingle with its occurrence index so that repeats within a text are distinct."""
    occurrence_indices = count_prior_occurrences(shingles).astype(np.uint64)
    return shingles.with_values(mix64(shingles.values + occurrence_indices))


def compute_sketch(
    shingles: RaggedArray, num_hashes: int, num_samples: int
) -> np.ndarray:
    """Compute one key per text and hash function from occurrence-labelled shingles.

    Each key combines the ``num_samples`` lowest-hashing shingles in text order, so two texts share
    a key only if they sample the same shingles in the same order. Texts without shingles get zeros.
    """
    non_empty = shingles.counts > 0
    starts = shingles.offsets[:-1][non_empty]
    positions = shingles.places().astype(np.uint64)
    keys = np.zeros((len(shingles), num_hashes), np.uint64)
    for i, multiplier in enumerate(mix64(np.arange(1, num_hashes + 1)) | np.uint64(1)):
        # Pack the position into the low bits so that the minimum hash also gives the argmin.
        packed_hashes = shingles.values * multiplier & ~POSITION_MASK | positions
        sampled_indices = []
        for _ in range(num_samples):
            min_hashes = np.minimum.reduceat(packed_hashes, starts)
            sampled_indices.append(starts + (min_hashes & POSITION_MASK).view(np.int64))
            packed_hashes[sampled_indices[-1]] |= ~POSITION_MASK
        key = np.full(len(starts), multiplier)
        for indices in np.sort(sampled_indices, axis=0):
            key = mix64(key + shingles.values[indices])
        keys[non_empty, i] = key
    return keys.view(np.int64)
