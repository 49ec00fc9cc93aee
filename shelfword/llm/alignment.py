"""Edit similarity between texts, computed by banded alignment of their shingle sequences.

Similarity is the number of matches divided by the length of the optimal alignment, including
inserted and deleted shingles. For order-preserving edits it equals the Jaccard similarity of the
shingles; reordered passages and changes in repetition lower it.
"""

from collections import defaultdict
from functools import cached_property

import numpy as np

from shelfword.llm.order_minhash import label_occurrences, hash_shingles
from shelfword.llm.ragged import RaggedArray
from shelfword.llm.texts import hash_words

STRIP_SIZE = 2048
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
EPSILON = 1e-9


def min_match_ratio(similarity: float) -> float:
    """Return the matches required to reach ``similarity``, as a fraction of the combined length."""
    return similarity / (1 + similarity) * (1 - EPSILON)


def count_aligned_matches(left: list[int], right: list[int], band: int) -> int:
    """Count the matches in the optimal alignment (the longest common subsequence).

    The count is exact if the alignment stays within ``band`` of the diagonal, and a lower bound
    otherwise. Each row of the DP table is a bit vector with one bit per column (Allison and Dix,
    1986). Columns are processed in strips to bound memory, visiting only the rows within the band.
    """
    carries, matches = [0] * len(right), 0
    for start in range(0, len(left), STRIP_SIZE):
        strip = left[start : start + STRIP_SIZE]
        symbol_masks: dict[int, int] = defaultdict(int)
        for column, symbol in enumerate(strip):
            symbol_masks[symbol] |= 1 << column
        width = len(strip)
        unmatched = full_mask = (1 << width) - 1
        for row in range(max(start - band, 0), min(start + width + band, len(right))):
            match_bits = unmatched & symbol_masks.get(right[row], 0)
            total = unmatched + match_bits + carries[row]
            carries[row] = total >> width
            unmatched = (total | unmatched - match_bits) & full_mask
        matches += width - unmatched.bit_count()
    return matches


class Aligner:
    """Checks whether texts in a batch, identified by index, are near duplicates."""

    def __init__(self, texts: list[str], shingle_size: int, similarity: float):
        self._shingles = hash_shingles(hash_words(texts), shingle_size)
        self._share = min_match_ratio(similarity)

    def are_similar(self, left_index: int, right_index: int) -> bool:
        left = self._shingles[left_index].tolist()
        right = self._shingles[right_index].tolist()
        min_matches = self._share * (len(left) + len(right))
        if sum(map(set(left).__contains__, right)) < min_matches:
            return False
        return (
            count_aligned_matches(
                left, right, int(max(len(left), len(right)) - min_matches)
            )
            >= min_matches
        )

    def plausible_partners(self, index: int) -> np.ndarray:
        """Return the indices of texts sharing enough shingles with text ``index``, in any order."""
        in_query = np.zeros(len(self._numbered.values), bool)
        in_query[self._numbered[index]] = True
        overlap_counts = self._numbered.with_values(
            in_query.take(self._numbered.values)
        ).sums()
        counts = self._numbered.counts
        return np.flatnonzero(overlap_counts >= self._share * (counts + counts[index]))

    @cached_property
    def _numbered(self) -> RaggedArray:
        labelled = label_occurrences(self._shingles)
        return labelled.with_values(np.unique(labelled.values, return_inverse=True)[1])
