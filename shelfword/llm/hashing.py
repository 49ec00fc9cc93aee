"""Vectorised 64-bit hashing. Arithmetic wraps on overflow, and results don't depend on batching."""

import numpy as np

from shelfword.llm.ragged import RaggedArray, counts_to_offsets, concat_ranges

# Any odd number has an inverse modulo 2**64; this one is 2**64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to each integer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class RollingHash:
    """Computes the Karp-Rabin hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        terms = np.cumprod(np.broadcast_to(np.uint64(BASE), len(values) + 1))
        terms[1:] *= values
        self._prefixes = np.cumsum(terms, out=terms)
        self._shifts = np.cumprod(
            np.broadcast_to(np.uint64(BASE_INVERSE), len(values) + 1)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]
        )


def hash_ngrams(sequences: RaggedArray, n: int) -> RaggedArray:
    """Hash every n-gram of each sequence. Sequences shorter than ``n`` produce no hashes."""
    counts = np.maximum(sequences.counts - n + 1, 0)
    starts = concat_ranges(sequences.offsets[:-1], counts)
    return RaggedArray(
        RollingHash(sequences.values).spans(starts, starts + n),
        counts_to_offsets(counts),
    )


def count_prior_occurrences(sequences: RaggedArray) -> np.ndarray:
    """For each hash, count its earlier occurrences in the same sequence."""
    keys = sequences.values + sequences.owners().astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, positions = keys[order], np.arange(len(keys))
    run_starts = np.maximum.accumulate(np.where(keys != np.roll(keys, 1), positions, 0))
    prior_counts = np.empty_like(positions)
    prior_counts[order] = positions - run_starts
    return prior_counts


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets using its high bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
