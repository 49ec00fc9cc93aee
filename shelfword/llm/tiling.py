"""Greedy string tiling with Karp-Rabin matching (Wise, 1993).

The longest common run of words is marked in both texts, then the longest among the unmarked words,
and so on down to a minimum length. Tiles may appear in a different order in each text.
Hash matches are only candidates: their words are compared before a tile is marked.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfword.llm.hashing import RollingHash
from shelfword.llm.ragged import counts_to_offsets


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _Sequence:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.hashes = RollingHash(words)
        self.marked = np.zeros(len(words), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of ``length`` unmarked words."""
        marked_cumsum = counts_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self.hashes.spans(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the span is unmarked.

        Existing tiles are at least as long as the span, so checking its endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Return the tiles, longest first, breaking ties by earliest item, then document, position."""
    item = _Sequence(item_words)
    doc, positions = _extract_seed_matches(item, _Sequence(doc_words), min_length)
    tiles: list[Tile] = []
    length = min(len(item_words), len(positions)) + 1
    while (
        length := _longest_match_length(item, doc, min_length, length - 1)
    ) >= min_length:
        tiles += [
            Tile(item_pos, int(positions[doc_pos]), length)
            for item_pos, doc_pos in _mark_matches(item, doc, length)
        ]
    return tiles


def _extract_seed_matches(
    item: _Sequence, doc: _Sequence, seed_length: int
) -> tuple[_Sequence, np.ndarray]:
    """Return the words of ``doc`` in shared ``seed_length``-grams, and their original positions.

    Tiles can only occur in these spans. One marked word is kept per gap so that no tile crosses it.
    """
    starts, hashes = doc.windows(seed_length)
    seed_starts = starts[np.isin(hashes, item.windows(seed_length)[1])]
    in_seed = np.zeros(len(doc.words), bool)
    in_seed[seed_starts[:, None] + np.arange(seed_length)] = True
    positions = np.flatnonzero(in_seed | np.roll(in_seed, 1))
    filtered_doc = _Sequence(doc.words[positions])
    filtered_doc.marked = ~in_seed[positions]
    return filtered_doc, positions


def _mark_matches(
    item: _Sequence, doc: _Sequence, length: int
) -> Iterator[tuple[int, int]]:
    """Mark non-overlapping matches of ``length`` words and yield their item and document starts."""
    item_starts, item_hashes = item.windows(length)
    doc_starts, doc_hashes = doc.windows(length)
    is_candidate = np.isin(item_hashes, doc_hashes)
    for item_pos, item_hash in zip(
        item_starts[is_candidate].tolist(), item_hashes[is_candidate]
    ):
        if not item.is_free(item_pos, length):
            continue
        for doc_pos in doc_starts[doc_hashes == item_hash].tolist():
            item_span = slice(item_pos, item_pos + length)
            doc_span = slice(doc_pos, doc_pos + length)
            if doc.is_free(doc_pos, length) and np.array_equal(
                item.words[item_span], doc.words[doc_span]
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                yield item_pos, doc_pos
                break


def _longest_match_length(
    item: _Sequence, doc: _Sequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked match length; return ``min_length - 1`` if none."""
    best_length = min_length - 1
    max_length = min(max_length, np.count_nonzero(~item.marked))
    search_length = max_length
    while best_length < max_length:
        if np.isin(doc.windows(search_length)[1], item.windows(search_length)[1]).any():
            best_length = search_length
        else:
            max_length = search_length - 1
        search_length = (best_length + max_length + 1) // 2
    return int(best_length)
