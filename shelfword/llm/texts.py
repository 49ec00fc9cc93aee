"""Vectorised character mapping and word tokenisation for batches of texts.

A word is a case-insensitive run of letters, digits and combining marks. Chinese and Japanese are
written without spaces, so each of their characters counts as a word.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfword.llm.hashing import RollingHash
from shelfword.llm.ragged import RaggedArray, counts_to_offsets

# Hashing uses about 40 bytes of memory per character, so long texts are hashed in windows.
WINDOW_CHARACTERS = 1 << 17
WHITESPACE_PATTERN = re.compile(r"\s")
# Code point range from Hiragana to the end of the CJK Unified Ideographs.
FIRST_UNSPACED, LAST_UNSPACED = 0x3040, 0x9FFF


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    text: str, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map ``func`` over the characters of ``text``, calling it once per distinct character."""
    code_points = to_code_points(text).astype(np.intp)
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct.tolist()]
    return lookup.take(code_points)


def fold(character: str) -> int:
    """Return the lowercase code point of a word character, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


class HashedWords(NamedTuple):
    """Word hashes per text, with each word's start and end offsets in ``TextBatch.joined``."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


class TextBatch:
    """Texts joined into one string, with a newline before each text and after the last.

    ``offsets`` holds the positions of those newlines.
    """

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join(["", *texts, ""])
        self.offsets = counts_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``joined`` to the index of the text that contains it."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def folded_windows(self) -> Iterator[tuple[int, np.ndarray]]:
        """Split ``joined`` into windows at whitespace; yield (start, case-folded code points)."""
        start, last = 0, len(self.joined) - 1
        while start < last:
            end = WHITESPACE_PATTERN.search(
                self.joined, min(start + WINDOW_CHARACTERS, last)
            ).start()
            yield start, map_characters(self.joined[start : end + 1], fold)
            start = end

    def words(self) -> HashedWords:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for offset, folded in self.folded_windows():
            starts, ends = _find_word_spans(folded)
            parts.append(
                (
                    RollingHash(folded).spans(starts, ends),
                    starts + offset,
                    ends + offset,
                )
            )
        hashes, starts, ends = map(np.concatenate, zip(*parts))
        return HashedWords(
            RaggedArray(hashes, np.searchsorted(starts, self.offsets)), starts, ends
        )


def hash_words(texts: Sequence[str]) -> RaggedArray:
    return TextBatch(texts).words().hashes


def _find_word_spans(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = folded != 0
    is_joinable = in_word & ((folded < FIRST_UNSPACED) | (folded > LAST_UNSPACED))
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    return (
        np.flatnonzero(is_boundary & in_word[1:]) + 1,
        np.flatnonzero(is_boundary & in_word[:-1]) + 1,
    )
