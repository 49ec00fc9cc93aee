"""Weakly supervised quality labels from heuristics, with accuracies estimated from their agreement.

The label model follows data programming (Ratner et al., 2016). Each labelling function either
abstains or votes, and is correct with its own probability, independently of the others.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from typing import Self

import numpy as np

from shelfword.llm.hashing import hash_ngrams, count_prior_occurrences
from shelfword.llm.ragged import RaggedArray
from shelfword.llm.texts import TextBatch, map_characters

GOOD, BAD = 1, -1
# Accuracy prior for each labelling function, as pseudo-counts: 8 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10


class CharacterClass(IntEnum):
    SPACE = 0
    LOWER = 1
    UPPER = 2
    DIGIT = 3
    PUNCTUATION = 4
    EXCLAMATION = 5
    SYMBOL = 6


def kind_of(character: str) -> CharacterClass:
    category = unicodedata.category(character)
    if character.isspace():
        return CharacterClass.SPACE
    if category[0] in "LM":
        return CharacterClass.UPPER if category == "Lu" else CharacterClass.LOWER
    if category[0] == "N":
        return CharacterClass.DIGIT
    if character in "!¡！":
        return CharacterClass.EXCLAMATION
    return (
        CharacterClass.PUNCTUATION
        if category[0] == "P" and character not in "#%&*@\\_"
        else CharacterClass.SYMBOL
    )


@dataclass(frozen=True)
class TextMetrics:
    """Per-text metrics used by the labelling functions. Character shares exclude whitespace."""

    words: np.ndarray
    letter_share: np.ndarray
    symbol_share: np.ndarray
    capitals_per_letter: np.ndarray
    symbols_per_word: np.ndarray
    exclamations_per_word: np.ndarray
    punctuation_per_word: np.ndarray
    stutters_per_word: np.ndarray
    top_word_share: np.ndarray
    repeated_pair_share: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        batch = TextBatch(texts)
        char_classes = map_characters(batch.joined, kind_of, np.uint8)
        char_counts = {
            kind: RaggedArray(char_classes == int(kind), batch.offsets).sums()
            for kind in CharacterClass
        }
        non_space_count = np.maximum(
            np.diff(batch.offsets) - char_counts[CharacterClass.SPACE], 1
        )
        letter_count = (
            char_counts[CharacterClass.LOWER] + char_counts[CharacterClass.UPPER]
        )
        words = batch.words().hashes
        bigrams = hash_ngrams(words, 2)
        word_count = np.maximum(words.counts, 1)
        repeats_previous = (words.values == np.roll(words.values, 1)) & (
            words.places() > 0
        )
        top_word_count = words.with_values(count_prior_occurrences(words) + 1).reduce(
            np.maximum, np.int64
        )
        return cls(
            words=words.counts,
            letter_share=letter_count / non_space_count,
            symbol_share=char_counts[CharacterClass.SYMBOL] / non_space_count,
            capitals_per_letter=char_counts[CharacterClass.UPPER]
            / np.maximum(letter_count, 1),
            symbols_per_word=char_counts[CharacterClass.SYMBOL] / word_count,
            exclamations_per_word=char_counts[CharacterClass.EXCLAMATION] / word_count,
            punctuation_per_word=char_counts[CharacterClass.PUNCTUATION] / word_count,
            stutters_per_word=words.with_values(repeats_previous).sums() / word_count,
            top_word_share=top_word_count / word_count,
            repeated_pair_share=bigrams.with_values(
                count_prior_occurrences(bigrams) > 0
            ).sums()
            / word_count,
        )


def _is_prose_like(m: TextMetrics) -> np.ndarray:
    return (
        (m.letter_share > 0.9)
        & (m.capitals_per_letter < 0.2)
        & (m.stutters_per_word < 0.1)
    )


def _has_sentences(m: TextMetrics) -> np.ndarray:
    is_low_noise = (
        m.symbols_per_word + m.exclamations_per_word + m.stutters_per_word < 0.15
    )
    return (
        is_low_noise & (m.punctuation_per_word > 0.03) & (m.punctuation_per_word < 0.5)
    )


def _has_lexical_diversity(m: TextMetrics) -> np.ndarray:
    is_plain_text = (m.symbol_share < 0.02) & (m.capitals_per_letter < 0.3)
    return is_plain_text & (m.words >= 20) & (m.repeated_pair_share < 0.2)


# Maps each labelling function's name to its vote and predicate. Several detect the same defect
# through different signals; this overlap is what allows their accuracies to be estimated.
LABELLING_FUNCTIONS: dict[str, tuple[int, Callable[[TextMetrics], np.ndarray]]] = {
    "reads_like_prose": (GOOD, _is_prose_like),
    "has_sentences": (GOOD, _has_sentences),
    "is_varied": (GOOD, _has_lexical_diversity),
    "few_letters": (BAD, lambda m: m.letter_share < 0.8),
    "symbol_heavy": (BAD, lambda m: m.symbol_share > 0.05),
    "symbols_between_words": (BAD, lambda m: m.symbols_per_word > 0.3),
    "capitals": (BAD, lambda m: m.capitals_per_letter > 0.4),
    "shouts": (BAD, lambda m: m.exclamations_per_word > 0.3),
    "stutters": (BAD, lambda m: m.stutters_per_word > 0.2),
    "one_word_dominates": (BAD, lambda m: (m.words >= 20) & (m.top_word_share > 0.2)),
    "repeats_itself": (BAD, lambda m: m.repeated_pair_share > 0.6),
    "too_short": (BAD, lambda m: m.words < 3),
}


def apply_labelling_functions(texts: list[str]) -> np.ndarray:
    """Return the vote matrix (texts x labelling functions): 1 for good, -1 for bad, 0 to abstain."""
    metrics = TextMetrics.of(texts)
    return np.column_stack(
        [vote * predicate(metrics) for vote, predicate in LABELLING_FUNCTIONS.values()]
    )


def compute_posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each text is good given its votes, assuming a uniform prior."""
    return 1 / (1 + np.exp(-votes @ np.log(accuracies / (1 - accuracies))))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, steps: int = 500
) -> np.ndarray:
    """Run expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``.

    Accuracies are clamped to at least 0.5, which rules out the label-flipped solution.
    """
    accuracies = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(steps):
        p_good = compute_posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes == GOOD) * p_good + (votes == BAD) * (1 - p_good)
        )
        accuracies = np.maximum(
            (expected_correct + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
        )
    return accuracies
