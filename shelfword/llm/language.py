"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample text. The number
of phrases times the logarithm of the sample's length estimates the text's cross-entropy under that
language, and the language with the lowest estimate is predicted. A suffix automaton of the sample
finds the phrases with one table lookup per byte.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.errors import UnusableInputError
from shelfword.execution import materialize
from shelfword.llm.batches import apply_to_texts, broadcast_model, to_struct_array
from shelfword.llm.ragged import RaggedArray, counts_to_offsets
from shelfword.llm.texts import TextBatch, map_characters
from shelfword.llm.training import is_sample_candidate, softmax, ticket
from shelfword.operators.ranking import collect_in_rank_order, top_k

UNDETERMINED = "und"
PASSAGE_BYTES = 128
# A batch is split into lanes that are parsed in parallel. Each lane's initial state is predicted
# from the bytes just before it. This is nearly always correct; mispredicted lanes are reparsed.
LANE_BYTES, RUN_UP_BYTES = 512, 48
# This byte never occurs in UTF-8, so no phrase can span two texts.
SEPARATOR = b"\xff"


@dataclass(frozen=True)
class LanguageSettings:
    """Training limits that bound the size of the language model.

    Each language's sample is ``sample_bytes`` of passages from ``sample_rows`` of its documents.
    Training raises an error if there are more than ``max_languages`` distinct labels.
    """

    sample_rows: int = 1000
    sample_bytes: int = 32_000
    max_languages: int = 256


@dataclass(frozen=True)
class CrossParser:
    """A suffix automaton stored as a transition table indexed by state and byte symbol.

    When a phrase can't be extended, the next state is the one numbered like the symbol, which marks
    a new phrase starting with that symbol. All bytes missing from the sample map to symbol 0.
    """

    symbols: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> Self:
        alphabet = sorted(set(sample))
        transitions = _build_suffix_automaton(sample)
        width = len(alphabet) + 1
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = range(1, width)
        states = [
            {},
            *(transitions[transitions[0][byte]] for byte in alphabet),
            *transitions,
        ]
        table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(len(states))), (len(states), 1)
        )
        for state, targets in enumerate(states):
            for byte, target in targets.items():
                table[state, symbols[byte]] = width + target
        return cls(symbols, table)

    def count_phrases(self, texts: list[bytes]) -> np.ndarray:
        """Count the phrases in each text. A byte missing from the sample counts as one phrase."""
        stream = SEPARATOR.join([b"", *texts])
        stream += SEPARATOR * (-len(stream) % LANE_BYTES)
        lanes = np.frombuffer(stream.translate(self.symbols.tobytes()), np.uint8)
        is_phrase_start = (
            self._states(lanes.reshape(-1, LANE_BYTES)) < self.table.shape[1]
        )
        offsets = counts_to_offsets([len(text) + 1 for text in texts])
        return RaggedArray(is_phrase_start.ravel(), offsets).sums() - 1

    def _states(self, lanes: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, exactly as if the lanes were parsed sequentially."""
        lookback = np.roll(lanes[:, -RUN_UP_BYTES:], 1, axis=0)
        predicted_states = self._run(np.zeros(len(lanes), np.intp), lookback)[:, -1]
        states = self._run(predicted_states, lanes)
        flat_table = memoryview(self.table.ravel())
        width = self.table.shape[1]
        for lane in range(1, len(lanes)):
            if (state := int(states[lane - 1, -1])) != predicted_states[lane]:
                symbols = lanes[lane].tolist()
                states[lane] = [
                    state := flat_table[state * width + symbol] for symbol in symbols
                ]
        return states

    def _run(self, state: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        flat_table = self.table.ravel()
        width = np.intp(self.table.shape[1])
        states = np.empty(lanes.T.shape, self.table.dtype)
        for step, symbols in enumerate(np.ascontiguousarray(lanes.T)):
            states[step] = state = flat_table.take(state * width + symbols)
        return states.T


class LanguageModel:
    """Per-language sample texts. Only these are broadcast; each worker builds the automata once."""

    def __init__(self, samples: dict[str, bytes]):
        self.samples = dict(sorted(samples.items()))
        self._parsers: list[CrossParser] = []

    def identify(self, texts: list[str]) -> pa.StructArray:
        languages = pa.array([*self.samples, UNDETERMINED])
        predictions = np.full(len(texts), len(self.samples))
        scores = np.zeros(len(texts))
        alpha_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if self.samples and alpha_rows:
            probs = softmax(
                -self._normalised_phrases([texts[row] for row in alpha_rows])
            )
            predictions[alpha_rows], scores[alpha_rows] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return to_struct_array(lang_pred=languages.take(predictions), score=scores)

    def _normalised_phrases(self, texts: list[str]) -> np.ndarray:
        self._parsers = self._parsers or list(
            map(CrossParser.of, self.samples.values())
        )
        normalised = normalise_letters(texts)
        counts = np.column_stack(
            [parser.count_phrases(normalised) for parser in self._parsers]
        )
        phrase_costs = np.log([len(sample) + 256 for sample in self.samples.values()])
        return counts * phrase_costs / phrase_costs.max()


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the texts of each non-null ``lang``. Texts without letters contribute nothing.

    Passages are sampled round-robin, so no long or duplicated document dominates the sample.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    ids = labelled.select("doc_id", "lang")
    lang_counts = materialize(ids.groupBy("lang").count())
    if (count := lang_counts.count()) > settings.max_languages:
        raise UnusableInputError(
            f"{count} languages exceed max_languages={settings.max_languages}"
        )
    ids_with_counts = ids.join(F.broadcast(lang_counts), "lang")
    candidates = ids_with_counts.where(
        is_sample_candidate(settings.sample_rows, F.col("count"))
    )
    sampled_ids = top_k(candidates, ["lang"], [ticket()], settings.sample_rows, "rank")
    sample = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "semi")
    max_passages = max(settings.sample_bytes // PASSAGE_BYTES, 1)

    def get_passages(texts: list[str]) -> pa.Array:
        lists = [
            list(_sample_passages(text, max_passages))
            for text in normalise_letters(texts)
        ]
        return pa.array(lists, pa.list_(pa.binary()))

    chunked = sample.select(
        "lang", apply_to_texts(get_passages, "array<binary>", "text").alias("all")
    )
    passages = chunked.select("lang", F.posexplode("all").alias("turn", "passage"))
    deduplicated = passages.groupBy("lang", "passage").agg(F.min("turn").alias("turn"))
    selected = top_k(
        deduplicated, ["lang"], ["turn", F.xxhash64("passage")], max_passages, "rank"
    )
    samples = selected.groupBy("lang").agg(collect_in_rank_order("passage", "rank"))
    return LanguageModel({lang: b"".join(parts) for lang, parts in samples.collect()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the text alone, and its softmax probability ``score``.

    Existing columns with these names are overwritten; others are preserved. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model has no languages. Duplicate rows are each scored.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = apply_to_texts(
        lambda texts: model_bc.value.identify(texts),
        "lang_pred string, score double",
        "text",
    )
    fields = {name: F.col("score")[name] for name in ("lang_pred", "score")}
    return docs.withColumn("score", prediction).withColumns(fields)


def normalise_letters(texts: list[str]) -> list[bytes]:
    """Return each text's runs of letters as lowercase UTF-8, with one space before each run."""
    batch = TextBatch(texts)
    code_points = map_characters(batch.joined, _letter_or_space)
    is_letter = code_points != ord(" ")
    filtered = RaggedArray(code_points, batch.offsets).where(
        is_letter | np.roll(is_letter, -1)
    )
    return [
        filtered[row].tobytes().decode("utf-32-le").encode()
        for row in range(len(filtered))
    ]


def _letter_or_space(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _sample_passages(text: bytes, max_passages: int) -> Iterator[bytes]:
    starts = np.random.default_rng(len(text)).permutation(
        range(0, len(text), PASSAGE_BYTES)
    )
    return (text[start : start + PASSAGE_BYTES] for start in starts[:max_passages])


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return per-state transitions that match exactly the substrings of ``sample`` from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0

    def add_state(targets: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(targets)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
