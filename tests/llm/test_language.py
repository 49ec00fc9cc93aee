"""Tests for cross-parsing against a reference implementation and for holdout language accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfword.errors import UnusableInputError
from shelfword.llm import queries
from shelfword.llm.language import (
    CrossParser,
    LanguageModel,
    LanguageSettings,
    fit_language_model,
    normalise_letters,
)
from tests.llm.corpus import create_documents_df, generate_prose, read_stored_rows
from tests.support import to_dicts


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counts_match_greedy_substring_search(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=800)) + b"ab" * 35
    texts = [bytes(rng.choices(b"aabbcd", k=rng.randrange(1500))) for _ in range(6)]
    texts += [b"", b"ab" * 2000, sample, sample[100:] * 3, b"zzz"]
    counts = CrossParser.of(sample).count_phrases(texts)
    assert counts.tolist() == [reference_phrase_count(text, sample) for text in texts]


def test_normalisation_lowercases_and_removes_non_letters():
    assert normalise_letters(["Où, 12 ÉTÉ!", "", "42"]) == [
        " où été".encode(),
        b"",
        b"",
    ]


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined():
    model = LanguageModel({"b": b" same", "a": b" same"})
    predictions = [
        tuple(row.values())
        for row in model.identify(["same", "12 ½ _", ""]).to_pylist()
    ]
    assert predictions == [("a", 0.5), ("und", 0), ("und", 0)]
    assert LanguageModel({}).identify(["text"]).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_fit_enforces_sample_size_and_language_limits(spark):
    docs = create_documents_df(spark, [(n, generate_prose(500, n)) for n in range(20)])
    docs = docs.withColumn(
        "lang", F.when(F.col("doc_id") > 0, "common").otherwise("rare")
    )
    samples = fit_language_model(docs, LanguageSettings(sample_bytes=1024)).samples
    assert samples.keys() == {"common", "rare"}
    assert all(800 < len(sample) <= 1024 for sample in samples.values())
    with pytest.raises(UnusableInputError, match="max_languages"):
        fit_language_model(docs, LanguageSettings(max_languages=1))


def test_holdout_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(medium_dir, "documents")
    }
    rows = to_dicts(queries.document_languages(spark, medium_dir))
    assert len(rows) == len(labels)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.98
    )
