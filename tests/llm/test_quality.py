"""Tests that the label model recovers known accuracies and quality scores match unseen labels."""

import numpy as np
import pytest

from shelfword.llm import queries
from shelfword.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    apply_labelling_functions,
    estimate_accuracies,
    compute_posterior,
)
from tests.llm.corpus import generate_words, generate_prose, read_stored_rows
from tests.support import to_tuples


def test_accuracies_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_posterior_favours_more_accurate_labelling_function():
    posterior = compute_posterior(
        np.array([[1, -1], [0, 0], [0, -1]]), np.array([0.9, 0.6])
    )
    assert posterior == pytest.approx([6 / 7, 0.5, 0.4])


# The low-quality texts are synthetic.
@pytest.mark.parametrize(
    ("text", "voters"),
    [
        (generate_prose(90, 1), {"reads_like_prose", "has_sentences", "is_varied"}),
        (" | ".join(generate_words(40, 1)), {"symbol_heavy", "symbols_between_words"}),
        (
            "!! ".join(generate_words(40, 1)).upper(),
            {"few_letters", "capitals", "shouts"},
        ),
        ("buy " * 40, {"stutters", "one_word_dominates", "repeats_itself"}),
        ("", {"few_letters", "too_short"}),
    ],
    ids=["prose", "menu", "shouting", "repeats", "empty"],
)
def test_expected_labelling_functions_vote_on_each_text_type(text, voters):
    assert {
        name
        for name, vote in zip(LABELLING_FUNCTIONS, apply_labelling_functions([text])[0])
        if vote
    } == voters


def test_scores_agree_with_ground_truth_labels(spark, medium_dir):
    keep_by_doc_id = dict(
        to_tuples(queries.quality_scores(spark, medium_dir).select("doc_id", "keep"))
    )
    labels = read_stored_rows(medium_dir, "labels")
    for quality in (0, 1):
        predictions = [
            keep_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert np.mean(predictions) == pytest.approx(quality, abs=0.04)
