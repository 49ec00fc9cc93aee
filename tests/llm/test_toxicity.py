"""Tests that the toxicity model learns abusive words from labels. The insults are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfword.llm import queries
from shelfword.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    build_subword_bags,
)
from shelfword.llm.training import softmax
from tests.llm.corpus import create_documents_df, generate_prose, read_stored_rows
from tests.support import to_dicts, to_tuples

INSULTS = ["blockheaded", "nincompoop", "dunderhead"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(60, n) + f" {INSULTS[n % 3]}" * 3 * (n % 5 == 0))
        for n in range(400)
    ]
    docs = create_documents_df(spark, rows)
    return fit_toxicity_model(
        docs, docs.withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    )


def test_detects_unseen_misspellings_of_toxic_words(model):
    clean_text = generate_prose(60, 1000)
    texts = [
        f"{clean_text} {f'{word} ' * 4}"
        for word in ("blockheadded", "NINCOMPOOOP", "dunnderhead")
    ]
    assert model.scores([clean_text])[0] < 0.1 and model.scores(texts).min() > 0.5


def test_score_matches_softmax_of_projected_mean_embedding(model):
    texts = [generate_prose(20, 1) + " nincompoop", ""]
    mean_embeddings = build_subword_bags(texts, model.vocabulary).times(
        model.embeddings
    )
    assert model.scores(texts) == pytest.approx(
        softmax(mean_embeddings @ model.output + model.bias)[:, 1]
    )


def test_long_text_is_scored_in_full_and_independently_of_batch(model):
    texts = ["dunderhead", generate_prose(40_000, 2) + " nincompoop" * 3000, "fine"]
    assert model.scores(texts)[1] > 0.5
    assert np.allclose(model.scores(texts), [model.scores([text])[0] for text in texts])


def test_only_toxic_rows_are_dropped(spark, model):
    rows = [
        (1, generate_prose(30, 1)),
        (2, None),
        (None, "hello"),
        (3, "you nincompoop " * 5),
    ]
    assert to_tuples(drop_toxic(create_documents_df(spark, rows), model)) == rows[:3]


@pytest.mark.parametrize("toxic", [0, None])
def test_predicts_non_toxic_without_positive_labels(spark, toxic):
    docs = create_documents_df(spark, [(1, "nincompoop")]).withColumn(
        "toxic", F.lit(toxic).cast("int")
    )
    assert score_toxicity(docs, fit_toxicity_model(docs, docs)).first().predicted == 0


def test_holdout_f1_is_high_without_label_leakage(spark, large_dir, tmp_path):
    scored = {
        row["doc_id"]: row
        for row in to_dicts(queries.toxicity_scores(spark, large_dir))
    }
    labels = read_stored_rows(large_dir, "labels")
    holdout_labels = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    pairs = np.array(
        [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in holdout_labels]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() > 0.9

    for row in holdout_labels:
        row["toxic"] ^= 1
    schema = pq.read_schema(f"{large_dir}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    rescored = to_dicts(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        row["score"] == pytest.approx(scored[row["doc_id"]]["score"])
        for row in rescored
    )
