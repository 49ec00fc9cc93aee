"""Tests that row-wise operators handle edge-case rows, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from shelfword.llm.chunks import resolve_tokenizer_path
from shelfword.llm.language import fit_language_model, identify_languages
from shelfword.llm.licenses import fit_license_model, scan_licenses
from shelfword.llm.main_text import extract_main_text
from shelfword.llm.quality import fit_quality_model, score_quality
from shelfword.llm.queries import COUNTING_VOCABULARY
from shelfword.llm.token_counts import count_tokens
from shelfword.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_dicts

OPERATORS = {
    "toxicity": (
        lambda docs: score_toxicity(docs, fit_toxicity_model(docs, docs)),
        {"predicted": 0},
    ),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        {"lang_pred": "und", "score": 0},
    ),
    "quality": (
        lambda docs: score_quality(docs, fit_quality_model(docs)),
        {"score": 0, "keep": False},
    ),
    "licenses": (
        lambda docs: scan_licenses(docs, fit_license_model(docs)),
        {"family": "none", "license_id": None, "probability": 0, "findings": []},
    ),
    "tokens": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(COUNTING_VOCABULARY)),
        {"n_tokens": 0},
    ),
    "html": (
        lambda docs: extract_main_text(docs.withColumn("html", docs.text)),
        {"text": ""},
    ),
}


def create_labelled_docs(spark, rows, expected_outputs):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), *expected_outputs.keys() - {"text"}
    )
    is_labelled = F.col("doc_id") % 4 > 0
    toxic = (F.col("doc_id") == 9).cast("int")
    return docs.withColumns(
        {"toxic": F.when(is_labelled, toxic), "lang": F.when(is_labelled, "xx")}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows(spark, name):
    operator, expected_for_empty_text = OPERATORS[name]
    result = operator(
        create_labelled_docs(spark, EDGE_CASE_ROWS, expected_for_empty_text)
    )
    assert len(set(result.columns)) == len(result.columns)
    rows = to_dicts(result)
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(expected_for_empty_text.items() <= row.items() for row in rows[:2])
    assert all(row["row"] == row["a.b"] == "own" for row in rows)
    assert all(row["score"] == "own" or 0 <= row["score"] <= 1 for row in rows)
    assert rows[-1] == rows[-2]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input(spark, name):
    operator, expected_for_empty_text = OPERATORS[name]
    assert (
        to_dicts(operator(create_labelled_docs(spark, [], expected_for_empty_text)))
        == []
    )
