"""Test exact deduplication against reference SQL, across restarts and with hash collisions."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfword.llm import queries, queries_sql
from shelfword.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    read_ledger,
    resolve_duplicates,
    sha256,
    start_deduplication,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples


def test_corpus_duplicates_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(to_tuples(queries.exact_copies(spark, medium_dir)), expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text).cast("string")])
def test_state_survives_restarts_and_hash_collisions_are_not_merged(
    spark, tmp_path, digest
):
    input_dir = str(tmp_path / "in box%20")
    state_dir = str(tmp_path / "state")
    batches = [
        [(5, "a b"), (6, "cd"), (7, "a\xa0b")],
        [(1, "ab"), (9, "a\v\f b"), (2, "c\nd")],
    ]
    for rows in batches:
        create_documents_df(spark, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        query = start_deduplication(spark, input_dir, state_dir, digest=digest)
        query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert query.lastProgress.numInputRows == len(batches[-1])
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in Path(state_dir, "_checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    start_deduplication(spark, input_dir, state_dir, digest=digest).awaitTermination()

    ledger = read_ledger(spark, state_dir)
    assert (
        to_tuples(ledger.where("doc_id in (1, 9)").select("first_id", "is_copy"))
        == [(5, True)] * 2
    )
    assert sorted(row[:4] for row in to_tuples(resolve_duplicates(ledger))) == [
        (1, 9, 3, False),
        (2, 2, 2, True),
        (5, 9, 3, False),
        (6, 2, 2, False),
        (7, 7, 1, True),
        (9, 9, 3, True),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, LONG_TEXT),
        (61, LONG_TEXT + "x"),
        (None, "Same row."),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in to_tuples(deduplicated_df)],
        [*EDGE_CASE_ROWS[2:-1], rows[-2]],
    )


def test_empty_dataframe_or_directory_returns_no_rows(spark, tmp_path):
    assert to_tuples(drop_exact_duplicates(create_documents_df(spark, []))) == []
    assert to_tuples(find_exact_duplicates(spark, str(tmp_path))) == []
