"""Synthetic test documents."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words that are almost certainly unique, within and across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnoprstuv", k=7)) for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    words = generate_words(count, seed)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


LONG_TEXT = generate_prose(200_000, 99)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!…",
    "\0",
    "a",
    "İß ﬁ é ΣΑΣ 🔥 漢字かな 한글",
    "<s> <|endoftext|> ▁ a▁ b it's",
    "a" * 30_000,
    "the " * 5000,
    LONG_TEXT,
]
# Covers nulls in both columns, empty and very long texts, and a duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "No id here."),
    (50, "Same row."),
    (50, "Same row."),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    default_names = "row count n first locator others score digest bucket seed ticket label rank a.b"
    return docs.withColumns(
        {name: F.lit("own") for name in (*default_names.split(), *extra_names)}
    )


def read_stored_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
