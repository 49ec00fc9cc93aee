"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfword import schemas

TABLE_SCHEMAS = {
    "products": schemas.PRODUCTS,
    "feed_lines": schemas.FEED_LINES,
    "tsv_lines": schemas.TSV_LINES,
    "phrases": schemas.PHRASES,
    "stop_words": schemas.STOP_WORDS,
}


def create_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named catalog table in Arrow, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_feed_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_df(
        spark, "feed_lines", [(n, "shard", None, line) for n, line in enumerate(lines)]
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every catalog table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_shard(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        zstandard.compress("".join(f"{line}\n" for line in lines).encode())
    )
    return str(path)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def to_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
        return non_floats, [f"{value + 0.0:.6e}" for value in floats]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def simulate_executor_loss_after_each_step(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, **extra_steps: type
) -> None:
    """Discard all shuffle output and cached blocks after each ``checkpoint`` or ``toArrow`` call.

    ``extra_steps`` maps the names of additional methods to patch to their classes.
    """
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()

    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    steps = {"checkpoint": ClassicFrame, "toArrow": ClassicFrame, **extra_steps}
    for method_name, cls in steps.items():
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
