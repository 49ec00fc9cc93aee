"""Parquet I/O helpers and readers for the five tables in a catalog directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfword import schemas
from shelfword.execution import ensure_min_partitions
from shelfword.sources import files
from shelfword.sources.stop_lists import collect_stop_words


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    files.require_exists(spark, path, "table")
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_phrases_df(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a DataFrame from a small list of phrases, with ``query_id`` starting at 1."""
    columns = {"query_id": range(1, len(texts) + 1), "phrase": texts}
    return spark.createDataFrame(pa.table(columns), "query_id bigint, phrase string")


def products(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read the product table without deduplicating it."""
    return read_parquet(spark, f"{catalog_dir}/products.parquet", schemas.PRODUCTS)


def feed_lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read the raw lines of newly fetched shards."""
    return ensure_min_partitions(
        read_parquet(spark, f"{catalog_dir}/feed_lines.parquet", schemas.FEED_LINES)
    )


def tsv_lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read the raw lines of TSV product files."""
    return read_parquet(spark, f"{catalog_dir}/tsv_lines.parquet", schemas.TSV_LINES)


def phrases(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read the phrases that sellers submitted for recommendations."""
    return ensure_min_partitions(
        read_parquet(spark, f"{catalog_dir}/phrases.parquet", schemas.PHRASES)
    )


def stop_list(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read the catalog's raw stop word table."""
    return read_parquet(spark, f"{catalog_dir}/stop_words.parquet", schemas.STOP_WORDS)


def stop_words(spark: SparkSession, catalog_dir: str) -> tuple[str, ...]:
    """Return the catalog's distinct lowercased stop words."""
    return collect_stop_words(stop_list(spark, catalog_dir))
