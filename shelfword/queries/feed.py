"""Reports on product ingestion from JSON feed shards and TSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfword.execution import create_scratch_dir
from shelfword.operators import feed, tsv
from shelfword.plans import ingest, upsert
from shelfword.schemas import PRODUCT_COLUMNS
from shelfword.sources import tables
from shelfword.sources.line_files import export_lines, read_lines, with_exported_names
from shelfword.sources.product_table import read_product_table, write_product_table
from shelfword.sources.shards import write_shards


def ingest_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feed as zstd shards, ingest them, and return the resulting product table."""
    scratch_dir = create_scratch_dir(spark)
    write_shards(tables.feed_lines(spark, sf_dir), f"{scratch_dir}/shards")
    ingest.ingest(spark, f"{scratch_dir}/shards", f"{scratch_dir}/products")
    return read_product_table(spark, f"{scratch_dir}/products")


def ingest_first_records(
    spark: SparkSession, sf_dir: str, limit: int = 100
) -> DataFrame:
    """Ingest the first ``limit`` accepted records of each shard as a trial load."""
    table_path = f"{create_scratch_dir(spark)}/products"
    ingested, _ = ingest.ingest_first_records(
        tables.feed_lines(spark, sf_dir), table_path, limit
    )
    return ingested.select("line_id", "shard", *PRODUCT_COLUMNS)


def append_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed records to the TSV product table and return the updated table."""
    table_path = f"{create_scratch_dir(spark)}/products"
    write_product_table(tables.products(spark, sf_dir), table_path)
    ingest.ingest_lines(tables.feed_lines(spark, sf_dir), table_path, append=True)
    return read_product_table(spark, table_path)


def upsert_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the product table on ``sku_id`` and return the updated table."""
    table_path = f"{create_scratch_dir(spark)}/products"
    upsert.store_products(tables.products(spark, sf_dir), table_path)
    upsert.merge_feed(tables.feed_lines(spark, sf_dir), table_path)
    return upsert.read_products(spark, table_path)


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected feed lines and return them with their rejection reasons."""
    path = f"{create_scratch_dir(spark)}/quarantine"
    return ingest.quarantine(tables.feed_lines(spark, sf_dir), path)


def shard_ingest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted lines and new products per shard."""
    return feed.build_shard_report(tables.feed_lines(spark, sf_dir))


def feed_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in each shard to detect schema drift."""
    return feed.profile_json_keys(tables.feed_lines(spark, sf_dir))


def load_product_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recreate the TSV files from ``tsv_lines`` and parse them into typed product rows."""
    lines = tables.tsv_lines(spark, sf_dir)
    export_dir = f"{create_scratch_dir(spark)}/files"
    export_lines(lines, "file_name", export_dir)
    products = tsv.parse_product_lines(read_lines(spark, export_dir, "product files"))
    return with_exported_names(products, lines)


def infer_tsv_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each TSV file's column types and count non-numeric values that force a string type."""
    return tsv.infer_column_types(tables.tsv_lines(spark, sf_dir))
