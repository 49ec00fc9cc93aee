"""Input loading and preparation shared by the reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfword.execution import create_scratch_dir
from shelfword.operators import feed, keywords
from shelfword.operators.catalog import deduplicate
from shelfword.operators.features import Features, build_catalog_features
from shelfword.operators.scoring import CategoryScorer
from shelfword.plans.index import build_index
from shelfword.sources import tables
from shelfword.sources.product_table import write_product_table


def load_feed_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the accepted feed records as product rows."""
    return feed.parse_feed_products(tables.feed_lines(spark, sf_dir))


def load_catalog_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load deduplicated ``(sku_id, category, raw_title)`` rows without reading descriptions."""
    return deduplicate(tables.products(spark, sf_dir), through="sku_id")


def load_catalog_with_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the deduplicated products with their keywords."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    return keywords.build_catalog_with_keywords(products, stop_words)


def compute_category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the category index without saving it."""
    return keywords.build_keyword_index(
        load_catalog_with_keywords(spark, sf_dir), ["category"]
    )


def scorer(spark: SparkSession, sf_dir: str, places: int = 1) -> CategoryScorer:
    """Build a scorer that finds the top ``places`` indexed categories for each phrase."""
    return CategoryScorer(compute_category_index(spark, sf_dir), places=places)


def features(spark: SparkSession, sf_dir: str, keep_keywords: bool = False) -> Features:
    """Build feature vectors for the deduplicated products and fit their IDF weights."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    return build_catalog_features(products, stop_words, keep_keywords=keep_keywords)


def build_and_save_index(spark: SparkSession, sf_dir: str) -> str:
    """Write the products as a TSV table, build the index from it, and return the index path."""
    scratch_dir = create_scratch_dir(spark)
    write_product_table(tables.products(spark, sf_dir), f"{scratch_dir}/products")
    build_index(
        spark,
        f"{scratch_dir}/products",
        f"{scratch_dir}/index",
        tables.stop_words(spark, sf_dir),
    )
    return f"{scratch_dir}/index"
