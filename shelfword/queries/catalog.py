"""Catalog deduplication reports and approximate catalog statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfword.operators import catalog, estimates, spelling
from shelfword.queries import inputs
from shelfword.sources import tables


def dedup_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate products by category and title to produce the catalog used for indexing."""
    return catalog.deduplicate(tables.products(spark, sf_dir))


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the rows and distinct descriptions dropped by deduplication, per category."""
    return catalog.duplicate_report(tables.products(spark, sf_dir))


def sku_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find SKUs with multiple titles or categories, which count as separate products."""
    return catalog.sku_conflicts(tables.products(spark, sf_dir))


def category_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find case, whitespace or ё variants of a larger category, which split its index entry."""
    return spelling.category_spellings(inputs.load_catalog_titles(spark, sf_dir))


def title_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles indexed more than once because they differ only in case, whitespace or ё."""
    return spelling.title_variants(inputs.load_catalog_titles(spark, sf_dir))


def approx_catalog_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct products, SKUs and brands per category and overall in a single scan."""
    return estimates.estimate_catalog_counts(tables.products(spark, sf_dir))


def approx_category_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of title length, description length and price per category."""
    return estimates.estimate_category_quantiles(tables.products(spark, sf_dir))
