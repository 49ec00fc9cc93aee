"""Reports on the keyword index and the catalog vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.execution import create_scratch_dir
from shelfword.operators import (
    clusters,
    estimates,
    keyword_effects,
    keywords,
    kmeans,
    related,
    spelling,
    vocabulary,
)
from shelfword.operators.lookup import Lookup
from shelfword.plans import index, refresh
from shelfword.queries import inputs
from shelfword.queries.display import join_array_columns
from shelfword.schemas import PRODUCT_KEY
from shelfword.sources import tables
from shelfword.sources.index_folder import IndexFolder


def extract_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract normalised keywords from each product's title and description."""
    return inputs.load_catalog_with_keywords(spark, sf_dir).select(
        *PRODUCT_KEY,
        "sku_id",
        F.array_join("keywords", " ").alias("text_keywords"),
        F.size("keywords").alias("keyword_count"),
    )


def category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return each category's ten most frequent keywords and its product count."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    return join_array_columns(
        index.build_category_index(products, create_scratch_dir(spark), stop_words)
    )


def merged_category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return the category index, merging names that differ in case, whitespace or ё."""
    normalised_products, spelling_counts = spelling.merge_category_variants(
        tables.products(spark, sf_dir)
    )
    stop_words = tables.stop_words(spark, sf_dir)
    keyword_index = index.build_category_index(
        normalised_products, create_scratch_dir(spark), stop_words
    )
    return spelling_counts.join(join_array_columns(keyword_index), "category")


def _join_keyword_lists(products: DataFrame, saved_index: IndexFolder) -> DataFrame:
    products = Lookup(
        join_array_columns(saved_index.read("cluster_keywords")), "cluster_id"
    ).join(products, "left")
    return Lookup(
        join_array_columns(saved_index.read("category_keywords")), "category"
    ).join(products, "left")


def build_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full index and return each product with its cluster and category keywords."""
    saved_index = IndexFolder(spark, inputs.build_and_save_index(spark, sf_dir))
    products = saved_index.read("clustered_products").select(
        *PRODUCT_KEY, "sku_id", "cluster_id"
    )
    return _join_keyword_lists(products, saved_index)


def refresh_cluster_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a full index, refresh it with the feed, and report label changes per product."""
    path = create_scratch_dir(spark)
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    index.index_products(
        products, path, stop_words, fit_centres=kmeans.fit_from_categories
    )
    old_labels = IndexFolder(spark, path).read("clustered_products")
    refresh.refresh_index(inputs.load_feed_products(spark, sf_dir), path)
    new_index = IndexFolder(spark, path)
    return _join_keyword_lists(
        clusters.detect_label_changes(old_labels, new_index.read("clustered_products")),
        new_index,
    )


def index_volume_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark index build time, throughput and silhouette on 25%, 50% and 100% of products."""
    return index.benchmark_volumes(
        tables.products(spark, sf_dir), tables.stop_words(spark, sf_dir)
    )


def refresh_category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the category index, refresh it with the feed, and return the diff."""
    path = create_scratch_dir(spark)
    stop_words = tables.stop_words(spark, sf_dir)
    old_index = refresh.refresh_category_index(
        tables.products(spark, sf_dir), path, stop_words
    )
    new_index = refresh.refresh_category_index(
        inputs.load_feed_products(spark, sf_dir), path, stop_words
    )
    return join_array_columns(keywords.diff_indexes(old_index, new_index))


def index_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the product rows dropped, deduplicated and indexed during an index build."""
    return keywords.index_summary(
        tables.products(spark, sf_dir), tables.stop_words(spark, sf_dir)
    )


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five largest indexed categories with their keywords."""
    return join_array_columns(
        keywords.get_largest_categories(inputs.compute_category_index(spark, sf_dir))
    )


def category_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and rank all keywords per category, before the top-N cutoff is applied."""
    return vocabulary.rank_word_counts(inputs.load_catalog_with_keywords(spark, sf_dir))


def keyword_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every keyword to identify stop word candidates."""
    return vocabulary.vocabulary(inputs.load_catalog_with_keywords(spark, sf_dir))


def lookalike_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find Russian keywords containing Latin homoglyphs, which prevent search matches."""
    return spelling.lookalike_keywords(inputs.load_catalog_with_keywords(spark, sf_dir))


def stemmed_category_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's top keywords, grouping inflected forms by stem."""
    return vocabulary.get_top_stemmed_keywords(
        inputs.load_catalog_with_keywords(spark, sf_dir)
    )


def distinctive_category_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's top keywords by TF-IDF weight."""
    return vocabulary.get_distinctive_keywords(
        inputs.load_catalog_with_keywords(spark, sf_dir)
    )


def category_keyword_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's most frequent keyword bigrams."""
    return vocabulary.get_top_bigrams(inputs.load_catalog_with_keywords(spark, sf_dir))


def brand_keyword_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the keyword index by category and brand, to compare competitors' keywords."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    return join_array_columns(keywords.build_brand_index(products, stop_words))


def related_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's five nearest categories by Jaccard similarity of top keywords."""
    return related.related_categories(inputs.compute_category_index(spark, sf_dir))


def title_keyword_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top category keywords missing from each product's text."""
    return join_array_columns(
        vocabulary.find_keyword_gaps(inputs.load_catalog_with_keywords(spark, sf_dir))
    )


def stop_word_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each stop word's occurrences and the top keyword lists it would enter if unfiltered."""
    products = tables.products(spark, sf_dir)
    stop_list = tables.stop_list(spark, sf_dir)
    return keyword_effects.stop_word_impact(products, stop_list)


def keyword_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare review counts and ratings for product titles with and without each top keyword."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    return keyword_effects.keyword_performance(products, stop_words)


def approx_top_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate top category keywords with sketches, for vocabularies too large to count exactly."""
    return estimates.top_keywords(inputs.load_catalog_with_keywords(spark, sf_dir))
