"""Detect and merge spelling variants that the index would treat as distinct values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.functions import text
from shelfword.operators.catalog import deduplicate
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import most_frequent

# Latin homoglyphs (in upper or lower case) and the Cyrillic letters they map to.
LATIN_LOOKALIKES = "abcehkmoptxy"
CYRILLIC_ORIGINALS = "авсенкмортху"


def normalize_spelling(col_name: str) -> Column:
    """Lowercase the text, collapse whitespace and replace ё with е."""
    return F.translate(F.array_join(text.words(col_name), " "), "ё", "е")


def _with_canonical_spellings(catalog: DataFrame) -> DataFrame:
    """Map each category to its most common spelling, with product counts for both."""
    counts = catalog.groupBy("category").agg(F.count("*").alias("product_count"))
    counts = materialize(counts.withColumn("plain", normalize_spelling("category")))
    canonical = counts.groupBy("plain").agg(
        most_frequent("category", "product_count").alias("main_category"),
        F.max("product_count").alias("main_product_count"),
    )
    return Lookup(canonical, "plain").join(counts).drop("plain")


def category_spellings(catalog: DataFrame) -> DataFrame:
    """Return categories that are spelling variants of a larger ``main_category``."""
    return _with_canonical_spellings(catalog).where(
        F.col("category") != F.col("main_category")
    )


def merge_category_variants(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return categorised rows with canonical category names, and ``spelling_count`` per name."""
    spellings = _with_canonical_spellings(deduplicate(products, through="sku_id"))
    canonical_lookup = Lookup(spellings.select("category", "main_category"), "category")
    normalized = canonical_lookup.join(products).withColumn(
        "category", F.col("main_category")
    )
    groups = canonical_lookup.table.groupBy(F.col("main_category").alias("category"))
    return normalized.drop("main_category"), groups.agg(
        F.count("*").alias("spelling_count")
    )


def title_variants(catalog: DataFrame) -> DataFrame:
    """Return titles that still have multiple spellings within a category after deduplication."""
    titled_products = catalog.where(F.col("raw_title").isNotNull())
    variant_counts = titled_products.groupBy(
        "category", normalize_spelling("raw_title").alias("plain_title")
    ).agg(F.count("*").alias("variant_count"), F.min("sku_id").alias("first_sku_id"))
    return variant_counts.where(F.col("variant_count") > 1)


def lookalike_keywords(tokenized: DataFrame) -> DataFrame:
    """Return Russian keywords containing Latin homoglyphs, with their all-Cyrillic spellings."""
    words = tokenized.select(F.explode_outer("keywords").alias("word"))
    counts = materialize(words.groupBy("word").agg(F.count("*").alias("occurrences")))
    word = F.col("word")
    repaired = F.translate(word, LATIN_LOOKALIKES, CYRILLIC_ORIGINALS)
    has_homoglyphs = (
        word.rlike("[а-яё]") & (word != repaired) & ~repaired.rlike("[^а-яё]")
    )
    repaired_counts = counts.toDF("repaired_word", "repaired_occurrences")
    return (
        counts.where(has_homoglyphs)
        .withColumn("repaired_word", repaired)
        .join(repaired_counts, "repaired_word", "left")
        .fillna({"repaired_occurrences": 0})
        .select(*counts.columns, *repaired_counts.columns)
    )
