"""Vocabulary statistics for a catalog with a ``keywords`` column, beyond the top-keyword lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings, KeywordSettings
from shelfword.execution import materialize
from shelfword.functions import text
from shelfword.functions.arrays import append_null
from shelfword.operators.keywords import (
    count_words,
    build_keyword_index,
    select_top_words,
)
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import most_frequent, with_row_numbers, top_k


def compute_word_usage(tokenized: DataFrame) -> DataFrame:
    """Return ``(category, word, occurrences, product_count)``; a null word counts all products.

    Each product's distinct words are appended to its full word list, so both counts are simple
    sums and no per-product shuffle is needed.
    """
    combined_words = append_null(F.concat("keywords", F.array_distinct("keywords")))
    word_arrays = tokenized.select(
        "category", F.size("keywords").alias("size"), combined_words.alias("words")
    )
    words = word_arrays.select(
        "category", "size", F.posexplode_outer("words").alias("position", "word")
    )
    is_occurrence = F.col("position") < F.col("size")
    return words.groupBy("category", "word").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("product_count"),
    )


def _compute_usage_and_catalog_size(tokenized: DataFrame) -> tuple[DataFrame, int]:
    usage = materialize(compute_word_usage(tokenized))
    is_word = F.col("word").isNotNull()
    catalog_size = usage.where(~is_word).agg(F.sum("product_count")).first()[0]
    return usage.where(is_word), catalog_size or 0


def _inverse_doc_frequency(
    product_count: Column, catalog_size: int, min_doc_freq: int
) -> Column:
    idf = F.log((catalog_size + 1) / (product_count + 1))
    return F.when(product_count >= min_doc_freq, idf).otherwise(0.0)


def _filter_by_min_length(counts: DataFrame, settings: KeywordSettings) -> DataFrame:
    return counts.where(F.length("word") >= settings.min_length)


def rank_word_counts(
    tokenized: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Rank all words that meet the minimum length by occurrences within each category."""
    usage = _filter_by_min_length(compute_word_usage(tokenized), settings)
    ranked = with_row_numbers(
        usage, ["category"], [F.desc("occurrences"), "word"], "word_rank"
    )
    return ranked.withColumn("word_rank", F.col("word_rank").cast("int"))


def vocabulary(
    tokenized: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
    min_doc_freq: int = ClusterSettings.min_doc_freq,
) -> DataFrame:
    """Return each keyword's usage counts, IDF, main category and number of top-list appearances."""
    usage, catalog_size = _compute_usage_and_catalog_size(tokenized)
    top_words = select_top_words(usage, ["category"], settings)
    top_list_counts = top_words.groupBy("word").agg(
        F.count("*").alias("top_list_count")
    )
    word_stats = usage.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("product_count").alias("product_count"),
        F.count("*").alias("category_count"),
        most_frequent("category", "occurrences").alias("main_category"),
    )
    profile = word_stats.join(top_list_counts, "word", "left").fillna(
        {"top_list_count": 0}
    )
    return profile.withColumn(
        "idf",
        _inverse_doc_frequency(F.col("product_count"), catalog_size, min_doc_freq),
    )


def get_top_stemmed_keywords(
    tokenized: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Return the most frequent stems per category, each with its most frequent word form."""
    counts = count_words(tokenized, ["category"], settings).where(
        F.col("word").isNotNull()
    )
    stem_counts = counts.groupBy(
        "category", text.stem(F.col("word")).alias("stem")
    ).agg(
        most_frequent("word", "occurrences").alias("word"),
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("form_count"),
    )
    order = [F.desc("occurrences"), "stem"]
    top_stems = top_k(stem_counts, ["category"], order, settings.list_size, "stem_rank")
    return top_stems.select(
        "category", "stem", "stem_rank", "word", "occurrences", "form_count"
    )


def get_distinctive_keywords(
    tokenized: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
    min_doc_freq: int = ClusterSettings.min_doc_freq,
) -> DataFrame:
    """Return each category's top words by TF-IDF (category occurrences times catalog-wide IDF)."""
    usage, catalog_size = _compute_usage_and_catalog_size(tokenized)
    usage = _filter_by_min_length(usage, settings)
    idf = _inverse_doc_frequency(
        F.sum("product_count"), catalog_size, min_doc_freq
    ).alias("rarity")
    idf_by_word = usage.groupBy("word").agg(idf).where(F.col("rarity") > 0)
    tf_idf = F.col("occurrences") * F.col("rarity")
    weighted = Lookup(idf_by_word, "word").join(usage).withColumn("weight", tf_idf)
    order = [F.desc("weight"), "word"]
    top_words = top_k(weighted, ["category"], order, settings.list_size, "word_rank")
    return top_words.select("category", "word", "word_rank", "occurrences", "weight")


def get_top_bigrams(
    tokenized: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Return each category's most frequent bigrams, skipping those with short or repeated words."""
    next_words = F.slice("keywords", 2, F.size("keywords"))
    bigrams = F.inline(F.arrays_zip("keywords", next_words)).alias("first", "second")
    meets_min_length = (
        F.least(F.length("first"), F.length("second")) >= settings.min_length
    )
    counts = (
        tokenized.select("category", bigrams)
        .where((F.col("first") != F.col("second")) & meets_min_length)
        .groupBy("category", F.concat_ws(" ", "first", "second").alias("word_pair"))
        .agg(F.count("*").alias("occurrences"))
    )
    order = [F.desc("occurrences"), "word_pair"]
    top_bigrams = top_k(counts, ["category"], order, settings.list_size, "pair_rank")
    return top_bigrams.select("category", "word_pair", "pair_rank", "occurrences")


def find_keyword_gaps(
    tokenized: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Return the top category keywords missing from each product's title and from its full text."""
    tokenized = materialize(tokenized)
    keyword_lists = build_keyword_index(tokenized, ["category"], settings).select(
        "category", "top_keywords"
    )
    title_words = text.split_letter_tokens("raw_title")
    gaps = Lookup(keyword_lists, "category").join(tokenized)
    gaps = gaps.withColumn(
        "missing_in_title", F.array_except("top_keywords", title_words)
    )
    title_match_count = F.size("top_keywords") - F.size("missing_in_title")
    return gaps.select(
        "category",
        "raw_title",
        "sku_id",
        "missing_in_title",
        F.array_except("top_keywords", "keywords").alias("missing_everywhere"),
        (title_match_count / F.size("top_keywords")).alias("title_coverage"),
    )
