"""Stop word impact on top keyword lists, and product performance by keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.config import KeywordSettings
from shelfword.execution import materialize, materialize_as_parquet
from shelfword.functions import text
from shelfword.operators.catalog import deduplicate
from shelfword.operators.keywords import (
    build_keyword_index,
    build_catalog_with_keywords,
    select_top_words,
    with_keywords,
)
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import with_running_totals
from shelfword.operators.vocabulary import compute_word_usage

MIN_RATING, MAX_RATING = 1, 5
_KEYWORD_COLUMNS = ["category", "word", "word_rank"]
_COMPARISON_GROUP_COLUMNS = [*_KEYWORD_COLUMNS, "in_title"]


def stop_word_impact(
    products: DataFrame,
    stop_list: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Report each lowercased stop word's usage and how many top lists it would enter if allowed.

    Removing one ``word`` from ``stop_list`` doesn't affect other words' counts, so its rank is
    computed by comparing it with the current top keywords.
    """
    stop_word_lookup = Lookup(
        stop_list.select(F.lower("word").alias("word")).dropna().distinct(), "word"
    )
    usage = materialize(
        compute_word_usage(build_catalog_with_keywords(products, stop_words=()))
    )
    sort_key = F.struct((-F.col("occurrences")).alias("order"), "word")
    top_words = select_top_words(
        stop_word_lookup.join(usage, "anti"), ["category"], settings
    )
    keyword_lists = top_words.groupBy("category").agg(
        F.collect_list(sort_key).alias("list")
    )
    rank = (
        F.size(F.filter(F.coalesce("list", F.array()), lambda entry: entry < sort_key))
        + 1
    )
    is_top_word = (F.length("word") >= settings.min_length) & (
        rank <= settings.list_size
    )
    joined = Lookup(keyword_lists, "category").join(
        stop_word_lookup.join(usage, "semi"), "left"
    )
    ranked = joined.withColumn("rank", F.when(is_top_word, rank))
    impact = ranked.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("product_count").alias("product_count"),
        F.count("rank").alias("top_list_count"),
        F.min("rank").alias("best_rank"),
    )
    count_columns = ["occurrences", "product_count", "top_list_count"]
    return stop_word_lookup.table.join(impact, "word", "left").fillna(0, count_columns)


def keyword_performance(
    products: DataFrame,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Compare product count, median review count and mean rating with and without each top keyword.

    Keywords are matched against the title only. Negative review counts and out-of-range ratings
    are ignored.
    """
    catalog = materialize_as_parquet(
        deduplicate(products, through="feedbacks").drop("brand", "price")
    )
    keyword_index = build_keyword_index(
        with_keywords(catalog, stop_words), ["category"], settings
    )
    product_metrics = catalog.select(
        "category",
        text.split_letter_tokens("raw_title").alias("title_words"),
        F.when(F.col("feedbacks") >= 0, F.col("feedbacks")).alias("feedbacks"),
        F.when(F.col("rating").between(MIN_RATING, MAX_RATING), F.col("rating")).alias(
            "rating"
        ),
    )
    joined = Lookup(keyword_index.select("category", "top_keywords"), "category").join(
        product_metrics
    )
    in_title = F.array_contains("title_words", F.col("word"))
    exploded = joined.select(
        "*", F.posexplode("top_keywords").alias("position", "word")
    )
    exploded = exploded.withColumns(
        {"word_rank": F.col("position") + 1, "in_title": in_title}
    )
    histogram = materialize(
        exploded.groupBy(*_COMPARISON_GROUP_COLUMNS, "feedbacks").agg(
            F.count("*").alias("count"),
            F.sum("rating").alias("stars"),
            F.count("rating").alias("rated"),
        )
    )
    group_stats = histogram.groupBy(*_COMPARISON_GROUP_COLUMNS).agg(
        F.sum("count").alias("products"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
    )
    pivot_columns = [
        F.max(F.when(F.col("in_title") == in_title, F.col(measure))).alias(
            f"{measure}_{suffix}"
        )
        for measure in ("products", "median_feedbacks", "mean_rating")
        for suffix, in_title in (("with", True), ("without", False))
    ]
    pivoted = (
        group_stats.join(_compute_medians(histogram), _COMPARISON_GROUP_COLUMNS, "left")
        .groupBy(*_KEYWORD_COLUMNS)
        .agg(*pivot_columns)
    )
    return pivoted.fillna(0, ["products_with", "products_without"])


def _compute_medians(histogram: DataFrame) -> DataFrame:
    """Compute exact ``median_feedbacks`` per comparison group from a histogram of review counts."""
    non_null_bins = histogram.dropna(subset="feedbacks").select(
        *_COMPARISON_GROUP_COLUMNS, "feedbacks", "count"
    )
    size_lookup = Lookup(
        non_null_bins.groupBy(*_COMPARISON_GROUP_COLUMNS).agg(
            F.sum("count").alias("size")
        ),
        *_COMPARISON_GROUP_COLUMNS,
    )
    cumulative_counts = size_lookup.join(
        with_running_totals(
            non_null_bins, _COMPARISON_GROUP_COLUMNS, ["feedbacks"], "count"
        )
    )
    midpoint_offset = 2 * F.col("running_total") - F.col("size")
    value = F.col("feedbacks").cast("double")
    lower = F.min(F.when(midpoint_offset >= 0, value))
    upper = F.min(F.when(midpoint_offset > 0, value))
    return cumulative_counts.groupBy(*_COMPARISON_GROUP_COLUMNS).agg(
        ((lower + upper) / 2).alias("median_feedbacks")
    )
