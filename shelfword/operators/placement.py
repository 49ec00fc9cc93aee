"""Catalog quality and seller demand reports based on category scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.config import SeoCopySettings, ScoreWeights
from shelfword.functions import text
from shelfword.operators.scoring import (
    SCORE_SCALE,
    CategoryScorer,
    score,
    best_match,
    with_match_counts,
)

SECONDS_PER_DAY = 86_400


def _titles_as_phrases(catalog: DataFrame, scorer: CategoryScorer) -> DataFrame:
    """Return titled products in indexed categories, each scored against its listed category."""
    titled = catalog.select("category", "raw_title", "sku_id").dropna(
        subset="raw_title"
    )
    joined = scorer.categories.join(titled)
    return with_match_counts(
        joined.withColumn("phrase_stems", scorer.phrase_stems("raw_title"))
    ).select(
        F.col("category").alias("listed_category"),
        F.col("raw_title").alias("phrase"),
        "sku_id",
        # Never null, but coalesce stops Catalyst from re-stemming every title for a null check.
        F.coalesce(score(scorer.weights), F.lit(0)).alias("listed_score"),
    )


def find_category_mismatches(catalog: DataFrame, scorer: CategoryScorer) -> DataFrame:
    """Find products whose title matches another category's name and scores higher there."""
    titles = _titles_as_phrases(catalog, scorer)
    best_matches = (
        scorer.matches(titles)
        .groupBy(*titles.columns)
        .agg(best_match(scorer.weights).alias("won"))
    )
    is_mismatch = (F.col("won.word_hits") > 0) & (
        F.col("won.score") > F.col("listed_score")
    )
    return best_matches.where(is_mismatch).select(
        F.col("listed_category").alias("category"),
        F.col("phrase").alias("raw_title"),
        "sku_id",
        (F.col("listed_score") / SCORE_SCALE).alias("listed_score"),
        F.col("won.category").alias("suggested_category"),
        (F.col("won.score") / SCORE_SCALE).alias("suggested_score"),
    )


def evaluate_weights(
    catalog: DataFrame, index: DataFrame, trials: Sequence[ScoreWeights]
) -> DataFrame:
    """Measure how accurately each set of weights predicts a product's category from its title.

    Titles are matched once for all trials. ``chosen`` flags the most accurate trial, with ties
    broken by the higher weights.
    """
    scorer = CategoryScorer(index, trials[0], alternatives=trials[1:])
    titles = _titles_as_phrases(catalog, scorer).select("listed_category", "phrase")
    fallback = F.lit(scorer.largest and scorer.largest.category)
    predictions = [
        F.coalesce(best_match(weights)["category"], fallback) for weights in trials
    ]
    categorized = (
        scorer.matches(titles)
        .groupBy(*titles.columns)
        .agg(F.array(*predictions).alias("choices"))
    )
    correct_flags = [
        F.get("choices", i) == F.col("listed_category") for i in range(len(trials))
    ]
    results = [
        F.struct(
            F.count_if(is_correct).alias("correct_count"),
            F.lit(weights.first_word).alias("first_weight"),
            F.lit(weights.any_word).alias("word_weight"),
            F.lit(weights.size_cap).alias("size_cap"),
        )
        for weights, is_correct in zip(trials, correct_flags)
    ]
    totals = categorized.agg(
        F.count("*").alias("title_count"), F.array(*results).alias("results")
    )
    ranked_results = F.posexplode(F.sort_array("results", asc=False)).alias(
        "position", "result"
    )
    return totals.select("title_count", ranked_results).select(
        "result.first_weight",
        "result.word_weight",
        "result.size_cap",
        "title_count",
        "result.correct_count",
        F.try_divide("result.correct_count", "title_count").alias("accuracy"),
        (F.col("position") == 0).alias("chosen"),
    )


def category_demand(phrases: DataFrame, scorer: CategoryScorer) -> DataFrame:
    """Compare the number of phrases assigned to each indexed category with its product count."""
    categorized = scorer.best(phrases.select("query_id", "phrase"))
    normalized = F.when(
        F.col("matched_by") == "words", F.array_join(text.words("phrase"), " ")
    )
    phrase_counts = categorized.groupBy("category", normalized.alias("wording")).count()
    demand = phrase_counts.groupBy("category").agg(
        F.sum("count").alias("phrase_count"),
        F.sum(F.when(F.col("wording").isNotNull(), F.col("count"))).alias(
            "matched_count"
        ),
        F.count("wording").alias("distinct_phrases"),
    )
    supply = scorer.categories.table.select("category", "product_count")
    report = supply.join(demand, "category", "left").fillna(0)
    return report.withColumn(
        "demand_per_product", F.col("matched_count") / F.col("product_count")
    )


def diff_recommendations(
    phrases: DataFrame,
    old: CategoryScorer,
    new: CategoryScorer,
    shown_keywords: int = SeoCopySettings.shown_keywords,
) -> DataFrame:
    """Return the phrases whose category or top keywords differ between two indexes."""

    def with_result(df: DataFrame, scorer: CategoryScorer, prefix: str) -> DataFrame:
        categorized = scorer.best(df).select(*df.columns, "category")
        return scorer.categories.join(categorized).select(
            *df.columns,
            F.col("category").alias(f"{prefix}_category"),
            F.slice("top_keywords", 1, shown_keywords).alias(f"{prefix}_keywords"),
        )

    results = with_result(
        with_result(phrases.select("query_id", "phrase"), old, "old"), new, "new"
    )
    category_changed = F.col("old_category") != F.col("new_category")
    keywords_changed = F.col("old_keywords") != F.col("new_keywords")
    return results.where(category_changed | keywords_changed).select(
        "query_id", "old_category", "new_category", "old_keywords", "new_keywords"
    )


def compute_daily_demand(phrases: DataFrame, scorer: CategoryScorer) -> DataFrame:
    """Count phrases per UTC day and assigned category, and those sharing no word with its name."""
    categorized = scorer.best(phrases.select("query_id", "phrase", "asked_at"))
    epoch_day = F.floor(F.unix_seconds("asked_at") / SECONDS_PER_DAY).cast("int")
    return categorized.groupBy(
        F.date_from_unix_date(epoch_day).alias("ask_date"), "category"
    ).agg(
        F.count("*").alias("phrase_count"),
        F.count_if(F.col("matched_by") != "words").alias("unmatched_count"),
    )


def add_daily_demand(counts: DataFrame) -> DataFrame:
    """Sum multiple ``compute_daily_demand`` results by date and category."""
    sums = [F.sum(name).alias(name) for name in ("phrase_count", "unmatched_count")]
    return counts.groupBy("ask_date", "category").agg(*sums)
