"""Category and SEO copy recommendations for search phrases, and related catalog reports."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.config import ScoreWeights
from shelfword.execution import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    materialize_as_parquet,
)
from shelfword.functions import text
from shelfword.operators import keywords, placement, title_search, typos
from shelfword.operators.lookup import Lookup
from shelfword.operators.recommender import Recommender, generate_catalog_seo_copy
from shelfword.operators.scoring import CategoryScorer
from shelfword.plans.evaluation import evaluate_recommender
from shelfword.plans.full_run import WorkFolder, run_all
from shelfword.plans.index import build_category_index
from shelfword.plans.recommend import recommend
from shelfword.queries import inputs
from shelfword.queries.display import RECOMMENDATION_COLUMNS, join_array_columns
from shelfword.schemas import RECOMMENDATIONS
from shelfword.sources import tables
from shelfword.sources.shards import write_shards


def _load_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.phrases(spark, sf_dir).select("query_id", "phrase")


def _load_title_words(
    categorized_df: DataFrame, sf_dir: str, *detail_columns: str
) -> DataFrame:
    """Materialize the product title words for the categories in ``categorized_df``.

    Deduplication is unnecessary: the first row matching a word is the one it would retain.
    """
    category_lookup = Lookup(categorized_df.select("category").distinct(), "category")
    products = title_search.in_categories(
        tables.products(categorized_df.sparkSession, sf_dir), category_lookup
    )
    return materialize_as_parquet(title_search.title_words(products, detail_columns))


def recommend_seo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an index and recommend a category, cluster, keywords and SEO copy for each phrase."""
    recommendations = recommend(
        _load_phrases(spark, sf_dir), inputs.build_and_save_index(spark, sf_dir)
    )
    return join_array_columns(recommendations, *RECOMMENDATION_COLUMNS)


def recommend_without_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend a title and description for each phrase using only the category index."""
    path = create_scratch_dir(spark)
    build_category_index(
        tables.products(spark, sf_dir), path, tables.stop_words(spark, sf_dir)
    )
    seo_columns = ("candidates", "adjective", "seo_title", "seo_description")
    recommendations = recommend(_load_phrases(spark, sf_dir), path)
    return join_array_columns(
        recommendations, "query_id", "category", "product_count", *seo_columns
    )


def feed_to_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline, from compressed shards through indexing to recommendations."""
    shards_path = f"{create_scratch_dir(spark)}/shards"
    work_folder = WorkFolder(create_scratch_dir(spark))
    write_shards(tables.feed_lines(spark, sf_dir), shards_path)
    run_all(
        shards_path,
        _load_phrases(spark, sf_dir),
        tables.stop_words(spark, sf_dir),
        work_folder,
    )
    recommendations = tables.read_parquet(
        spark, work_folder.recommendations, RECOMMENDATIONS
    )
    return join_array_columns(recommendations, *RECOMMENDATION_COLUMNS)


def phrase_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each phrase into lowercase words and their stems."""
    words = F.posexplode(text.words("phrase")).alias("position", "word")
    return (
        _load_phrases(spark, sf_dir)
        .select("query_id", words)
        .select("query_id", (F.col("position") + 1).alias("word_no"), "word")
        .withColumn("stem", text.stem(F.col("word")))
    )


def best_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best category for each phrase, with its score and match type."""
    return (
        inputs.scorer(spark, sf_dir).best(_load_phrases(spark, sf_dir)).drop("phrase")
    )


def category_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-scoring categories for each phrase."""
    return score_breakdown(spark, sf_dir).select(
        "query_id", "place", "category", "score"
    )


def score_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the score components of each suggested category, to explain unexpected rankings."""
    scorer = inputs.scorer(spark, sf_dir, places=5)
    return scorer.suggestions(_load_phrases(spark, sf_dir)).drop("phrase")


def title_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each phrase by title to the product that determines its cluster."""
    categorized_df = materialize(
        inputs.scorer(spark, sf_dir).best(_load_phrases(spark, sf_dir))
    )
    title_words = _load_title_words(categorized_df, sf_dir, "sku_id", "raw_title")
    return title_search.match_titles(categorized_df, title_words).select(
        "query_id", "category", "matched_word", "product.sku_id", "product.raw_title"
    )


def correct_phrase_spelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct typos using the catalog vocabulary and report each phrase's old and new category."""
    phrases = _load_phrases(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    catalog_df = materialize_as_parquet(
        keywords.build_catalog_with_keywords(tables.products(spark, sf_dir), stop_words)
    )
    scorer = CategoryScorer(keywords.build_keyword_index(catalog_df, ["category"]))
    corrected_df = typos.correct_phrases(
        phrases, catalog_df, scorer.categories.table, stop_words
    )
    before_df = scorer.best(phrases).select(
        "query_id", F.col("category").alias("old_category")
    )
    after_df = scorer.best(corrected_df.withColumn("phrase", F.col("corrected_phrase")))
    joined_df = after_df.join(before_df, "query_id")
    return joined_df.select(
        *corrected_df.columns, "old_category", "category", "matched_by"
    )


def evaluate_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate category accuracy, cluster accuracy and keyword relevance on held-out titles."""
    return evaluate_recommender(
        tables.products(spark, sf_dir), tables.stop_words(spark, sf_dir)
    )


def sample_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the randomly sampled title keywords for each phrase, with their positions."""
    recommendations = Recommender(inputs.scorer(spark, sf_dir)).recommend(
        _load_phrases(spark, sf_dir)
    )
    sampled_df = recommendations.select(
        "*", F.posexplode_outer("picks").alias("place", "word")
    )
    return sampled_df.select(
        "query_id", (F.col("place") + 1).alias("pick_no"), "category", "word"
    )


def catalog_seo_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an SEO title and description for every product."""
    seo_copy_df = generate_catalog_seo_copy(
        inputs.load_catalog_titles(spark, sf_dir),
        inputs.compute_category_index(spark, sf_dir),
    )
    return join_array_columns(
        tables.write_parquet(seo_copy_df, f"{create_scratch_dir(spark)}/catalog_copy")
    )


def category_mismatch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products whose title matches another category better than their listed one."""
    scorer = inputs.scorer(spark, sf_dir)
    return placement.find_category_mismatches(
        inputs.load_catalog_titles(spark, sf_dir), scorer
    )


def tune_score_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search eight sets of score weights, measuring accuracy on the catalog titles."""
    weight_grid = [
        ScoreWeights(*weights) for weights in product((0, 10), (1, 3), (0, 5))
    ]
    index = inputs.compute_category_index(spark, sf_dir)
    return placement.evaluate_weights(
        inputs.load_catalog_titles(spark, sf_dir), index, weight_grid
    )


def category_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each category's query volume with its product count."""
    return placement.category_demand(
        _load_phrases(spark, sf_dir), inputs.scorer(spark, sf_dir)
    )


def missing_search_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find seller search terms that appear in no product title of the matched category."""
    categorized_df = inputs.scorer(spark, sf_dir).best(_load_phrases(spark, sf_dir))
    matched_df = materialize(
        categorized_df.where(F.col("matched_by") == "words").select(
            "category", "phrase"
        )
    )
    title_words = _load_title_words(matched_df, sf_dir, "sku_id")
    return title_search.missing_words(matched_df, title_words)


def recommendation_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find phrases whose category or top keywords would change if the feed were indexed."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    feed_products = inputs.load_feed_products(spark, sf_dir)
    old_index, new_index = keywords.build_old_and_new_indexes(
        products, feed_products, stop_words
    )
    old_scorer, new_scorer = run_concurrently(
        spark, lambda: CategoryScorer(old_index), lambda: CategoryScorer(new_index)
    )
    return join_array_columns(
        placement.diff_recommendations(
            _load_phrases(spark, sf_dir), old_scorer, new_scorer
        )
    )
