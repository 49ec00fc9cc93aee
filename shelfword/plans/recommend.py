"""Generate recommendations from a saved index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.config import SeoCopySettings, ScoreWeights
from shelfword.execution import run_concurrently
from shelfword.operators.recommender import ClusterFinder, Recommender
from shelfword.operators.scoring import CategoryScorer
from shelfword.sources.index_folder import IndexFolder
from shelfword.sources.tables import create_phrases_df


def _build_cluster_finder(
    index: IndexFolder, categories: Sequence[str] | None = None
) -> ClusterFinder | None:
    """Return a finder for ``categories`` (default: all), or None without clustered products."""
    clustered = index.read_if_present("clustered_products")
    if clustered is None:
        return None
    if categories is not None:
        clustered = clustered.where(F.col("category").isin(*categories))
    title_words = (
        index.version.read("title_words")
        if "title_words" in index.version.tables
        else None
    )
    return ClusterFinder(
        clustered, index.read_if_present("cluster_keywords"), title_words
    )


def load_recommender(
    spark: SparkSession,
    index_path: str,
    weights: ScoreWeights = ScoreWeights(),
    settings: SeoCopySettings = SeoCopySettings(),
) -> Recommender:
    """Load a recommender from a snapshot of the index. Later index updates don't affect it."""
    index = IndexFolder(spark, index_path)
    categories = index.read("category_keywords")
    scorer, cluster_finder = run_concurrently(
        spark,
        lambda: CategoryScorer(categories, weights),
        lambda: _build_cluster_finder(index),
    )
    return Recommender(scorer, cluster_finder, settings)


def recommend(phrases: DataFrame, index_path: str) -> DataFrame:
    """Return recommendations for ``(query_id, phrase)`` rows from a saved index without fitting."""
    return load_recommender(phrases.sparkSession, index_path).recommend(phrases)


def recommend_for_texts(
    spark: SparkSession, texts: Sequence[str], index_path: str
) -> DataFrame:
    """Like ``recommend`` for a few ad hoc phrases, reading only products in matched categories."""
    index = IndexFolder(spark, index_path)
    scorer = CategoryScorer(index.read("category_keywords"))
    phrases = create_phrases_df(spark, texts)
    categories = [row.category for row in scorer.best(phrases).collect()]
    return Recommender(scorer, _build_cluster_finder(index, categories)).recommend(
        phrases
    )
