"""Streaming jobs backfilled from the stored feed or phrases; each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from shelfword.execution import create_scratch_dir
from shelfword.plans.clustering import fit_model
from shelfword.plans.recommend import load_recommender
from shelfword.plans.refresh import read_category_index
from shelfword.queries import inputs
from shelfword.queries.display import RECOMMENDATION_COLUMNS, join_array_columns
from shelfword.sources import tables
from shelfword.streaming import clusters, feed, phrases
from shelfword.streaming.replay import StreamingJob, replay


def _replay_feed(spark: SparkSession, sf_dir: str, job: StreamingJob) -> None:
    replay(tables.feed_lines(spark, sf_dir), "line_id", job)


def _replay_phrases(spark: SparkSession, sf_dir: str, job: StreamingJob) -> None:
    replay(tables.phrases(spark, sf_dir), "query_id", job)


def _fit_and_save_model(spark: SparkSession, sf_dir: str) -> str:
    model_path = create_scratch_dir(spark)
    fit_model(inputs.features(spark, sf_dir), model_path, from_categories=True)
    return model_path


def stream_ingest_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each valid feed record exactly once as it arrives."""
    path = create_scratch_dir(spark)
    _replay_feed(spark, sf_dir, lambda lines_df: feed.ingest_stream(lines_df, path))
    feed.read_ingest_report(spark, path)
    return feed.read_ingested(spark, path)


def stream_upsert_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert out-of-order feed records, keeping the latest version of each SKU."""
    path = create_scratch_dir(spark)
    _replay_feed(spark, sf_dir, lambda lines_df: feed.upsert_stream(lines_df, path))
    return feed.read_articles(spark, path)


def stream_category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the category index from the feed, refreshing it on each micro-batch."""
    path = create_scratch_dir(spark)
    stop_words = tables.stop_words(spark, sf_dir)
    _replay_feed(
        spark,
        sf_dir,
        lambda lines_df: feed.category_index_stream(lines_df, path, stop_words),
    )
    return join_array_columns(read_category_index(spark, path))


def stream_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a recommendation for each incoming phrase from a prebuilt index."""
    path = create_scratch_dir(spark)
    recommender = load_recommender(spark, inputs.build_and_save_index(spark, sf_dir))
    _replay_phrases(
        spark,
        sf_dir,
        lambda phrases_df: phrases.recommend_stream(phrases_df, recommender, path),
    )
    return join_array_columns(
        phrases.read_recommendations(spark, path), *RECOMMENDATION_COLUMNS
    )


def stream_daily_category_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incoming phrases by event date and category, including late arrivals."""
    path = create_scratch_dir(spark)
    scorer = inputs.scorer(spark, sf_dir)
    _replay_phrases(
        spark,
        sf_dir,
        lambda phrases_df: phrases.daily_demand_stream(phrases_df, scorer, path),
    )
    return phrases.read_daily_demand(spark, path)


def stream_assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign incoming feed records to clusters using a pretrained model."""
    path = create_scratch_dir(spark)
    model_path = _fit_and_save_model(spark, sf_dir)
    _replay_feed(
        spark,
        sf_dir,
        lambda lines_df: clusters.assign_clusters_stream(lines_df, model_path, path),
    )
    return clusters.read_cluster_assignments(spark, path)


def stream_update_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a saved model's centroids per micro-batch, with decay, and report their shifts."""
    model_path = _fit_and_save_model(spark, sf_dir)
    _replay_feed(
        spark,
        sf_dir,
        lambda lines_df: clusters.update_centres_stream(lines_df, model_path),
    )
    return clusters.read_centre_updates(spark, model_path)
