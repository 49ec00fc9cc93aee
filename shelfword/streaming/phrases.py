"""Streaming jobs that score phrases against an index that is prepared once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfword.operators.placement import add_daily_demand, compute_daily_demand
from shelfword.operators.recommender import Recommender
from shelfword.operators.scoring import CategoryScorer
from shelfword.schemas import RECOMMENDATIONS
from shelfword.sources.tables import read_parquet, write_parquet
from shelfword.sources.versions import TableAppend, Version
from shelfword.streaming.runner import commit_each_batch, start


def recommend_stream(
    phrases: DataFrame, recommender: Recommender, path: str, every: str | None = None
) -> StreamingQuery:
    """Append a recommendation for each incoming phrase to the table at ``path``.

    Each batch overwrites its own partition of the table, so retries are idempotent.
    """

    def write_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(recommender.recommend(batch_df), f"{path}/batch_id={batch_id}")

    return start(phrases.writeStream.foreachBatch(write_recommendations), path, every)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read the recommendations written by ``recommend_stream``."""
    return read_parquet(spark, path, RECOMMENDATIONS).drop("batch_id")


def daily_demand_stream(
    phrases: DataFrame, scorer: CategoryScorer, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the phrase counts per day and category at ``path``.

    The counts are stored in the table rather than in watermarked window state, so a phrase counts
    towards its event date no matter how late it arrives.
    """
    scorer.require_categories()

    def update_demand(version: Version, batch_df: DataFrame) -> Version:
        return version.commit(
            {
                "demand": TableAppend(
                    compute_daily_demand(batch_df, scorer), add_daily_demand
                )
            }
        )

    return commit_each_batch(
        phrases, Version.latest(phrases.sparkSession, path), update_demand, every
    )


def read_daily_demand(spark: SparkSession, path: str) -> DataFrame:
    """Read and aggregate the phrase counts written by ``daily_demand_stream``."""
    return add_daily_demand(Version.latest(spark, path).read("demand"))
