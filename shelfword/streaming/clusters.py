"""Streaming jobs that apply a saved clustering model to feed lines or update it online."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfword.execution import materialize
from shelfword.model import ClusterModel
from shelfword.operators.catalog import deduplicate
from shelfword.operators.clusters import label_products, vectorise_products
from shelfword.operators.feed import get_accepted_records
from shelfword.operators.kmeans import VectorSet
from shelfword.sources.models import get_latest_model_version, load_model
from shelfword.sources.tables import read_parquet
from shelfword.sources.versions import TableAppend, Version
from shelfword.streaming.runner import append_to_table, commit_each_batch

DEFAULT_DECAY = 0.9

_LABELLED_SCHEMA = (
    "line_id bigint, sku_id bigint, category string, raw_title string, cluster_id int"
)
_CENTRE_UPDATES_SCHEMA = (
    "batch_id bigint, cluster_id int, product_count bigint, weight double, shift double"
)


def _get_categorised_records(lines: DataFrame) -> DataFrame:
    records = get_accepted_records(lines).where(F.col("category").isNotNull())
    return records.select("line_id", "sku_id", "category", "raw_title", "description")


def assign_clusters_stream(
    lines: DataFrame, model_path: str, path: str, every: str | None = None
) -> StreamingQuery:
    """Assign a cluster to each record that has a category and append the result to a table."""
    model = load_model(lines.sparkSession, model_path)
    labelled = label_products(_get_categorised_records(lines), model).drop(
        "squared_distance"
    )
    return append_to_table(labelled, path, every)


def read_cluster_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read the cluster assignments written by ``assign_clusters_stream``."""
    return read_parquet(spark, path, _LABELLED_SCHEMA)


def update_centres_stream(
    lines: DataFrame,
    model_path: str,
    decay: float = DEFAULT_DECAY,
    every: str | None = None,
) -> StreamingQuery:
    """Update the saved model's centres from each batch's deduplicated products.

    A centre is the weighted mean of all products assigned to it. Each non-empty batch first
    multiplies the previous weights by ``decay``: 1 keeps all history, 0 only the latest batch.
    It then commits a new model version along with a record of the centre updates.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must lie between 0 and 1")

    def update_centres(version: Version, batch_df: DataFrame) -> Version:
        model = ClusterModel.from_json(version.properties["model"])
        vectors = materialize(
            vectorise_products(deduplicate(batch_df, through="description"), model)
        )
        (batch_stats,) = VectorSet(vectors, model.idf).assign([model.centres])
        if not batch_stats.clusters_used:
            return version
        weights = decay * model.sizes + batch_stats.sizes
        learning_rates = batch_stats.sizes / np.maximum(weights, 1)
        deltas = learning_rates[:, None] * (batch_stats.means() - model.centres)
        centre_updates = {
            "batch_id": np.full(len(weights), version.properties["centres_batch_id"]),
            "cluster_id": np.arange(len(weights), dtype=np.int32),
            "product_count": batch_stats.sizes.astype(np.int64),
            "weight": weights,
            "shift": np.linalg.norm(deltas, axis=1),
        }
        history = TableAppend(
            version.spark.createDataFrame(pa.table(centre_updates)).coalesce(1)
        )
        updated_model = replace(model, centres=model.centres + deltas, sizes=weights)
        return version.commit({"moves": history}, model=updated_model.to_json())

    version = get_latest_model_version(lines.sparkSession, model_path)
    return commit_each_batch(
        _get_categorised_records(lines), version, update_centres, every, "centres_"
    )


def read_centre_updates(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the product count, updated weight and centre shift per batch and cluster."""
    version = Version.latest(spark, model_path)
    return (
        version.read("moves")
        if "moves" in version.tables
        else spark.createDataFrame([], _CENTRE_UPDATES_SCHEMA)
    )
