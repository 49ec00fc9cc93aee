"""Versioned storage for clustering models. A failed save leaves the previous version usable."""

from pyspark.sql import SparkSession

from shelfword.errors import MissingInputError
from shelfword.model import ClusterModel
from shelfword.sources.versions import Version


def save_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Commit ``model``, including its stop words and bucket weights, as the latest version."""
    Version.latest(spark, path).commit({}, model=model.to_json())


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    return ClusterModel.from_json(
        get_latest_model_version(spark, path).properties["model"]
    )


def get_latest_model_version(spark: SparkSession, path: str) -> Version:
    """Return the latest version, whose ``model`` property holds the serialized model."""
    version = Version.latest(spark, path)
    if "model" not in version.properties:
        raise MissingInputError(f"No clustering model found at {path}")
    return version
