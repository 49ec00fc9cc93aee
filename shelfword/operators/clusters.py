"""Cluster assignment with a fitted model, and cluster and category cohesion reports."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings, KeywordSettings
from shelfword.execution import materialize
from shelfword.functions.arrays import array_sum, evaluate_once, sum_of_squares
from shelfword.functions.vectors import (
    find_most_similar_centroid,
    find_nearest_centroid,
)
from shelfword.model import ClusterModel
from shelfword.operators.features import (
    VECTOR_COLUMNS,
    Features,
    get_bucket_value,
    aggregate_vectors,
    with_term_counts,
)
from shelfword.operators.keywords import (
    add_keywords,
    build_cluster_index,
    with_keywords,
)
from shelfword.operators.kmeans import fit_many
from shelfword.operators.lookup import Lookup, join_null_safe
from shelfword.operators.ranking import most_frequent, top_k
from shelfword.schemas import PRODUCT_KEY


def label_vectors(vectors: DataFrame, model: ClusterModel) -> DataFrame:
    """Replace each vector with its nearest centroid's ``cluster_id`` and ``squared_distance``."""
    passthrough_columns = vectors.drop(*VECTOR_COLUMNS).columns
    labelled = vectors.withColumn(
        "_nearest", find_nearest_centroid(model.centres, model.idf)
    )
    return labelled.select(*passthrough_columns, "_nearest.*")


def vectorise_products(products: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the products with term count vectors in the model's feature space."""
    tokenised = with_keywords(products, model.stop_words)
    return with_term_counts(tokenised, len(model.idf)).drop("keywords")


def label_products(products: DataFrame, model: ClusterModel) -> DataFrame:
    """Assign clusters by title and description. Requires no shuffle and supports streaming."""
    return label_vectors(vectorise_products(products, model), model)


def label_phrases(phrases: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the ``cluster_id`` and cosine ``similarity`` of each phrase's most similar centroid.

    Phrases are far shorter than product texts, so cosine similarity is more informative than
    Euclidean distance.
    """
    vectors = with_term_counts(
        add_keywords(phrases, "phrase", model.stop_words), len(model.idf)
    )
    labelled = vectors.withColumn(
        "_similar", find_most_similar_centroid(model.centres, model.idf)
    )
    return labelled.select(*phrases.columns, "_similar.*")


def detect_label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new cluster assignments with a ``status`` of ``new``, ``same`` or ``changed``."""
    values = F.struct("sku_id", "cluster_id")
    joined = join_null_safe(
        new, old.select(*PRODUCT_KEY, values.alias("old")), PRODUCT_KEY, "left"
    )
    status = F.when(F.isnull("old"), "new").when(F.col("old") == values, "same")
    with_status = joined.withColumn("status", status.otherwise("changed"))
    return with_status.select(*PRODUCT_KEY, "sku_id", "cluster_id", "status")


def build_centroid_table(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Return the model's centroids in long format, with one row per cluster and bucket."""
    cluster_ids, buckets = np.indices(model.centres.shape, np.int32).reshape(2, -1)
    columns = {
        "cluster_id": cluster_ids,
        "bucket": buckets,
        "coordinate": model.centres.ravel(),
        "product_count": model.sizes.astype(np.int64)[cluster_ids],
    }
    return spark.createDataFrame(pa.table(columns))


def get_dominant_clusters(clustered: DataFrame) -> DataFrame:
    """Return the most frequent ``cluster_id`` per ``category``, breaking ties by lowest ID."""
    counts = (
        clustered.dropna(subset="cluster_id").groupBy("category", "cluster_id").count()
    )
    return counts.groupBy("category").agg(
        most_frequent("cluster_id", "count").alias("cluster_id")
    )


def compute_cluster_distribution(clustered: DataFrame) -> DataFrame:
    """Compute each category's product distribution across clusters and flag the modal cluster."""
    counts = clustered.groupBy("category", "cluster_id").agg(
        F.count("*").alias("product_count")
    )
    # After aggregation, each window partition has at most one row per cluster.
    category_window = Window.partitionBy("category")
    total = F.sum("product_count").over(category_window)
    rank = F.row_number().over(
        category_window.orderBy(F.desc("product_count"), "cluster_id")
    )
    return counts.withColumns(
        {
            "category_total": total,
            "share": F.col("product_count") / total,
            "is_modal": rank == 1,
        }
    )


def profile_clusters(
    labelled: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Compute each cluster's size, cohesion, main category and keywords from tokenised products."""
    labelled = materialize(labelled.drop("sku_id", "raw_title"))
    category_stats = labelled.groupBy("cluster_id", "category").agg(
        F.count("*").alias("products"), F.sum("squared_distance").alias("cost")
    )
    cluster_size = F.sum("products")
    profiles = category_stats.groupBy("cluster_id").agg(
        cluster_size.alias("product_count"),
        F.count("*").alias("category_count"),
        most_frequent("category", "products").alias("main_category"),
        (F.max("products") / cluster_size).alias("main_share"),
        (F.sum("cost") / cluster_size).alias("mean_squared_distance"),
    )
    return profiles.join(build_cluster_index(labelled, settings), "cluster_id", "left")


def adjusted_rand_index(labelled: DataFrame, column_a: str, column_b: str) -> float:
    """Compute the adjusted Rand index of two cluster label columns; 1 means perfect agreement.

    Row pairs are counted from the ``k * k`` contingency table of the labels.
    """
    contingency_table = labelled.groupBy(column_a, column_b).count().collect()
    sizes_a, sizes_b = Counter(), Counter()
    for label_a, label_b, count in contingency_table:
        sizes_a[label_a] += count
        sizes_b[label_b] += count
    shared_pairs = sum(comb(count, 2) for _, _, count in contingency_table)
    pairs_a = sum(comb(size, 2) for size in sizes_a.values())
    pairs_b = sum(comb(size, 2) for size in sizes_b.values())
    total_pairs = comb(sizes_a.total(), 2)
    denominator = total_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b
    return (
        2 * (total_pairs * shared_pairs - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )


def compare_seeds(
    features: Features,
    seeds: tuple[int, int],
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Fit both seeds and return ``cluster_a``, ``cluster_b`` and the overall ``adjusted_rand``."""
    fits = fit_many(
        features, [(settings.k, seed) for seed in seeds], settings.max_iterations
    )
    labels = [
        find_nearest_centroid(fitted.centres, features.idf)["cluster_id"].alias(name)
        for name, fitted in zip(("cluster_a", "cluster_b"), fits)
    ]
    labelled = materialize(features.vectors.select(*PRODUCT_KEY, *labels))
    adjusted_rand = adjusted_rand_index(labelled, "cluster_a", "cluster_b")
    return labelled.withColumn("adjusted_rand", F.lit(adjusted_rand))


def category_outliers(
    vectors: DataFrame, idf: np.ndarray, max_outliers: int = 3, min_products: int = 10
) -> DataFrame:
    """Return the products with the lowest cosine ``similarity`` to their category's mean vector."""
    weights = F.zip_with(
        *VECTOR_COLUMNS, lambda bucket, count: count * get_bucket_value(idf, bucket)
    )
    norm = F.sqrt(sum_of_squares("weights"))

    def to_dense(weight_map: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(len(idf) - 1)), lambda bucket: weight_map[bucket]
        )

    # Cosine similarity is scale-invariant, so the vector sum can be used instead of the mean.
    totals = aggregate_vectors(vectors, "category").where(F.col("size") >= min_products)
    category_vectors = totals.withColumn("weights", weights).select(
        "category",
        evaluate_once(F.map_from_arrays("buckets", "weights"), to_dense).alias(
            "summed"
        ),
        norm.alias("summed_length"),
    )
    dot_terms = F.zip_with(
        "buckets", "weights", lambda bucket, weight: weight * F.get("summed", bucket)
    )
    cosine = F.try_divide(array_sum(dot_terms), norm * F.col("summed_length"))
    joined = (
        Lookup(category_vectors, "category")
        .join(vectors)
        .withColumn("weights", weights)
    )
    similarities = joined.select(
        "category", "raw_title", "sku_id", cosine.alias("similarity")
    )
    # Zero vectors have null similarity. They sort last and are dropped after ranking.
    sort_order = [
        F.round("similarity", 9).asc_nulls_last(),
        F.asc_nulls_last("raw_title"),
    ]
    outliers = top_k(similarities, ["category"], sort_order, max_outliers, "place")
    return outliers.dropna(subset="similarity").select(
        "category", "place", "raw_title", "sku_id", "similarity"
    )
