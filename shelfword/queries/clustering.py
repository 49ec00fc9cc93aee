"""Reports on TF-IDF features, the k-means model, and cluster and category quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings
from shelfword.execution import materialize, create_scratch_dir
from shelfword.operators import classifier, clusters, keywords, kmeans, silhouette
from shelfword.operators.catalog import deduplicate
from shelfword.operators.features import (
    build_bucket_report,
    build_catalog_vectors,
    explode_tfidf_vectors,
)
from shelfword.operators.lookup import join_null_safe
from shelfword.plans import clustering
from shelfword.queries import inputs
from shelfword.queries.display import join_array_columns
from shelfword.schemas import PRODUCT_KEY
from shelfword.sources import tables


def tfidf_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's TF-IDF vector, exploded to one row per non-empty hash bucket."""
    features = inputs.features(spark, sf_dir)
    return explode_tfidf_vectors(features.vectors, features.idf)


def bucket_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each hash bucket's IDF weight and word collisions, to help tune the bucket count."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    settings = ClusterSettings()
    vectors = build_catalog_vectors(
        products, stop_words, settings.buckets, keep_keywords=True
    )
    return build_bucket_report(vectors, settings)


def kmeans_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the model, and return the reloaded centroids."""
    model = clustering.fit_model(
        inputs.features(spark, sf_dir), create_scratch_dir(spark)
    )
    return clusters.build_centroid_table(spark, model)


def kmeans_from_category_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a model initialised from the largest categories, and label each product."""
    features = inputs.features(spark, sf_dir)
    model = clustering.fit_model(
        features, create_scratch_dir(spark), from_categories=True
    )
    labelled = clusters.label_vectors(features.vectors, model)
    return labelled.select(*PRODUCT_KEY, "cluster_id", "squared_distance")


def choose_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare cost and silhouette score for 10 to 50 clusters, and save the best model."""
    return clustering.choose_cluster_count(
        inputs.features(spark, sf_dir), create_scratch_dir(spark)
    )


def cluster_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's cluster under two random seeds, and the agreement between the runs."""
    return clusters.compare_seeds(inputs.features(spark, sf_dir), (42, 43))


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means and return each product's silhouette score with the overall mean."""
    features = inputs.features(spark, sf_dir)
    fit_result = kmeans.fit(features)
    scored = silhouette.with_cluster_silhouette(
        features.vectors, fit_result, features.idf
    )
    scored = materialize(scored.select(*PRODUCT_KEY, "cluster_id", "silhouette"))
    return scored.withColumn(
        "mean_silhouette", scored.agg(F.avg("silhouette")).scalar()
    )


def category_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean silhouette score per catalog category, as a baseline for the clusters."""
    features = inputs.features(spark, sf_dir)
    scored = silhouette.category_silhouettes(features.vectors, features.idf)
    return scored.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.avg("silhouette").alias("mean_silhouette"),
    )


def category_cluster_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's distribution across the fitted clusters and its default cluster."""
    features = inputs.features(spark, sf_dir)
    model = kmeans.fit(features).to_model(features)
    return clusters.compute_cluster_distribution(
        clusters.label_vectors(features.vectors, model)
    )


def _cluster_from_category_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    features = inputs.features(spark, sf_dir, keep_keywords=True)
    model = kmeans.fit_from_categories(features).to_model(features)
    return clusters.label_vectors(features.vectors, model)


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report size, cohesion, dominant category and keywords per category-initialised cluster."""
    return join_array_columns(
        clusters.profile_clusters(_cluster_from_category_means(spark, sf_dir))
    )


def cluster_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and ranks of the keywords listed in ``cluster_profiles``."""
    word_counts = keywords.count_words(
        _cluster_from_category_means(spark, sf_dir), ["cluster_id"]
    )
    return keywords.select_top_words(word_counts, ["cluster_id"])


def assign_new_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign catalog and feed products to clusters with a saved model fitted on the catalog."""
    features = inputs.features(spark, sf_dir)
    model = clustering.fit_model(features, create_scratch_dir(spark))
    feed_products = deduplicate(
        inputs.load_feed_products(spark, sf_dir), through="description"
    )
    catalog_labels = clusters.label_vectors(features.vectors, model).withColumn(
        "origin", F.lit("catalog")
    )
    feed_labels = clusters.label_products(feed_products, model).withColumn(
        "origin", F.lit("feed")
    )
    return catalog_labels.unionByName(feed_labels).select(
        "origin", *PRODUCT_KEY, "sku_id", "cluster_id"
    )


def refit_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's cluster before and after a warm-start refit that includes the feed."""
    features = inputs.features(spark, sf_dir)
    model_path = create_scratch_dir(spark)
    old_model = clustering.fit_model(features, model_path, from_categories=True)
    old_labels = clusters.label_vectors(features.vectors, old_model)
    old_labels = old_labels.select(
        *PRODUCT_KEY, F.col("cluster_id").alias("old_cluster_id")
    )
    products = tables.products(spark, sf_dir).unionByName(
        inputs.load_feed_products(spark, sf_dir)
    )
    joined = join_null_safe(
        clustering.refit_model(products, model_path), old_labels, PRODUCT_KEY, "left"
    )
    return joined.select(*PRODUCT_KEY, "old_cluster_id", "cluster_id")


def phrase_nearest_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most similar cluster for each phrase using only the saved model."""
    features = inputs.features(spark, sf_dir)
    model = clustering.fit_model(
        features, create_scratch_dir(spark), from_categories=True
    )
    labelled = clusters.label_phrases(tables.phrases(spark, sf_dir), model)
    return labelled.select("query_id", "cluster_id", "similarity")


def category_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the products least similar to their category, which may be miscategorised or spam."""
    features = inputs.features(spark, sf_dir)
    return clusters.category_outliers(features.vectors, features.idf)


def predict_missing_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a 20% holdout validation set."""
    products = tables.products(spark, sf_dir)
    stop_words = tables.stop_words(spark, sf_dir)
    return classifier.predict_missing_categories(products, stop_words)
