"""Jobs that fit, select and refit saved clustering models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfword.config import ClusterSettings
from shelfword.model import ClusterModel
from shelfword.operators import kmeans
from shelfword.operators.clusters import label_vectors
from shelfword.operators.features import Features, build_catalog_vectors
from shelfword.operators.silhouette import mean_silhouettes
from shelfword.sources.models import load_model, save_model


def fit_model(
    features: Features,
    model_path: str,
    settings: ClusterSettings = ClusterSettings(),
    from_categories: bool = False,
) -> ClusterModel:
    """Fit and save a model, then return the reloaded copy.

    ``from_categories`` initialises the centroids from the largest categories instead of a seeded
    random sample, which keeps cluster IDs mostly stable across catalog snapshots.
    """
    spark = features.vectors.sparkSession
    fit = kmeans.fit_from_categories if from_categories else kmeans.fit
    save_model(spark, fit(features, settings).to_model(features), model_path)
    return load_model(spark, model_path)


def refit_model(
    products: DataFrame,
    model_path: str,
    iterations: int = ClusterSettings.max_iterations,
) -> DataFrame:
    """Refit on an updated catalog, starting from the saved centroids, and return it relabelled.

    The saved model's stop words, IDF weights and cluster IDs are preserved.
    """
    spark = products.sparkSession
    saved_model = load_model(spark, model_path)
    vectors = build_catalog_vectors(
        products, saved_model.stop_words, len(saved_model.idf)
    )
    features = Features(vectors, saved_model.stop_words, saved_model.idf)
    model = kmeans.fit_from(features, saved_model.centres, iterations).to_model(
        features
    )
    save_model(spark, model, model_path)
    return label_vectors(vectors, model)


def choose_cluster_count(
    features: Features,
    model_path: str,
    k_values: Sequence[int] = (10, 20, 30, 40, 50),
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Fit a model for each k, save the best by silhouette score, and return metrics for all.

    All fits share each pass over the vectors. Ties are broken by the smallest k.
    """
    spark = features.vectors.sparkSession
    fits = kmeans.fit_many(
        features, [(k, settings.seed) for k in k_values], settings.max_iterations
    )
    trials = list(zip(k_values, fits, mean_silhouettes(features, fits)))
    _, best_fit, _ = min(
        trials, key=lambda trial: (trial[2] is None, -(trial[2] or 0), trial[0])
    )
    save_model(spark, best_fit.to_model(features), model_path)
    product_count = int(best_fit.sizes.sum())
    baseline_cost = max(fitted.cost_of_one_centre() for fitted in fits)
    return spark.createDataFrame(
        [
            (
                k,
                product_count,
                baseline_cost,
                fitted.clusters_used,
                fitted.cost,
                silhouette,
                fitted is best_fit,
            )
            for k, fitted, silhouette in trials
        ],
        "k int, product_count bigint, baseline_cost double, clusters_used int, cost double, "
        "silhouette double, chosen boolean",
    )
