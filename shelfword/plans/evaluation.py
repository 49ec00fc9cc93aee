"""End-to-end evaluation of the recommender on a holdout set of products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings
from shelfword.execution import materialize, create_scratch_dir, materialize_as_parquet
from shelfword.functions.seo_copy import get_candidate_keywords
from shelfword.operators import kmeans
from shelfword.operators.catalog import deduplicate
from shelfword.operators.clusters import label_vectors
from shelfword.operators.features import Features, fit_idf, with_term_counts
from shelfword.operators.keywords import add_keywords, full_text
from shelfword.operators.recommender import Recommender
from shelfword.plans.index import build_index_from_labels
from shelfword.plans.recommend import load_recommender

# Products whose sku_id is a multiple of this form the holdout set.
NUM_FOLDS = 5


def evaluate_recommender(
    products: DataFrame,
    stop_words: Sequence[str],
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Use each holdout title as a query and count correct predictions per actual category.

    The row with a null category holds the totals. A cluster is correct if it is the nearest to the
    product's vector; a candidate keyword is correct if it appears in the product's description.
    """
    catalog = add_keywords(
        deduplicate(products, through="description"), full_text(), stop_words
    )
    vectors = materialize_as_parquet(with_term_counts(catalog, settings.buckets))
    is_holdout = (F.col("sku_id") % NUM_FOLDS).eqNullSafe(0)
    train_df = vectors.where(~is_holdout).drop("description")
    features = Features(train_df, tuple(stop_words), fit_idf(train_df, settings))
    model = kmeans.fit_from_categories(features, settings).to_model(features)
    index_path = create_scratch_dir(products.sparkSession)
    build_index_from_labels(label_vectors(train_df, model), index_path)

    holdout_df = label_vectors(vectors.where(is_holdout), model)
    test_queries = add_keywords(
        holdout_df, "description", stop_words, "own_words"
    ).select(
        F.monotonically_increasing_id().alias("query_id"),
        F.col("raw_title").alias("phrase"),
        F.col("category").alias("own_category"),
        F.col("cluster_id").alias("own_cluster"),
        F.when(F.isnotnull("description"), F.col("own_words")).alias("own_words"),
    )
    return _compute_metrics(
        materialize_as_parquet(test_queries),
        load_recommender(products.sparkSession, index_path),
    )


def _compute_metrics(test_queries: DataFrame, recommender: Recommender) -> DataFrame:
    predictions = recommender.recommend(test_queries).drop("phrase", "product_count")
    eval_df = recommender.scorer.categories.join(predictions).join(
        test_queries, "query_id"
    )
    baseline_keywords = get_candidate_keywords(
        F.col("top_keywords"), F.col("category"), recommender.settings
    )

    def count_keywords(word_list: Column | str) -> Column:
        return F.sum(F.when(F.isnotnull("own_words"), F.size(word_list)).otherwise(0))

    metrics = {
        "test_count": F.count("*"),
        "category_hits": F.count_if(F.col("category") == F.col("own_category")),
        "cluster_hits": F.count_if(F.col("cluster_id") == F.col("own_cluster")),
        "candidate_count": count_keywords("candidates"),
        "keyword_hits": count_keywords(F.array_intersect("candidates", "own_words")),
        "keyword_hits_without_clusters": count_keywords(
            F.array_intersect(baseline_keywords, "own_words")
        ),
    }
    by_category = eval_df.groupBy("own_category").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    by_category = materialize(by_category.withColumnRenamed("own_category", "category"))
    total = by_category.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    )
    report = by_category.unionByName(total, allowMissingColumns=True)
    return report.withColumn(
        "keyword_precision", F.try_divide("keyword_hits", "candidate_count")
    )
