"""Hashed TF-IDF vectors for tokenised rows, with per-bucket and per-group aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings
from shelfword.execution import materialize
from shelfword.functions.arrays import append_null
from shelfword.operators.keywords import build_catalog_with_keywords
from shelfword.operators.ranking import most_frequent
from shelfword.schemas import PRODUCT_KEY

VECTOR_COLUMNS = ("buckets", "counts")


@dataclass(frozen=True, eq=False)
class Features:
    """Materialized vectors, with the stop words and IDF weights that define their feature space."""

    vectors: DataFrame
    stop_words: tuple[str, ...]
    idf: np.ndarray


def with_term_counts(tokenised: DataFrame, num_buckets: int) -> DataFrame:
    """Hash ``keywords`` into a sparse vector of sorted ``buckets`` and their term ``counts``."""
    hashing_tf = HashingTF(
        inputCol="keywords", outputCol="_terms", numFeatures=num_buckets
    )
    hashed = hashing_tf.transform(tokenised).withColumn(
        "_terms", F.unwrap_udt("_terms")
    )
    return hashed.select(
        *tokenised.columns,
        F.col("_terms.indices").alias("buckets"),
        F.col("_terms.values").cast("array<int>").alias("counts"),
    )


def _explode_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """Emit a ``(bucket, count)`` row per non-zero entry, plus a null-bucket sentinel per vector."""
    entries = F.arrays_zip(append_null("buckets"), "counts")
    return vectors.select(*columns, F.inline(entries).alias("bucket", "count"))


def get_bucket_value(values: np.ndarray, bucket: Column) -> Column:
    """Look up a bucket's value in an array indexed by bucket."""
    # Catalyst constant-folds this expression; ``lit`` would require one JVM call per value.
    literal = F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast(
        "array<double>"
    )
    return F.get(literal, bucket)


def count_document_frequencies(
    vectors: DataFrame, num_buckets: int
) -> tuple[int, np.ndarray]:
    """Return the number of vectors and the document frequency of each bucket."""
    exploded = vectors.select(F.explode(append_null("buckets")).alias("bucket"))
    totals = dict(exploded.groupBy("bucket").count().collect())
    return totals.get(None, 0), np.array(
        [totals.get(bucket, 0) for bucket in range(num_buckets)]
    )


def compute_idf(num_docs: int, doc_freqs: np.ndarray, min_doc_freq: int) -> np.ndarray:
    return np.where(
        doc_freqs >= min_doc_freq, np.log((num_docs + 1) / (doc_freqs + 1)), 0.0
    )


def fit_idf(
    vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> np.ndarray:
    """Compute each bucket's IDF as ``ln((N + 1) / (df + 1))``, or 0 if ``df < min_doc_freq``."""
    num_docs, doc_freqs = count_document_frequencies(vectors, settings.buckets)
    return compute_idf(num_docs, doc_freqs, settings.min_doc_freq)


def build_catalog_vectors(
    products: DataFrame,
    stop_words: Sequence[str],
    num_buckets: int,
    keep_keywords: bool = False,
) -> DataFrame:
    """Deduplicate, tokenise and hash the products, and materialize the result for reuse."""
    vectors = with_term_counts(
        build_catalog_with_keywords(products, stop_words), num_buckets
    )
    return materialize(vectors if keep_keywords else vectors.drop("keywords"))


def build_catalog_features(
    products: DataFrame,
    stop_words: Sequence[str],
    settings: ClusterSettings = ClusterSettings(),
    keep_keywords: bool = False,
) -> Features:
    """Build the catalog's vectors and fit IDF weights on them."""
    vectors = build_catalog_vectors(
        products, stop_words, settings.buckets, keep_keywords
    )
    return Features(vectors, tuple(stop_words), fit_idf(vectors, settings))


def explode_tfidf_vectors(vectors: DataFrame, idf: np.ndarray) -> DataFrame:
    """Return TF-IDF vectors in long format, with one row per product and non-empty bucket."""
    entries = _explode_vectors(vectors, *PRODUCT_KEY).where(F.col("bucket").isNotNull())
    return entries.select(
        *PRODUCT_KEY,
        "bucket",
        F.col("count").cast("bigint").alias("term_count"),
        (F.col("count") * get_bucket_value(idf, F.col("bucket"))).alias("weight"),
    )


def aggregate_vectors(vectors: DataFrame, group_key: str) -> DataFrame:
    """Compute each group's ``size``, vector sum and per-bucket sum of squared counts (``squares``).

    Entries are summed before ``collect_list``, so each output row has at most one entry per bucket.
    """
    count = F.col("count").cast("bigint")
    bucket_totals = (
        _explode_vectors(vectors, group_key)
        .groupBy(group_key, "bucket")
        .agg(
            F.count("*").alias("vectors"),
            F.sum(count).alias("total"),
            F.sum(count * count).alias("square"),
        )
    )
    has_bucket = F.col("bucket").isNotNull()
    entries = F.collect_list(F.when(has_bucket, F.struct("bucket", "total", "square")))
    group_totals = bucket_totals.groupBy(group_key).agg(
        F.max("vectors").alias("size"), F.sort_array(entries).alias("cells")
    )
    return group_totals.select(
        group_key,
        "size",
        F.col("cells.bucket").alias("buckets"),
        F.col("cells.total").alias("counts"),
        F.col("cells.square").alias("squares"),
    )


def build_bucket_report(
    vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Report each bucket's IDF weight and hash collisions. Requires a ``keywords`` column."""
    num_docs, doc_freqs = count_document_frequencies(vectors, settings.buckets)
    idf = compute_idf(num_docs, doc_freqs, settings.min_doc_freq)
    # Materialize so Catalyst can't push hashing below the aggregation and hash every occurrence.
    word_counts = materialize(
        vectors.select(F.explode("keywords").alias("word")).groupBy("word").count()
    )
    collisions = (
        with_term_counts(
            word_counts.withColumn("keywords", F.array("word")), settings.buckets
        )
        .groupBy(F.get("buckets", 0).alias("bucket"))
        .agg(
            F.count("*").alias("word_count"),
            F.sum("count").alias("occurrences"),
            most_frequent("word", "count").alias("top_word"),
            (F.max("count") / F.sum("count")).alias("top_word_share"),
        )
    )
    bucket = F.col("id").cast("int")
    weights = vectors.sparkSession.range(settings.buckets).select(
        bucket.alias("bucket"),
        get_bucket_value(doc_freqs, bucket).cast("bigint").alias("product_count"),
        get_bucket_value(idf, bucket).alias("idf"),
    )
    return weights.join(collisions, "bucket", "left").fillna(
        {"word_count": 0, "occurrences": 0}
    )
