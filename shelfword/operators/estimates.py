"""Approximate statistics from mergeable sketches, for cheap profiling before exact aggregation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.config import KeywordSettings
from shelfword.execution import materialize, materialize_as_parquet
from shelfword.functions.arrays import array_sum
from shelfword.operators.catalog import filter_categorised, deduplicate
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import top_k
from shelfword.schemas import PRODUCT_KEY

# 2^14 HyperLogLog registers have a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch tracking n items has a maximum error of this factor * stream length / n.
FREQUENT_ITEMS_ERROR = 3
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_catalog_counts(products: DataFrame) -> DataFrame:
    """Estimate distinct products, SKUs and brands per category; a null category marks the total.

    The total is computed by merging the per-category sketches, so the input is scanned once.
    """
    metrics = {
        "approx_products": F.xxhash64(*PRODUCT_KEY),
        "approx_skus": F.col("sku_id"),
        "approx_brands": F.col("brand"),
    }
    sketches = [
        F.hll_sketch_agg(metrics[name], HLL_PRECISION).alias(name) for name in metrics
    ]
    per_category = (
        filter_categorised(products)
        .groupBy("category")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    total = per_category.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in metrics],
    )
    combined = per_category.unionByName(total, allowMissingColumns=True)
    return combined.withColumns({name: F.hll_sketch_estimate(name) for name in metrics})


def top_keywords(
    tokenised: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate each category's most frequent keywords, using memory independent of vocabulary size.

    The count error is at most ``relative_error`` times ``category_occurrences``. A sketch returns
    only words whose frequency exceeds that bound. Categories with too few such words fall back to
    exact counts over the same materialized keywords.
    """
    tokenised = materialize_as_parquet(tokenised.select("category", "keywords"))
    words = tokenised.select("category", F.explode_outer("keywords").alias("word"))
    words = words.where(F.length("word") >= settings.min_length)
    list_size = settings.list_size
    max_items_tracked = max(math.ceil(FREQUENT_ITEMS_ERROR / relative_error), list_size)
    sketch = F.call_function(
        "approx_top_k", F.col("word"), F.lit(list_size), F.lit(max_items_tracked)
    )
    sketch_results = materialize(
        words.groupBy("category").agg(
            F.count("*").alias("category_occurrences"), sketch.alias("leaders")
        )
    )
    top_occurrences = array_sum("leaders.count")
    is_complete = (F.size("leaders") == list_size) | (
        top_occurrences == F.col("category_occurrences")
    )
    estimates = sketch_results.where(is_complete).select(
        "category",
        "category_occurrences",
        F.inline("leaders").alias("word", "approx_occurrences"),
    )
    fallback_categories = sketch_results.where(~is_complete).drop("leaders")
    if not fallback_categories.isEmpty():
        grouped_words = (
            Lookup(fallback_categories, "category")
            .join(words)
            .groupBy(*fallback_categories.columns, "word")
        )
        estimates = estimates.unionByName(
            grouped_words.agg(F.count("*").alias("approx_occurrences"))
        )
    sort_order = [F.desc("approx_occurrences"), "word"]
    return top_k(estimates, ["category"], sort_order, list_size, "word_rank").select(
        "category", "word_rank", "word", "approx_occurrences", "category_occurrences"
    )


def estimate_category_quantiles(products: DataFrame) -> DataFrame:
    """Estimate per-category quantiles of title length, description length and valid price."""
    price = F.col("price")
    measures: dict[str, Column] = {
        "title_length": F.length("raw_title"),
        "description_length": F.length("description"),
        "price": F.when((price > 0) & (price < math.inf), price),
    }
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summaries = (
        deduplicate(products, through="price")
        .select(
            "category",
            *[value.cast("double").alias(name) for name, value in measures.items()],
        )
        .unpivot("category", list(measures), "measure", "value")
        .where(F.col("value").isNotNull())
        .groupBy("category", "measure")
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")
