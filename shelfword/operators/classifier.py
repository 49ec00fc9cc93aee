"""A keyword classifier that predicts categories for uncategorised products.

The model is a table of ``word -> category`` association rules. A rule's strength measures how far
its confidence exceeds the category's prior, so generic words don't favour large categories. Each
word in a product votes with the square of that strength, which lets a few discriminative words
outweigh many weak ones. Training and prediction use only joins and aggregations, so no
``categories x vocabulary`` matrix is held on a single node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.errors import UnusableInputError
from shelfword.execution import materialize
from shelfword.functions.arrays import append_null
from shelfword.operators.catalog import empty_text_as_null, select_canonical_rows
from shelfword.operators.keywords import with_keywords
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import most_frequent

# Votes are stored as fixed-point integers so that their sum doesn't depend on aggregation order.
VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class CategoryRules:
    """``(word, predicted_category, vote)`` rules, with a default category for when none match."""

    rules: Lookup
    default: str

    def predict(self, products: DataFrame) -> DataFrame:
        """Replace ``keywords`` with ``predicted_category``. Input rows must be distinct."""
        group_columns = products.drop("keywords").columns
        words = products.select(
            *group_columns, F.explode_outer(F.array_distinct("keywords")).alias("word")
        )
        defaults = {"predicted_category": self.default, "vote": 0}
        votes = self.rules.join(words, "left").fillna(defaults)
        vote_totals = votes.groupBy(*group_columns, "predicted_category").agg(
            F.sum("vote").alias("votes")
        )
        top_category = most_frequent("predicted_category", "votes").alias(
            "predicted_category"
        )
        return vote_totals.groupBy(*group_columns).agg(top_category)


def learn_rules(products: DataFrame, min_confidence: float = 0.05) -> CategoryRules:
    """Mine ``word -> category`` rules with a confidence of at least ``min_confidence``."""
    words = append_null(F.array_distinct("keywords"))
    category_words = products.select("category", F.explode(words).alias("word"))
    counts = materialize(category_words.groupBy("category", "word").count())
    is_word = F.col("word").isNotNull()
    category_sizes = counts.where(~is_word).select(
        "category", F.col("count").alias("size")
    )
    total, largest_category = category_sizes.agg(
        F.sum("size"), most_frequent("category", "size")
    ).first()
    if largest_category is None:
        raise UnusableInputError("There are no categorised products to learn from")
    counts = counts.where(is_word)
    support = Lookup(
        counts.groupBy("word").agg(F.sum("count").alias("support")), "word"
    )
    candidates = support.join(counts).where(
        F.col("count") >= min_confidence * F.col("support")
    )
    # Adding 1 to the denominator discounts words that were seen only once or twice.
    confidence = F.col("count") / (F.col("support") + 1)
    prior = F.col("size") / total
    strength = (confidence - prior) / (1 - prior)
    above_prior = (
        Lookup(category_sizes, "category").join(candidates).where(confidence > prior)
    )
    rules = above_prior.select(
        "word",
        F.col("category").alias("predicted_category"),
        F.ceil(VOTE_SCALE * strength * strength).alias("vote"),
    )
    return CategoryRules(Lookup(rules, "word"), largest_category)


def predict_missing_categories(
    products: DataFrame, stop_words: Sequence[str], hold_out_every: int = 5
) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout set used for evaluation.

    A product is held out of training if its ``sku_id`` is a multiple of ``hold_out_every``.
    """
    catalog = select_canonical_rows(empty_text_as_null(products), "description").drop(
        "row_count"
    )
    featurised = materialize(with_keywords(catalog, stop_words))
    needs_prediction = F.col("category").isNull() | (
        F.col("sku_id") % hold_out_every
    ).eqNullSafe(0)
    predictions = learn_rules(featurised.where(~needs_prediction)).predict(
        featurised.where(needs_prediction)
    )
    return predictions.select("category", "raw_title", "sku_id", "predicted_category")
