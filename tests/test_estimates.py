"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from shelfword.operators import estimates
from shelfword.queries import catalog, keywords
from shelfword.queries.shared_sql import nullify_empty_strings
from tests import by_hand
from tests.support import to_dicts

EXACT_COUNTS_SQL = f"""
SELECT category, count(*) AS row_count, count(DISTINCT [category, raw_title]) AS approx_products,
       count(DISTINCT sku_id) AS approx_skus, count(DISTINCT brand) AS approx_brands
FROM ({nullify_empty_strings("products")}) WHERE category IS NOT NULL GROUP BY ROLLUP (category)
"""


def test_approx_catalog_counts_are_within_error_bounds(spark, catalog_dir):
    rows = to_dicts(catalog.approx_catalog_counts(spark, catalog_dir))
    exact_counts = {
        row["category"]: row for row in by_hand.query(EXACT_COUNTS_SQL, catalog_dir)
    }
    assert Counter(row["category"] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        expected = exact_counts[row["category"]]
        assert row["row_count"] == expected["row_count"]
        for column in ("approx_products", "approx_skus", "approx_brands"):
            assert abs(row[column] - expected[column]) <= 0.05 * expected[column] + 2


def assert_top_keywords(rows: list[dict], counts: dict[str, Counter]) -> None:
    rows_by_category = by_hand.group_by_label([row["category"] for row in rows], rows)
    assert rows_by_category.keys() == {
        category for category, words in counts.items() if words
    }
    for category, group in rows_by_category.items():
        exact, tolerance = counts[category], counts[category].total() / 1000
        group.sort(key=lambda row: (-row["approx_occurrences"], row["word"]))
        assert [row["word_rank"] for row in group] == list(
            range(1, min(10, len(exact)) + 1)
        )
        for row in group:
            assert row["category_occurrences"] == exact.total() and row["word"] in exact
            assert abs(row["approx_occurrences"] - exact[row["word"]]) <= tolerance
        words = {row["word"] for row in group}
        min_count = min(exact[word] for word in words)
        assert len(words) == len(group)
        assert all(
            n <= min_count + 2 * tolerance
            for word, n in exact.items()
            if word not in words
        )


def count_words_by_category(products: list[dict]) -> dict[str, Counter]:
    groups = by_hand.group_by_label(
        [p["category"] for p in products], [p["keywords"] for p in products]
    )
    return {
        category: Counter(
            word for words in keyword_lists for word in words if len(word) >= 3
        )
        for category, keyword_lists in groups.items()
    }


def test_approx_top_keywords_are_within_error_bounds(spark, catalog_dir):
    rows = to_dicts(keywords.approx_top_keywords(spark, catalog_dir))
    assert_top_keywords(
        rows, count_words_by_category(by_hand.catalog(catalog_dir).products)
    )


def test_top_keywords_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    unique = F.concat(F.lit("rare"), row_id)
    frequent = F.concat(F.lit("word"), F.floor(120_000 / (row_id + 1)))
    keywords_df = spark.range(0, 120_000, 1, 6).select(
        F.when(row_id % 2 == 0, "flat").otherwise("steep").alias("category"),
        F.array_compact(F.array(unique, F.when(row_id % 2 == 1, frequent))).alias(
            "keywords"
        ),
    )
    assert_top_keywords(
        to_dicts(estimates.top_keywords(keywords_df)),
        count_words_by_category(to_dicts(keywords_df)),
    )


def test_approx_category_quantiles_are_within_error_bounds(spark, catalog_dir):
    groups = {}
    for product in by_hand.catalog(catalog_dir).products:
        measures = {
            "title_length": len(product["raw_title"] or ""),
            "description_length": len(product["description"] or ""),
            "price": product["price"] or 0,
        }
        for measure, value in measures.items():
            if 0 < value < math.inf:
                groups.setdefault((product["category"], measure), []).append(value)
    rows = to_dicts(catalog.approx_category_norms(spark, catalog_dir))
    assert sorted((row["category"], row["measure"]) for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row["category"], row["measure"]]
        assert (
            row["value_count"] == len(values) and row["p10"] <= row["p50"] <= row["p90"]
        )
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )
