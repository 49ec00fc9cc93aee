"""Tests for recommending categories, clusters, titles and descriptions for search phrases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfword import schemas
from shelfword.config import STEM_ENDINGS, SeoCopySettings, ScoreWeights
from shelfword.operators.recommender import Recommender
from shelfword.operators.scoring import CategoryScorer
from shelfword.plans.recommend import recommend, recommend_for_texts
from shelfword.queries import keywords, recommendations, recommendations_sql, streams
from shelfword.queries.shared_sql import INDEX_CTES
from tests import by_hand
from tests.support import assert_same_rows, to_dicts, create_df, to_tuples, write_tables

INDEX = {
    "category_keywords": [
        (
            "Платья",
            ["платье", "женское", "летнее", "платья", "хлопок", "длинное"],
            600,
            6000,
        ),
        ("Кроссовки", ["кроссовки", "мужские", "подошва"], 300, 1200),
        ("Сумки дорожные", ["сумки", "дорожные"], 40, 300),
        ("Ремни для сумки", ["ремень", "кожаный"], 20, 100),
    ],
    "clustered_products": [
        (1, "Платья", "Мини женское", 2),
        (2, "Платья", "Платье летнее", 1),
        (3, "Платья", "Сарафан", 2),
        (4, "Кроссовки", "Кроссовки беговые", 0),
        (5, "Сумки дорожные", "Саквояж", 3),
    ],
    "cluster_keywords": [
        (0, ["спорт", "кроссовки", "легкие"]),
        (1, ["платье", "вечернее", "нарядное", "шелк", "миди"]),
        (2, ["сарафан", "пляж"]),
        (3, ["сумки"]),
    ],
}
EXPECTED_RECOMMENDATIONS = {
    "Платье женское летнее": ("Платья", 17.5, 1),
    "Кроссовки мужские беговые": ("Кроссовки", 13.7, 0),
    "Сумка кожаная женская": ("Сумки дорожные", 12.3, 3),
    "телефон": ("Платья", 4.5, 2),
    "платье платья платье": ("Платья", 30.5, 1),
    "дорожная": ("Платья", 4.5, 2),
    "етне": ("Платья", 4.5, 1),
    "ремни": ("Ремни для сумки", 11.6, None),
    "": ("Платья", 4.5, 2),
    None: ("Платья", 4.5, 2),
}


def create_phrases_df(spark, phrases):
    return create_df(spark, "phrases", enumerate(phrases)).drop("asked_at")


def create_category_keywords_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CATEGORY_KEYWORDS)


def test_best_category_and_score(spark):
    scorer = CategoryScorer(
        create_category_keywords_df(spark, INDEX["category_keywords"])
    )
    best_df = scorer.best(create_phrases_df(spark, EXPECTED_RECOMMENDATIONS)).select(
        "phrase", "category", "score"
    )
    assert_same_rows(
        to_tuples(best_df),
        [
            (phrase, *expected[:2])
            for phrase, expected in EXPECTED_RECOMMENDATIONS.items()
        ],
    )


def test_falls_back_to_largest_category_without_positive_score(spark):
    scorer = CategoryScorer(
        create_category_keywords_df(spark, INDEX["category_keywords"][2:])
    )
    best_df = scorer.best(create_phrases_df(spark, ["телефон"]))
    assert to_tuples(best_df) == [
        (0, "телефон", "Сумки дорожные", 300, None, "fallback")
    ]


def test_templates_and_list_sizes_are_configurable(spark):
    settings = SeoCopySettings(
        candidates=1,
        adjective_endings=(),
        title="{picks}/{base}",
        category_description="{words}",
    )
    scorer = CategoryScorer(
        create_category_keywords_df(spark, INDEX["category_keywords"])
    )
    recommender = Recommender(scorer, settings=settings)
    (row,) = to_dicts(recommender.recommend(create_phrases_df(spark, ["КРОССОВКИ"])))
    assert row["seo_title"] == "мужские/Кроссовки"
    assert row["seo_description"] == "кроссовки, мужские, подошва"


def stem(word: str) -> str:
    suffixes = [e for e in STEM_ENDINGS if word.endswith(e) and len(word) - len(e) >= 3]
    return word.removesuffix(max(suffixes, key=len, default=""))


def compute_expected_score(
    phrase: str, category: str, product_count: int, weights: ScoreWeights
) -> int:
    phrase_stems = [stem(word) for word in set(phrase.split())]
    category_stems = [stem(w) for w in category.split()]
    total = weights.first_word * phrase_stems.count(
        category_stems[0]
    ) + weights.any_word * sum(map(phrase_stems.count, category_stems))
    total += min(product_count / 1000, weights.size_cap) - weights.word_penalty * len(
        category_stems
    )
    return round(1000 * total)


@pytest.mark.parametrize(
    "weights", [ScoreWeights(), ScoreWeights(0, 1), ScoreWeights(2, 0, 0, 0)]
)
def test_pruned_scoring_matches_exhaustive_scoring(spark, weights):
    rng = random.Random(7)
    words = (
        ["для"] * 6
        + ["дома"] * 3
        + "дом лампа лампы сумка сумки чехол кухни и зонт".split()
    )

    def generate_phrase() -> str:
        return " ".join(rng.choices(words, k=rng.randint(1, 4)))

    sizes = {
        generate_phrase(): rng.choice([1, 1, 500, 2000, 3500, 5000, 9000])
        for _ in range(400)
    }
    phrases = [generate_phrase() for _ in range(200)] + ["телефон"]
    index_df = create_category_keywords_df(
        spark, [(name, ["слово"], 1, size) for name, size in sizes.items()]
    )
    actual_df = CategoryScorer(index_df, weights, places=3).suggestions(
        create_phrases_df(spark, phrases)
    )
    expected = []
    for query_id, phrase in enumerate(phrases):
        ranked = sorted(
            (-compute_expected_score(phrase, name, sizes[name], weights), name)
            for name in sizes
        )
        for rank, (negated_score, name) in enumerate(ranked[:3], 1):
            expected += [(query_id, phrase, name, -negated_score / 1000, rank)] * (
                negated_score < 0
            )
    actual_df = actual_df.select("query_id", "phrase", "category", "score", "place")
    assert_same_rows(to_tuples(actual_df), expected)


def test_matches_on_words_common_to_all_categories_are_pruned(spark):
    index_df = spark.range(5000).select(
        F.format_string("вещь%d для дома", "id").alias("category"),
        F.col("id").alias("product_count"),
    )
    scorer = CategoryScorer(index_df)
    phrases_df = create_phrases_df(spark, ["вещь7 для дома"])
    assert scorer.matches(phrases_df).count() <= 2
    assert scorer.best(phrases_df).first().category == "вещь7 для дома"


@pytest.mark.parametrize(
    "report", [recommendations.recommend_seo, streams.stream_recommend]
)
def test_recommendations_from_fitted_index(spark, catalog_dir, report):
    index_rows = to_dicts(keywords.build_index(spark, catalog_dir))
    labels = by_hand.catalog(catalog_dir).aligned(index_rows, "cluster_id")
    by_hand.assert_recommendations(
        to_dicts(report(spark, catalog_dir)), catalog_dir, labels
    )


def test_recommendations_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, request
):
    expected = to_tuples(recommendations.recommend_seo(spark, awkward_dir))
    request.getfixturevalue("no_broadcast")
    assert_same_rows(
        to_tuples(recommendations.recommend_seo(spark, awkward_dir)), expected
    )


def test_recommendations_without_clusters(spark, catalog_dir):
    rows = to_dicts(recommendations.recommend_without_clusters(spark, catalog_dir))
    best_categories = by_hand.best_categories(catalog_dir)
    assert sorted(row["query_id"] for row in rows) == sorted(best_categories)
    for row in rows:
        entry = best_categories[row["query_id"]]
        assert row["product_count"] == entry["product_count"]
        by_hand.assert_copy(row, entry["phrase"], entry, [])


def test_seo_copy_for_catalog_products(spark, catalog_dir):
    rows = to_dicts(recommendations.catalog_seo_titles(spark, catalog_dir))
    index_rows = by_hand.query(f"WITH {INDEX_CTES} FROM category_lists", catalog_dir)
    entries = {entry["category"]: entry for entry in index_rows}
    products = by_hand.catalog(catalog_dir).products
    titled_products = [
        p for p in products if p["raw_title"] and p["category"] in entries
    ]
    assert_same_rows(
        *(
            [(*by_hand.key(p), p["sku_id"]) for p in records]
            for records in (rows, titled_products)
        )
    )
    for row in rows:
        by_hand.assert_copy(row, row["raw_title"], entries[row["category"]], [])


def test_keywords_are_sampled_uniformly(spark, catalog_dir):
    rows = sorted(to_tuples(recommendations.sample_keywords(spark, catalog_dir)))
    samples_by_query = by_hand.group_by_label([row[0] for row in rows], rows)
    position_counts = Counter()
    for query_id, entry in by_hand.best_categories(catalog_dir).items():
        _, positions, categories, words = zip(*samples_by_query[query_id])
        candidates = by_hand.candidates(entry["top_keywords"], entry["category"])
        assert positions == (1, 2, 3)[: len(words)] and set(categories) == {
            entry["category"]
        }
        if not candidates:
            assert list(words) == entry["top_keywords"][:3]
            continue
        assert (
            len(words) == len(set(words) & set(candidates)) == min(3, len(candidates))
        )
        if len(candidates) == 8:
            position_counts.update(enumerate(map(candidates.index, words)))
    num_samples = position_counts.total() / 3
    assert len(position_counts) == 24
    assert all(
        abs(count - num_samples / 8) <= 2 * math.sqrt(num_samples)
        for count in position_counts.values()
    )


def test_holdout_evaluation_matches_reference_implementation(
    spark, short_dir, tmp_path
):
    products = by_hand.catalog(short_dir).products
    stop_words = by_hand.stop_words(short_dir)
    is_train = [
        product["sku_id"] is None or product["sku_id"] % 5 > 0 for product in products
    ]
    splits = by_hand.group_by_label(is_train, products)
    data_dir = write_tables(
        tmp_path,
        products=[
            [product[name] for name in schemas.PRODUCT_COLUMNS]
            for product in splits[True]
        ],
        phrases=enumerate(product["raw_title"] for product in splits[False]),
        stop_words=zip(stop_words),
    )
    train_catalog = by_hand.catalog(data_dir)
    centres = by_hand.centres_from_categories(data_dir)
    labels, _ = by_hand.nearest(train_catalog.vectors, centres)
    cluster_by_product = dict(zip(map(by_hand.key, train_catalog.products), labels))
    labels_by_category = by_hand.group_by_label(
        train_catalog.column("category"), labels
    )
    keywords_by_cluster = by_hand.group_by_label(
        labels, train_catalog.column("keywords")
    )
    metrics = defaultdict(lambda: np.zeros(6, int))
    for match in by_hand.query(recommendations_sql.TITLE_MATCH, data_dir):
        product = splits[False][match["query_id"]]
        entry = by_hand.best_categories(data_dir)[match["query_id"]]
        category, category_keywords = entry["category"], entry["top_keywords"]
        fallback_cluster = by_hand.most_common(labels_by_category[category])
        predicted_cluster = (
            cluster_by_product[by_hand.key(match)]
            if match["matched_word"]
            else fallback_cluster
        )
        (true_cluster,), _ = by_hand.nearest(
            by_hand.term_counts([product["keywords"]]) * train_catalog.idf, centres
        )
        merged_keywords = list(
            dict.fromkeys(
                category_keywords
                + by_hand.top_words(keywords_by_cluster[predicted_cluster])
            )
        )
        candidate_lists = [
            by_hand.candidates(words, category)
            for words in (merged_keywords, category_keywords)
        ]
        description_keywords = set(
            by_hand.extract_keywords([product["description"]], stop_words)
        )
        num_candidates = len(candidate_lists[0]) if product["description"] else 0
        hits = [
            len(description_keywords.intersection(candidates))
            for candidates in candidate_lists
        ]
        for group in (product["category"], None):
            metrics[group] += [
                1,
                category == product["category"],
                predicted_cluster == true_cluster,
                num_candidates,
                *hits,
            ]
    rows = [
        row[:-1]
        for row in to_tuples(recommendations.evaluate_recommendations(spark, short_dir))
    ]
    assert_same_rows(
        rows, [(group, *counts.tolist()) for group, counts in metrics.items()]
    )
