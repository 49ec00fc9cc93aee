"""Tests for predicting missing product categories."""

import pytest

from shelfword.operators.classifier import predict_missing_categories
from shelfword.queries import clustering
from tests import by_hand
from tests.support import to_dicts, create_df


def is_held_out(product: dict) -> bool:
    return product["sku_id"] is not None and product["sku_id"] % 5 == 0


@pytest.mark.parametrize("fixture", ["small_dir", "medium_dir"])
def test_holdout_error_is_well_below_majority_class_baseline(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    rows = to_dicts(clustering.predict_missing_category(spark, folder))
    labelled_rows = [row for row in rows if row["category"] is not None]
    training_labels = [
        p["category"] for p in by_hand.catalog(folder).products if not is_held_out(p)
    ]
    majority_class = by_hand.most_common(training_labels)
    error_count = sum(
        row["predicted_category"] != row["category"] for row in labelled_rows
    )
    assert error_count <= 0.6 * sum(
        majority_class != row["category"] for row in labelled_rows
    )


def test_holdout_and_uncategorised_products_get_a_training_category(spark, catalog_dir):
    rows = to_dicts(clustering.predict_missing_category(spark, catalog_dir))
    products = by_hand.catalog(catalog_dir).products
    uncategorised = by_hand.query(
        "FROM products WHERE coalesce(category, '') = ''", catalog_dir
    )
    expected = {by_hand.key(p) for p in products if is_held_out(p)}
    expected |= {(None, product["raw_title"] or None) for product in uncategorised}
    assert len(rows) == len(expected) and set(map(by_hand.key, rows)) == expected
    training_categories = {p["category"] for p in products if not is_held_out(p)}
    assert {row["predicted_category"] for row in rows} <= training_categories


def test_holdout_labels_do_not_leak_into_training(spark):
    products = [
        (1, "Лампы", "лампа настольная"),
        (None, "Лампы", "лампа новая"),
        (3, "Сумки", "сумка новая"),
        (5, "Зонты", "зонт"),
        (10, "Зонты", "сумка зонт"),
        (7, None, "Сумка, зонт"),
        (8, "", None),
    ]
    rows = to_dicts(
        predict_missing_categories(create_df(spark, "products", products), ())
    )
    predictions = {row["sku_id"]: row["predicted_category"] for row in rows}
    assert predictions == {5: "Лампы", 10: "Сумки", 7: "Сумки", 8: "Лампы"}


def test_generic_words_do_not_bias_predictions_towards_majority_class(spark):
    generic_text = "новый удобный подарок качество размер"
    lamps = [(1, "Лампы", f"лампа {number}", generic_text) for number in range(40)]
    bags = [(1, "Сумки", f"сумка {number}", generic_text) for number in range(3)]
    uncategorised = (2, None, "сумка", generic_text)
    for training_rows, expected in ((lamps + bags, "Сумки"), (lamps, "Лампы")):
        products = create_df(spark, "products", [*training_rows, uncategorised])
        assert (
            predict_missing_categories(products, ()).first().predicted_category
            == expected
        )
