"""Test reports against hand-computed results on small synthetic datasets with ties and nulls."""

from math import log, sqrt

import pytest

from shelfword.commands.reports import REPORTS
from shelfword.schemas import PRODUCT_COLUMNS
from tests import by_hand
from tests.support import assert_same_rows, to_tuples, write_tables

# Eight products remain after filtering and deduplication. Their keywords, by category and SKU:
#   Лампы  1 лампа дома свет | 2 лампа дома лампы | 3 свет
#   Сумки  4 сумка дома кожа | 5 лампа дома       | - сумка дома кожа
#   ТВ     1 тв              | 9 (none)
SAMPLE_CATALOG = {
    "products": [
        (1, "Лампы", "Лампа для дома", "свет", "Луч", 10.0, 5.0, 10),
        (7, "Лампы", "Лампа для дома", "тень", "Луч", 10.0, 1.0, 0),
        (7, "Лампы", "Лампа для дома", None),
        (2, "Лампы", "лампа  для дома", "лампы", "ЛУЧ", 20.0, 4.0, 3),
        (3, "Лампы", None, "свет", "", 0.0, 0.0, -1),
        (4, "Сумки", "Сумка", "для дома, кожа", "Ёж", 5.0, 3.0, 8),
        (7, "Сумки", "Сумка", "для дома, кожа"),
        (5, "Сумки", "Лампа", "дома", None, 5.0, None, None),
        (None, "Сумки", "Сумка 2", "дома кожа", None, 5.0, 2.0, 1),
        (1, "ТВ", "ТВ 32", None),
        (9, "ТВ", "", None),
        (6, None, "Зонт"),
        (6, "", "Зонт"),
    ],
    "stop_words": [("для",), ("ДЛЯ",), ("из-за",)],
    "phrases": [
        (1, "сумка кожа кожа"),
        (2, " Сумка  КОЖА кожа"),
        (3, None),
        (4, "лампу сумку"),
    ],
    "feed_lines": [
        (
            1,
            "a",
            None,
            '{"id":0,"subj_name":"Сумки","name":"Сумка","description":"ткань"}',
        ),
        (2, "a", None, '{"id":null}'),
        (3, "a", None, "{broken"),
        (4, "b", None, '{"id":8,"subj_name":"Сумки","name":"Сумка"}'),
        (5, "b", None, '{"subj_name":"ТВ"}'),
    ],
    "tsv_lines": [
        (1, "f", "\t".join(PRODUCT_COLUMNS)),
        (2, "f", '1\tТВ\t"ТВ 32"""\t\t\t2.5\t4,5\t7\t\textra'),
        (3, "f", ""),
        (4, "f", "x\t\t\t\t\t3"),
    ],
}
LAMPS = "дома, лампа, свет, лампы"
BAGS = "дома, кожа, сумка, лампа"
NEW_BAG_KEYWORDS = "дома, сумка, кожа, лампа, ткань"

EXPECTED_REPORTS = {
    "shard_ingest_report": [("a", 3, 2, 1, 1, 1, 1), ("b", 2, 2, 0, 0, 2, 1)],
    "feed_key_profile": [
        ("a", "id", "number", 1, 0.5),
        ("a", "id", "null", 1, 0.5),
        *[("a", key, "string", 1, 0.5) for key in ("subj_name", "name", "description")],
        ("b", "id", "number", 1, 0.5),
        ("b", "subj_name", "string", 2, 1.0),
        ("b", "name", "string", 1, 0.5),
    ],
    "load_product_tsv": [
        ("f", 1, "ТВ", 'ТВ 32"', None, None, 2.5, None, 7, None),
        ("f", None, None, None, None, None, 3.0, None, None, None),
    ],
    "infer_tsv_types": [
        ("f", "sku_id", "string", 2, 1),
        ("f", "price", "double", 2, 0),
        ("f", "feedbacks", "integer", 1, 0),
        *[("f", name, "string", 1, 1) for name in ("category", "raw_title", "rating")],
        *[("f", name, "string", 0, 0) for name in ("description", "brand", "colors")],
    ],
    "duplicate_report": [
        ("Лампы", 5, 3, 3, 1, 0.4),
        ("Сумки", 4, 3, 2, 0, 0.25),
        ("ТВ", 2, 2, 1, 0, 0.0),
    ],
    "sku_conflicts": [(1, 2, 2, 2, 2), (7, 3, 2, 2, 0)],
    "index_summary": [(13, 2, 3, 8, 1, 3, 2)],
    "top_categories": [("Лампы", LAMPS, 7, 3, 1), ("Сумки", BAGS, 8, 3, 2)],
    "category_word_counts": [
        ("Лампы", "дома", 2, 2, 1),
        ("Лампы", "лампа", 2, 2, 2),
        ("Лампы", "свет", 2, 2, 3),
        ("Лампы", "лампы", 1, 1, 4),
        ("Сумки", "дома", 3, 3, 1),
        ("Сумки", "кожа", 2, 2, 2),
        ("Сумки", "сумка", 2, 2, 3),
        ("Сумки", "лампа", 1, 1, 4),
    ],
    "keyword_vocabulary": [
        ("дома", 5, 5, 2, "Сумки", 2, log(9 / 6)),
        ("лампа", 3, 3, 2, "Лампы", 2, 0.0),
        ("свет", 2, 2, 1, "Лампы", 1, 0.0),
        ("лампы", 1, 1, 1, "Лампы", 1, 0.0),
        ("кожа", 2, 2, 1, "Сумки", 1, 0.0),
        ("сумка", 2, 2, 1, "Сумки", 1, 0.0),
        ("тв", 1, 1, 1, "ТВ", 0, 0.0),
    ],
    "stemmed_category_keywords": [
        ("Лампы", "ламп", 1, "лампа", 3, 2),
        ("Лампы", "дом", 2, "дома", 2, 1),
        ("Лампы", "свет", 3, "свет", 2, 1),
        ("Сумки", "дом", 1, "дома", 3, 1),
        ("Сумки", "кож", 2, "кожа", 2, 1),
        ("Сумки", "сумк", 3, "сумка", 2, 1),
        ("Сумки", "ламп", 4, "лампа", 1, 1),
    ],
    "distinctive_category_keywords": [
        ("Лампы", "дома", 1, 2, 2 * log(9 / 6)),
        ("Сумки", "дома", 1, 3, 3 * log(9 / 6)),
    ],
    "category_keyword_pairs": [
        ("Лампы", "лампа дома", 1, 2),
        ("Лампы", "дома лампы", 2, 1),
        ("Лампы", "дома свет", 3, 1),
        ("Сумки", "дома кожа", 1, 2),
        ("Сумки", "сумка дома", 2, 2),
        ("Сумки", "лампа дома", 3, 1),
    ],
    "brand_keyword_index": [
        ("Лампы", "луч", "дома, лампа, лампы, свет", 6, 2),
        ("Сумки", "ёж", "дома, кожа, сумка", 3, 1),
    ],
    "title_keyword_gaps": [
        ("Лампы", "Лампа для дома", 1, "свет, лампы", "лампы", 0.5),
        ("Лампы", "лампа  для дома", 2, "свет, лампы", "свет", 0.5),
        ("Лампы", None, 3, LAMPS, "дома, лампа, лампы", 0.0),
        ("Сумки", "Сумка", 4, "дома, кожа, лампа", "лампа", 0.25),
        ("Сумки", "Лампа", 5, "дома, кожа, сумка", "кожа, сумка", 0.25),
        ("Сумки", "Сумка 2", None, "дома, кожа, лампа", "лампа", 0.25),
    ],
    "title_variants": [("Лампы", "лампа для дома", 2, 1)],
    "category_mismatch_audit": [("Сумки", "Лампа", 5, -0.497, "Лампы", 12.503)],
    "tune_score_weights": [
        (
            first_word_weight,
            any_word_weight,
            size_cap,
            5,
            4,
            0.8,
            (first_word_weight, any_word_weight, size_cap) == (10, 3, 5),
        )
        for first_word_weight in (0, 10)
        for any_word_weight in (1, 3)
        for size_cap in (0, 5)
    ],
    "category_demand": [("Лампы", 3, 2, 1, 1, 1 / 3), ("Сумки", 3, 2, 2, 1, 2 / 3)],
    "missing_search_terms": [
        ("Сумки", "кожа", 2),
        ("Лампы", "лампу", 1),
        ("Лампы", "сумку", 1),
    ],
    "score_breakdown": [
        (query_id, category, 10.0, 3.0, 0.003, -0.5, 12.503, rank)
        for query_id, categories in {
            1: ["Сумки"],
            2: ["Сумки"],
            4: ["Лампы", "Сумки"],
        }.items()
        for rank, category in enumerate(categories, 1)
    ],
    "recommendation_changes": [
        (query_id, "Сумки", "Сумки", BAGS, NEW_BAG_KEYWORDS) for query_id in (1, 2)
    ],
    "stop_word_impact": [("для", 3, 3, 2, 1), ("из-за", 0, 0, 0, None)],
    "keyword_performance": [
        ("Лампы", "дома", 1, 2, 1, 6.5, None, 4.5, None),
        ("Лампы", "лампа", 2, 2, 1, 6.5, None, 4.5, None),
        ("Лампы", "свет", 3, 0, 3, None, 6.5, None, 4.5),
        ("Лампы", "лампы", 4, 0, 3, None, 6.5, None, 4.5),
        ("Сумки", "дома", 1, 0, 3, None, 4.5, None, 2.5),
        ("Сумки", "кожа", 2, 0, 3, None, 4.5, None, 2.5),
        ("Сумки", "сумка", 3, 2, 1, 4.5, None, 2.5, None),
        ("Сумки", "лампа", 4, 1, 2, None, 4.5, None, 2.5),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_CATALOG)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_on_sample_catalog(spark, shop, name):
    assert_same_rows(to_tuples(REPORTS[name](spark, shop)), EXPECTED_REPORTS[name])


def test_category_variants_merge_into_largest_with_ties_broken_by_name(spark, tmp_path):
    products = [
        (1, "ёлки", "ель"),
        (2, "ёлки", None, "хвоя"),
        (3, " Елки\xa0", None, "шишка"),
        (4, "шары", "шар"),
        (5, "Шары", "Шар"),
        (6, None, "ель"),
    ]
    data_dir = write_tables(tmp_path, products=products)
    expected_variants = [(" Елки\xa0", 1, "ёлки", 2), ("шары", 1, "Шары", 1)]
    assert_same_rows(
        to_tuples(REPORTS["category_spellings"](spark, data_dir)), expected_variants
    )
    expected_index = [("ёлки", 2, "ель, хвоя", 2, 2), ("Шары", 2, "шар", 2, 2)]
    assert_same_rows(
        to_tuples(REPORTS["merged_category_index"](spark, data_dir)), expected_index
    )


def test_homoglyph_keywords_mix_cyrillic_with_only_latin_homoglyphs(spark, tmp_path):
    a = "\N{LATIN SMALL LETTER A}"
    o = "\N{LATIN SMALL LETTER O}"
    products = [(1, "Разное", None, f"л{a}мпа л{a}мпа лампа ст{o}л {a}{o} сумкz")]
    actual_df = REPORTS["lookalike_keywords"](
        spark, write_tables(tmp_path, products=products)
    )
    assert_same_rows(
        to_tuples(actual_df), [(f"л{a}мпа", 2, "лампа", 1), (f"ст{o}л", 1, "стол", 0)]
    )


def test_bucket_weights_with_hash_collision_and_tied_counts(spark, tmp_path):
    words = [first + second for first in "абвгдежз" for second in "абвгдежз"]
    words_by_bucket = by_hand.group_by_label(map(by_hand.bucket, words), words)
    bucket, (first_word, second_word, *_) = max(
        words_by_bucket.items(), key=lambda group: len(group[1])
    )
    products = [
        (n, "Разное", str(n), f"{second_word} {first_word}" if n < 5 else None)
        for n in range(7)
    ]
    data_dir = write_tables(tmp_path, products=products)
    rows = sorted(to_tuples(REPORTS["bucket_weights"](spark, data_dir)))
    assert_same_rows(
        [rows.pop(bucket)], [(bucket, 5, log(8 / 6), 2, 10, first_word, 0.5)]
    )
    assert len(rows) == 499 and {row[1:] for row in rows} == {
        (0, 0.0, 0, 0, None, None)
    }


def test_outlier_ties_are_broken_by_title_with_nulls_last(spark, tmp_path):
    # Both words have the same weight, and the category's vectors sum to (15, 5).
    products = [(n, "Разное", str(n), "лампа " * 3) for n in range(5)]
    products += [(n, "Разное", str(n) * (n > 5), "сумка") for n in range(5, 10)]
    data_dir = write_tables(tmp_path, products=[*products, (10, "Разное", "10")])
    expected = [("Разное", n - 5, str(n), n, 1 / sqrt(10)) for n in (6, 7, 8)]
    assert_same_rows(to_tuples(REPORTS["category_outliers"](spark, data_dir)), expected)


def test_corrects_typos_to_most_frequent_keyword_at_edit_distance_one(spark, tmp_path):
    products = [
        (n, "Сумки", f"сумка {n}", "кожа ложа" + " рожа" * (n > 0)) for n in range(5)
    ]
    products += [(n, "Лампы", f"лампа {n}", "лужа") for n in range(6)]
    raw_phrases = [
        "СУМКАА",
        "смка  сунка",
        "рожи можа",
        "лыжа кож",
        "кожк",
        "рожак",
        None,
    ]
    phrases = list(enumerate(raw_phrases))
    stop_words = [("Кожк",)]
    data_dir = write_tables(
        tmp_path, products=products, phrases=phrases, stop_words=stop_words
    )
    assert sorted(to_tuples(REPORTS["correct_phrase_spelling"](spark, data_dir))) == [
        (0, "сумка", 1, "Лампы", "Сумки", "words"),
        (1, "сумка сумка", 2, "Лампы", "Сумки", "words"),
        (2, "рожи кожа", 1, "Лампы", "Лампы", "fallback"),
        (3, "лужа кож", 1, "Лампы", "Лампы", "fallback"),
        (4, "кожк", 0, "Лампы", "Лампы", "fallback"),
        (5, "рожак", 0, "Лампы", "Лампы", "fallback"),
        (6, "", 0, "Лампы", "Лампы", "fallback"),
    ]


def test_evaluation_counts_hits_on_holdout_products(spark, tmp_path):
    products = [(1, "Лампы", f"лампа {n}", "свет") for n in range(6)]
    products += [(None, "Сумки", f"сумка {n}", "кожа") for n in range(5)]
    products += [(2, "Сумки", "баул", "лампа свет")]
    products += [(5, "Лампы", "лампа", "свет баул")]
    products += [(10, "Сумки", None, "кожа"), (0, "Сумки", "сумка")]
    actual_df = REPORTS["evaluate_recommendations"](
        spark, write_tables(tmp_path, products=products)
    )
    # The bag with lamp keywords is assigned to the lamp cluster, adding "баул" to its candidates.
    expected = [
        ("Лампы", 1, 1, 1, 3, 2, 1, 2 / 3),
        ("Сумки", 2, 1, 1, 3, 0, 0, 0.0),
        (None, 3, 2, 2, 6, 2, 1, 1 / 3),
    ]
    assert_same_rows(to_tuples(actual_df), expected)
