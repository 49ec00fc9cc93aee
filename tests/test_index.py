"""Tests for index building and the reports that compare its keyword lists."""

import itertools
import random

import numpy as np
import pytest

from shelfword import schemas
from shelfword.execution import session_settings
from shelfword.operators import related
from shelfword.operators.catalog import deduplicate
from shelfword.operators.keywords import build_category_index
from shelfword.queries import inputs, keywords, keywords_sql
from shelfword.sources import files, stop_lists, tables
from shelfword.sources.versions import Version
from tests import by_hand
from tests.support import (
    assert_same_rows,
    to_dicts,
    create_df,
    get_physical_plan,
    to_tuples,
)

STOP_WORDS = ("для", "из")
PRODUCTS = [
    (1, "Платья", "Платье летнее", "Платье из хлопка, 100%"),
    (2, "Платья", "Платье летнее", "дубликат"),
    (3, "Платья", "платье летнее", "для пляжа XL"),
    (4, None, "Сумка", "кожа"),
    (5, "ТВ", "ТВ 32", None),
]


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "index")


def test_index_files_are_clustered_by_category(spark, small_dir):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        version = Version.latest(spark, inputs.build_and_save_index(spark, small_dir))
    for table in ("clustered_products", "title_words", "products", "counts"):
        pairs = to_tuples(
            version.read(table).select("category", "_metadata.file_name").distinct()
        )
        categories, file_names = map(set, zip(*pairs))
        assert len(file_names) > 1 and len(pairs) < len(categories) + 8


def test_index_tables_are_consistent(spark, catalog_dir):
    rows = to_dicts(keywords.build_index(spark, catalog_dir))
    catalog = by_hand.catalog(catalog_dir)
    labels = catalog.aligned(rows, "cluster_id")
    assert list(catalog.aligned(rows, "sku_id")) == catalog.column("sku_id")
    assert set(labels) <= set(range(30))

    cluster_vectors = by_hand.group_by_label(labels, catalog.vectors).values()
    cost = sum(
        ((vectors - np.mean(vectors, axis=0)) ** 2).sum() for vectors in cluster_vectors
    )
    assert cost <= 1.05 * by_hand.cost(catalog.vectors, catalog.category_means())

    groups = by_hand.group_by_label(labels, catalog.column("keywords"))
    top_words = {
        label: ", ".join(by_hand.top_words(docs)) or None
        for label, docs in groups.items()
    }
    entries = {
        e["category"]: e
        for e in by_hand.query(keywords_sql.CATEGORY_INDEX, catalog_dir)
    }
    for row in rows:
        assert row["cluster_keywords"] == top_words[row["cluster_id"]]
        for column in ("top_keywords", "total_keyword_count", "product_count"):
            assert row[column] == entries.get(row["category"], {}).get(column)


def test_volume_benchmark_scales_up_to_full_catalog(spark, short_dir):
    rows = to_dicts(keywords.index_volume_benchmark(spark, short_dir))
    counts = [row["record_count"] for row in rows]
    assert (
        counts == sorted(set(counts))
        and counts[-1] == tables.products(spark, short_dir).count()
    )
    assert rows[-1]["product_count"] == len(by_hand.catalog(short_dir).products)
    for row in rows:
        assert row["records_per_second"] == pytest.approx(
            row["record_count"] / row["seconds"]
        )
        assert -1 <= row["silhouette"] <= 1


def test_deduplication_is_order_independent_and_idempotent(spark, awkward_dir):
    raw_df = tables.products(spark, awkward_dir)
    deduped_df = deduplicate(raw_df)
    assert_same_rows(
        to_tuples(deduplicate(raw_df.union(raw_df).repartition(7))),
        to_tuples(deduped_df),
    )
    assert_same_rows(to_tuples(deduplicate(deduped_df)), to_tuples(deduped_df))


def test_category_index_scans_once_with_column_pruning_and_filter_pushdown(
    spark, small_dir
):
    plan = get_physical_plan(
        build_category_index(tables.products(spark, small_dir), STOP_WORDS)
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Python" not in plan
    assert (
        "struct<sku_id:bigint,category:string,raw_title:string,description:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(category)" in plan


@pytest.mark.parametrize(
    ("rare_lists", "size"), [(0, 10), (8, 10), (1000, 10), (3, 40)]
)
def test_related_categories_are_exact_with_skewed_keywords(
    spark, monkeypatch, rare_lists, size
):
    monkeypatch.setattr(related, "BLOCK_ROWS", 40)
    rng = random.Random(rare_lists)
    vocab = [f"w{n}" for n in range(60)]
    weights = [1 / (n + 1) for n in range(60)]
    word_sets = {
        f"c{n}": set(rng.choices(vocab, weights, k=rng.randint(1, size)))
        for n in range(150)
    }
    word_sets |= {f"equal{n}": set(vocab[:size]) for n in range(30)}
    word_sets |= {f"nearly{n}": {*vocab[1:size], f"own{n}"} for n in range(30)}
    rows = [(name, sorted(words), 1, 1) for name, words in word_sets.items()]
    index_df = spark.createDataFrame(rows, schemas.CATEGORY_KEYWORDS)
    expected = []
    for name, left in word_sets.items():
        scores = [
            (-len(left & right) / len(left | right), other)
            for other, right in word_sets.items()
        ]
        matches = [
            (neg_score, other)
            for neg_score, other in scores
            if neg_score and other != name
        ]
        for rank, (neg_score, other) in enumerate(sorted(matches)[:5], 1):
            expected.append(
                (name, other, rank, len(left & word_sets[other]), -neg_score)
            )
    assert_same_rows(
        to_tuples(related.related_categories(index_df, 5, rare_lists)), expected
    )


def test_stop_words_load_from_text_parquet_or_spark_defaults(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "words.txt").write_text("Для\nиз\nдля\n", encoding="utf-8")
    assert stop_lists.read_stop_words(spark, str(tmp_path / "words.txt")) == STOP_WORDS
    assert "из-за" in stop_lists.read_stop_words(
        spark, f"{awkward_dir}/stop_words.parquet"
    )
    assert "для" in stop_lists.read_stop_words(spark)


def test_category_index_supports_large_stop_word_list(spark):
    words = ["".join(letters) for letters in itertools.product("абвгдежзикл", repeat=5)]
    stop_words = stop_lists.collect_stop_words(
        create_df(spark, "stop_words", zip(words))
    )
    products_df = create_df(
        spark, "products", [(1, "ТВ", f"{words[0]} экран {words[-1]}")]
    )
    assert len(stop_words) > 150_000
    assert to_tuples(build_category_index(products_df, stop_words)) == [
        ("ТВ", ["экран"], 1, 1)
    ]
