"""Test that updates to stored tables are atomic and idempotent."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfword.errors import MissingInputError, UnusableInputError
from shelfword.execution import session_settings
from shelfword.operators.keywords import build_category_index
from shelfword.plans import upsert
from shelfword.plans.recommend import recommend
from shelfword.plans.refresh import (
    read_category_index,
    refresh_category_index,
    refresh_index,
)
from shelfword.queries import keywords
from shelfword.sources import files, tables, versions
from shelfword.sources.versions import TableAppend, Version
from tests import by_hand
from tests.support import assert_same_rows, create_feed_df, create_df, to_tuples


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "state 100%")


def test_appends_are_compacted_and_old_versions_stay_readable(spark, path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 2)
    history = [Version.latest(spark, path)]
    for size in (1, 2, 3):
        table_append = TableAppend(spark.range(size), lambda df: df.distinct())
        history.append(history[-1].commit({"ids": table_append}, size=size))
    assert [version.read("ids").count() for version in history[1:]] == [1, 3, 3]
    assert Version.latest(spark, path) == history[-1]
    assert len(history[-1].unused_folders()) == 2
    with pytest.raises(MissingInputError):
        history[0].read("ids")


def test_commit_from_stale_version_fails(spark, path):
    base_version = Version.latest(spark, path)
    base_version.commit({"ids": spark.range(1)})
    with pytest.raises(FileExistsError):
        base_version.commit({"ids": spark.range(2)})
    assert Version.latest(spark, path).read("ids").count() == 1


def test_merge_is_atomic_and_idempotent(spark, path, monkeypatch):
    def read_stored_rows() -> list[tuple]:
        return to_tuples(
            upsert.read_products(spark, path).select("sku_id", "category", "action")
        )

    upsert.store_products(
        create_df(spark, "products", [(1, "а"), (1, "б"), (None, "")]), path
    )
    lines_df = create_feed_df(
        spark, ['{"id":1,"subj_name":"в"}', '{"id":2}', "{}", '{"id":"x"}', "bad"]
    )
    rows_before = read_stored_rows()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        upsert.merge_feed(lines_df, path)
    assert_same_rows(read_stored_rows(), rows_before)
    for action in ("inserted", "updated"):
        assert upsert.merge_feed(lines_df, path) == 2
        assert_same_rows(
            read_stored_rows(),
            [(1, "в", "updated"), (2, None, action), (None, "", "kept")],
        )


def test_out_of_order_refreshes_match_full_build(spark, awkward_dir, path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 2)
    products_df = tables.products(spark, awkward_dir)
    stop_words = ("для",)
    for bucket in (3, 0, 2, 0, 1):
        batch_df = products_df.where(
            F.pmod(F.xxhash64("description", "sku_id"), F.lit(4)) == bucket
        )
        index_df = refresh_category_index(batch_df, path, stop_words)
    assert_same_rows(
        to_tuples(index_df), to_tuples(build_category_index(products_df, stop_words))
    )


def test_refresh_removes_keywords_of_replaced_product(spark, path, monkeypatch):
    def refresh(*rows: tuple) -> list[tuple]:
        return sorted(
            to_tuples(
                refresh_category_index(create_df(spark, "products", rows), path, ())
            )
        )

    lamps_row = ("Лампы", ["лампа"], 1, 1)
    old_tv_row = ("ТВ", ["старый"], 1, 1)
    assert refresh((5, "ТВ", None, "старый"), (6, "Лампы", "лампа")) == [
        lamps_row,
        old_tv_row,
    ]
    assert refresh((9, "ТВ", "", "поздний"), (None, "ТВ", None, "безымянный")) == [
        lamps_row,
        old_tv_row,
    ]
    assert Version.latest(spark, path).number == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        refresh((4, "ТВ", None, "новый"))
    assert sorted(to_tuples(read_category_index(spark, path))) == [
        lamps_row,
        old_tv_row,
    ]
    assert refresh((4, "ТВ", None, "новый")) == [lamps_row, ("ТВ", ["новый"], 1, 1)]
    assert refresh((3, "ТВ", None, "hd")) == [lamps_row]
    assert refresh((7, "ТВ", "экран")) == [lamps_row, ("ТВ", ["экран"], 1, 2)]


def test_refresh_rejects_different_stop_words(spark, path):
    products_df = create_df(spark, "products", [(1, "Лампы", "лампа")])
    refresh_category_index(products_df, path, ("для",))
    with pytest.raises(UnusableInputError, match="other keyword rules"):
        refresh_category_index(products_df, path, ("лампа",))


def test_small_appends_do_not_rewrite_base_folder(spark, path):
    version = Version.latest(spark, path).commit({"ids": spark.range(10_000)})
    (base_folder,) = version.tables["ids"]["folders"]
    for _ in range(40):
        version = version.commit({"ids": TableAppend(spark.range(0, 5, 1, 1))})
    folders = version.tables["ids"]["folders"]
    assert folders[0] == base_folder and len(folders) <= versions.MAX_FOLDERS
    assert version.read("ids").count() == 10_200


def test_refresh_does_not_read_descriptions_of_unaffected_categories(spark, path):
    rows = [(5, f"к{i:03}", "лампа", "старая") for i in range(400)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        refresh_category_index(create_df(spark, "products", rows), path, ())
    # Deliberately make the description column numeric in unaffected files so that reading it fails.
    num_corrupted = 0
    for file in Path(path, "data").glob("products-*/*.parquet"):
        if "к000" not in (table := pq.read_table(file))["category"].to_pylist():
            pq.write_table(table.set_column(3, "description", table["sku_id"]), file)
            file.with_name(f".{file.name}.crc").unlink()
            num_corrupted += 1
    index_df = refresh_category_index(
        create_df(spark, "products", [(1, "к000", "лампа")]), path, ()
    )
    assert num_corrupted > 1 and min(to_tuples(index_df)) == ("к000", ["лампа"], 1, 1)


def test_refresh_assigns_clusters_with_existing_model(spark, catalog_dir):
    old_catalog = by_hand.catalog(catalog_dir)
    new_catalog = by_hand.catalog(catalog_dir, "products_and_records")
    centres = by_hand.centres_from_categories(catalog_dir)
    old_labels = by_hand.nearest(old_catalog.vectors, centres)[0]
    old_assignments = {
        by_hand.key(p): (p["sku_id"], label)
        for p, label in zip(old_catalog.products, old_labels)
    }
    labels = by_hand.nearest(new_catalog.counts * old_catalog.idf, centres)[0].tolist()
    keywords_by_cluster, keywords_by_category = (
        {
            group: ", ".join(by_hand.top_words(keyword_lists)) or None
            for group, keyword_lists in groups.items()
        }
        for groups in (
            by_hand.group_by_label(labels, new_catalog.column("keywords")),
            by_hand.group_by_label(
                new_catalog.column("category"), new_catalog.column("keywords")
            ),
        )
    )
    expected = []
    for product, label in zip(new_catalog.products, labels):
        key = by_hand.key(product)
        assignment = (product["sku_id"], label)
        status = {None: "new", assignment: "same"}.get(
            old_assignments.get(key), "changed"
        )
        expected.append(
            (
                *key,
                *assignment,
                status,
                keywords_by_cluster[label],
                keywords_by_category[key[0]],
            )
        )
    rows = to_tuples(keywords.refresh_cluster_keywords(spark, catalog_dir))
    assert_same_rows([row[:7] for row in rows], expected)
