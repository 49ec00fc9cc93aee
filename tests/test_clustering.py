"""Tests for k-means and clustering metrics against dense NumPy and MLlib reference results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings
from shelfword.errors import MissingInputError
from shelfword.operators import clusters, kmeans
from shelfword.operators.features import Features, build_catalog_features
from shelfword.plans.clustering import choose_cluster_count, fit_model, refit_model
from shelfword.queries import clustering, inputs
from shelfword.sources import files, tables
from shelfword.sources.models import load_model
from tests import by_hand
from tests.support import assert_same_rows, to_dicts, create_df, to_tuples, write_tables


def make_product_rows(*descriptions: str) -> list[tuple]:
    return [
        (sku_id, "Разное", str(sku_id), text)
        for sku_id, text in enumerate(descriptions)
    ]


def test_seeded_fit_converges_with_low_cost(spark, catalog_dir):
    rows = sorted(to_tuples(clustering.kmeans_fit(spark, catalog_dir)))
    assert [row[:2] for row in rows] == list(np.ndindex(30, 500))
    centres = np.array([row[2] for row in rows]).reshape(30, 500)
    catalog = by_hand.catalog(catalog_dir)
    labels, distances = by_hand.nearest(catalog.vectors, centres)
    assert [row[3] for row in rows] == list(
        np.bincount(labels, minlength=30).repeat(500)
    )
    assert distances.sum() <= 1.05 * by_hand.cost(
        catalog.vectors, catalog.category_means()
    )
    next_centres = by_hand.run_kmeans_iterations(catalog.vectors, centres, 1)
    assert by_hand.cost(catalog.vectors, next_centres) >= 0.99 * distances.sum()


def test_different_seeds_recover_well_separated_categories(spark, tmp_path):
    letters = "абвгдежзиклмнопрстуфхцчшщыэюяё"
    products = [
        (0, category, str(i), f"{category * 3} " * 20 + f"вид{suffix}")
        for category in letters
        for i, suffix in enumerate(letters)
    ]
    data_dir = write_tables(tmp_path, products=products)
    features = inputs.features(spark, data_dir)
    catalog = by_hand.catalog(data_dir)
    fits = [kmeans.fit(features, ClusterSettings(seed=seed)) for seed in (42, 43)]
    assert not np.array_equal(fits[0].centres, fits[1].centres)
    stability_rows = to_dicts(clustering.cluster_stability(spark, data_dir))
    # Categories whose words share a hash bucket are indistinguishable; all others must separate.
    buckets = [by_hand.bucket(name * 3) for name in catalog.column("category")]
    for fitted, column in zip(fits, ("cluster_a", "cluster_b")):
        assert fitted.cost <= 1.05 * by_hand.cost(
            catalog.vectors, catalog.category_means()
        )
        labels, _ = by_hand.nearest(catalog.vectors, fitted.centres)
        assert all(
            len(set(group)) == 1
            for group in by_hand.group_by_label(labels, buckets).values()
        )
        assert np.array_equal(catalog.aligned(stability_rows, column), labels)


def test_fit_warns_and_returns_last_centres_at_max_iterations(spark, caplog):
    collinear_rows = [([0], [count]) for count in range(100)]
    points_df = spark.createDataFrame(
        collinear_rows, "buckets array<int>, counts array<int>"
    )
    vectors = kmeans.VectorSet(points_df, np.ones(1))
    initial_centres = np.array([[0.0], [1.0]])
    assert vectors.settle([initial_centres], moves=1)[0].centres.tolist() == [[0], [50]]
    assert "hasn't settled" in caplog.text
    caplog.clear()
    assert vectors.settle([initial_centres], moves=10)[0].sizes == pytest.approx(
        [50, 50], abs=2
    )
    assert not caplog.text


def test_fit_is_independent_of_partitioning(spark, small_dir):
    features = inputs.features(spark, small_dir)
    repartitioned_df = features.vectors.repartition(kmeans.MAX_COLLECTED_TASKS + 1)
    settings = ClusterSettings(max_iterations=3)
    fitted = kmeans.fit(
        Features(repartitioned_df, features.stop_words, features.idf), settings
    )
    assert np.array_equal(fitted.centres, kmeans.fit(features, settings).centres)


def test_cluster_count_is_capped_by_distinct_vectors(spark):
    products_df = create_df(
        spark, "products", make_product_rows(*["а"] * 400, *["б"] * 6, "1")
    )
    assert sorted(kmeans.fit(build_catalog_features(products_df, ())).sizes) == [
        1,
        6,
        400,
    ]


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_centres(spark, small_dir):
    features = inputs.features(spark, small_dir)
    initial_centres = np.tile(np.linspace(0, 1, 500), (31, 1))
    (assignment,) = kmeans.VectorSet(features.vectors, features.idf).assign(
        [initial_centres]
    )
    assert assignment.sizes[0] == assignment.sizes.sum()
    assert np.array_equal(assignment.means()[1:], initial_centres[1:])


def test_fit_from_category_means_matches_reference(spark, catalog_dir):
    rows = to_dicts(clustering.kmeans_from_category_means(spark, catalog_dir))
    catalog = by_hand.catalog(catalog_dir)
    labels, distances = by_hand.clusters_from_categories(catalog_dir)
    assert np.array_equal(catalog.aligned(rows, "cluster_id"), labels)
    assert catalog.aligned(rows, "squared_distance") == pytest.approx(distances)


def test_cluster_profiles_match_reference(spark, catalog_dir):
    catalog = by_hand.catalog(catalog_dir)
    labels, distances = by_hand.clusters_from_categories(catalog_dir)
    expected = []
    for label, members in by_hand.group_by_label(
        labels.tolist(), catalog.products
    ).items():
        names = [member["category"] for member in members]
        top_category = by_hand.most_common(names)
        words = (
            ", ".join(by_hand.top_words(member["keywords"] for member in members))
            or None
        )
        mean_dist = float(distances[labels == label].mean())
        share = names.count(top_category) / len(names)
        expected.append(
            (label, len(names), len(set(names)), top_category, share, mean_dist, words)
        )
    assert_same_rows(
        to_tuples(clustering.cluster_profiles(spark, catalog_dir)), expected
    )


def test_cluster_top_words_match_reference(spark, catalog_dir):
    catalog = by_hand.catalog(catalog_dir)
    labels, _ = by_hand.clusters_from_categories(catalog_dir)
    expected = [
        (label, word, sum(doc.count(word) for doc in docs), rank)
        for label, docs in by_hand.group_by_label(
            labels.tolist(), catalog.column("keywords")
        ).items()
        for rank, word in enumerate(by_hand.top_words(docs), 1)
    ]
    assert_same_rows(
        to_tuples(clustering.cluster_top_words(spark, catalog_dir)), expected
    )


def test_refit_warm_starts_from_saved_centres(spark, catalog_dir):
    rows = to_dicts(clustering.refit_clusters(spark, catalog_dir))
    old = by_hand.catalog(catalog_dir)
    new = by_hand.catalog(catalog_dir, "products_and_records")
    centres = by_hand.centres_from_categories(catalog_dir)
    vectors = new.counts * old.idf
    labels, _ = by_hand.nearest(
        vectors, by_hand.run_kmeans_iterations(vectors, centres, 10)
    )
    assert np.array_equal(new.aligned(rows, "cluster_id"), labels)
    old_labels = dict(
        zip(map(by_hand.key, old.products), by_hand.nearest(old.vectors, centres)[0])
    )
    assert all(
        row["old_cluster_id"] == old_labels.get(by_hand.key(row)) for row in rows
    )


def test_failed_refit_preserves_previous_model(spark, small_dir, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    with pytest.raises(MissingInputError, match="No clustering model"):
        load_model(spark, path)
    old = fit_model(inputs.features(spark, small_dir), path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        write_text = files.write_text
        patch.setattr(
            files, "write_text", lambda s, p, text: write_text(s, p, text[:99]) or 1 / 0
        )
        refit_model(inputs.load_feed_products(spark, small_dir), path)
    assert np.array_equal(load_model(spark, path).centres, old.centres)
    refit_model(inputs.load_feed_products(spark, small_dir), path)
    new = load_model(spark, path)
    assert np.array_equal(new.idf, old.idf) and not np.array_equal(
        new.centres, old.centres
    )


def test_new_products_are_assigned_to_nearest_saved_centre(spark, catalog_dir):
    labelled = to_dicts(clustering.assign_new_products(spark, catalog_dir))
    rows_by_origin = by_hand.group_by_label(
        [row["origin"] for row in labelled], labelled
    )
    centres = kmeans.fit(inputs.features(spark, catalog_dir)).centres
    train = by_hand.catalog(catalog_dir)
    means = by_hand.run_kmeans_iterations(train.vectors, centres, 1)
    for origin, catalog in (
        ("catalog", train),
        ("feed", by_hand.catalog(catalog_dir, "records")),
    ):
        labels, _ = by_hand.nearest(catalog.counts * train.idf, centres)
        assert np.array_equal(
            catalog.aligned(rows_by_origin[origin], "cluster_id"), labels
        )
        assert list(
            catalog.aligned(rows_by_origin[origin], "sku_id")
        ) == catalog.column("sku_id")
        assert (
            np.mean(by_hand.nearest(catalog.counts * train.idf, means)[0] == labels)
            >= 0.9
        )


def test_phrases_are_assigned_to_most_similar_centre(spark, catalog_dir):
    phrases = by_hand.query("FROM phrases", catalog_dir)
    stop_words = by_hand.stop_words(catalog_dir)
    counts = by_hand.term_counts(
        [by_hand.extract_keywords([row["phrase"]], stop_words) for row in phrases]
    )
    centres = by_hand.centres_from_categories(catalog_dir)
    expected = []
    for row, vector in zip(phrases, counts * by_hand.catalog(catalog_dir).idf):
        norm_products = np.linalg.norm(centres, axis=1) * np.linalg.norm(vector)
        similarities = centres @ vector / np.where(norm_products > 0, norm_products, 1)
        best_match = int(similarities.round(12).argmax()), float(similarities.max())
        expected.append(
            (row["query_id"], *(best_match if best_match[1] > 0 else (None, None)))
        )
    assert_same_rows(
        to_tuples(clustering.phrase_nearest_cluster(spark, catalog_dir)), expected
    )


def test_cluster_silhouettes_match_pairwise_reference(spark, catalog_dir):
    rows = to_dicts(clustering.cluster_silhouette(spark, catalog_dir))
    catalog = by_hand.catalog(catalog_dir)
    expected = by_hand.compute_silhouettes(
        catalog.vectors, catalog.aligned(rows, "cluster_id")
    )
    assert catalog.aligned(rows, "silhouette") == pytest.approx(expected, abs=1e-9)
    (mean,) = {row["mean_silhouette"] for row in rows}
    assert mean == pytest.approx(expected.mean())


def test_category_silhouettes_match_pairwise_reference(spark, catalog_dir):
    catalog = by_hand.catalog(catalog_dir)
    names = catalog.column("category")
    groups = by_hand.group_by_label(
        names, by_hand.compute_silhouettes(catalog.vectors, names)
    )
    expected = [
        (name, len(scores), float(np.mean(scores))) for name, scores in groups.items()
    ]
    assert_same_rows(
        to_tuples(clustering.category_silhouette(spark, catalog_dir)), expected
    )


@pytest.mark.parametrize("texts", [["а"], ["а"] * 7])
def test_silhouette_is_null_for_single_group(spark, tmp_path, texts):
    data_dir = write_tables(tmp_path, products=make_product_rows(*texts))
    assert to_tuples(clustering.category_silhouette(spark, data_dir)) == [
        ("Разное", len(texts), None)
    ]
    silhouette_rows = to_tuples(clustering.cluster_silhouette(spark, data_dir))
    assert {row[2:] for row in silhouette_rows} == {(0, None, None)}
    trials = to_dicts(clustering.choose_cluster_count(spark, data_dir))
    assert [row["k"] for row in trials if row["chosen"]] == [10]
    stability_rows = to_dicts(clustering.cluster_stability(spark, data_dir))
    assert {row["adjusted_rand"] for row in stability_rows} == {1}


def test_choose_cluster_count_saves_model_with_best_silhouette(
    spark, short_dir, tmp_path
):
    rows = to_dicts(
        choose_cluster_count(inputs.features(spark, short_dir), str(tmp_path))
    )
    vectors = by_hand.catalog(short_dir).vectors
    assert [row["k"] for row in rows] == [10, 20, 30, 40, 50]
    for row in rows:
        assert (
            row["product_count"] == len(vectors)
            and 1 <= row["clusters_used"] <= row["k"]
        )
        assert row["baseline_cost"] == pytest.approx(
            by_hand.cost(vectors, [vectors.mean(axis=0)])
        )
        assert row["cost"] <= row["baseline_cost"]
    category_means = by_hand.catalog(short_dir).category_means()
    assert rows[2]["cost"] <= 1.05 * by_hand.cost(vectors, category_means)
    (chosen,) = (row for row in rows if row["chosen"])
    assert chosen["silhouette"] == max(row["silhouette"] for row in rows)
    labels, distances = by_hand.nearest(
        vectors, load_model(spark, str(tmp_path)).centres
    )
    assert chosen["cost"] == pytest.approx(distances.sum())
    assert chosen["silhouette"] == pytest.approx(
        by_hand.compute_silhouettes(vectors, labels).mean()
    )


def test_stability_matches_pairwise_adjusted_rand_index(spark, short_dir):
    rows = to_dicts(clustering.cluster_stability(spark, short_dir))
    catalog = by_hand.catalog(short_dir)
    pairs = np.triu_indices(len(rows), 1)
    labellings = (
        catalog.aligned(rows, column) for column in ("cluster_a", "cluster_b")
    )
    same_a, same_b = (labels[pairs[0]] == labels[pairs[1]] for labels in labellings)
    chance = same_a.mean() * same_b.mean()
    expected = ((same_a & same_b).mean() - chance) / (
        (same_a.mean() + same_b.mean()) / 2 - chance
    )
    (adjusted_rand,) = {row["adjusted_rand"] for row in rows}
    assert adjusted_rand == pytest.approx(expected) and adjusted_rand < 1


def test_category_cluster_mix_matches_reference(spark, catalog_dir):
    catalog = by_hand.catalog(catalog_dir)
    centres = kmeans.fit(inputs.features(spark, catalog_dir)).centres
    labels = by_hand.nearest(catalog.vectors, centres)[0].tolist()
    expected = [
        (
            name,
            cid,
            ids.count(cid),
            len(ids),
            ids.count(cid) / len(ids),
            cid == by_hand.most_common(ids),
        )
        for name, ids in by_hand.group_by_label(
            catalog.column("category"), labels
        ).items()
        for cid in set(ids)
    ]
    assert_same_rows(
        to_tuples(clustering.category_cluster_mix(spark, catalog_dir)), expected
    )


def test_fit_unpersists_cached_data(spark, small_dir):
    products_df = tables.products(spark, small_dir).where(F.col("category").isNotNull())
    kmeans.fit_from_categories(build_catalog_features(products_df, ()))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
