"""Brute-force reference implementations of logic that SQL can't express, for small catalogs."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.ml.feature import HashingTF

from shelfword.queries import recommendations_sql
from shelfword.queries.shared_sql import FEED_CTES, SCORING_CTES, build_index_ctes
from tests.support import run_sql


def query(statement: str, folder: str) -> list[dict]:
    return run_sql(statement, folder).to_pylist()


def key(row: dict) -> tuple:
    return row["category"], row["raw_title"]


@cache
def stop_words(folder: str) -> frozenset[str]:
    return frozenset(row["word"].lower() for row in query("FROM stop_words", folder))


def extract_keywords(
    texts: Iterable[str | None], stop_list: Iterable[str]
) -> list[str]:
    tokens = " ".join(filter(None, texts)).lower().split()
    alpha_tokens = ("".join(filter(str.isalpha, token)) for token in tokens)
    return [word for word in alpha_tokens if word and word not in stop_list]


def top_words(word_lists: Iterable[list[str]]) -> list[str]:
    counts = Counter(word for words in word_lists for word in words if len(word) >= 3)
    return sorted(counts, key=lambda word: (-counts[word], word))[:10]


def most_common(values: Iterable):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def group_by_label(labels: Iterable, values: Iterable) -> dict[object, list]:
    groups = defaultdict(list)
    for label, value in zip(labels, values):
        groups[label].append(value)
    return groups


@cache
def _get_hashing_tf() -> HashingTF:
    return HashingTF(numFeatures=500)


@cache
def bucket(word: str) -> int:
    return _get_hashing_tf().indexOf(word)


def term_counts(word_lists: list[list[str]]) -> np.ndarray:
    counts = np.zeros((len(word_lists), 500))
    for row, words in enumerate(word_lists):
        for word in words:
            counts[row, bucket(word)] += 1
    return counts


@dataclass(frozen=True, eq=False)
class Catalog:
    """Deduplicated products with their keywords, and their dense vectors in the same order."""

    products: list[dict]
    counts: np.ndarray

    @property
    def idf(self) -> np.ndarray:
        doc_freq = (self.counts > 0).sum(axis=0)
        return np.where(
            doc_freq >= 5, np.log((len(self.counts) + 1) / (doc_freq + 1)), 0
        )

    @property
    def vectors(self) -> np.ndarray:
        return self.counts * self.idf

    def column(self, name: str) -> list:
        return [product[name] for product in self.products]

    def aligned(self, rows: list[dict], name: str) -> np.ndarray:
        """Return a column of ``rows`` in catalog order, asserting exactly one row per product."""
        values = {key(row): row[name] for row in rows}
        assert len(rows) == len(values) == len(self.products)
        return np.array([values[key(product)] for product in self.products])

    def category_means(self) -> np.ndarray:
        groups = group_by_label(self.column("category"), self.vectors)
        top_categories = sorted(groups, key=lambda name: (-len(groups[name]), name))[
            :30
        ]
        return np.array([np.mean(groups[name], axis=0) for name in top_categories])


@cache
def catalog(folder: str, source: str = "products") -> Catalog:
    ctes = f"{FEED_CTES}, {build_index_ctes(source)}"
    products = query(f"WITH {ctes} SELECT * EXCLUDE stop_list FROM keyworded", folder)
    return Catalog(products, term_counts([product["keywords"] for product in products]))


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array([((vectors - centre) ** 2).sum(axis=1) for centre in centres])
    return distances.round(9).argmin(axis=0), distances.min(axis=0)


def cost(vectors: np.ndarray, centres: np.ndarray) -> float:
    return nearest(vectors, centres)[1].sum()


def run_kmeans_iterations(
    vectors: np.ndarray, centres: np.ndarray, iterations: int
) -> np.ndarray:
    centres = centres.copy()
    for _ in range(iterations):
        for label, members in group_by_label(
            nearest(vectors, centres)[0], vectors
        ).items():
            centres[label] = np.mean(members, axis=0)
    return centres


@cache
def centres_from_categories(folder: str) -> np.ndarray:
    return run_kmeans_iterations(
        catalog(folder).vectors, catalog(folder).category_means(), 10
    )


def clusters_from_categories(folder: str) -> tuple[np.ndarray, np.ndarray]:
    return nearest(catalog(folder).vectors, centres_from_categories(folder))


def compute_silhouettes(vectors: np.ndarray, labels: Iterable) -> np.ndarray:
    """Compute each vector's silhouette score from all pairwise squared distances."""
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    squared_norms = (vectors**2).sum(axis=1)
    scores = np.zeros(len(vectors))
    for row, cluster in enumerate(clusters):
        if sizes[cluster] > 1:
            totals = np.bincount(
                clusters,
                squared_norms + squared_norms[row] - 2 * (vectors @ vectors[row]),
            )
            means = (
                totals[cluster] / (sizes[cluster] - 1),
                np.delete(totals / sizes, cluster).min(),
            )
            a, b = (mean if mean >= 1e-6 else 0 for mean in means)
            scores[row] = (b - a) / max(a, b) if a != b else 0
    return scores


def candidates(word_list: list[str], category: str) -> list[str]:
    return [word for word in word_list if word not in category.lower()][:8]


def assert_copy(
    row: dict, phrase: str | None, entry: dict, cluster_words: list[str]
) -> None:
    """Check a row's generated SEO copy against its category's ``entry`` in the index."""
    category = entry["category"]
    category_words = entry["top_keywords"]
    merged = list(dict.fromkeys(category_words + cluster_words))
    candidate_words = candidates(merged, category)
    endings = ("ый", "ий", "ая", "ое", "ые", "ие")
    adjective = next((word for word in candidate_words if word.endswith(endings)), None)
    base = (phrase or "").strip().capitalize()
    assert row["category"] == category
    assert row["candidates"] == ", ".join(candidate_words)
    assert row.get("adjective", adjective) == adjective

    prefix = f"{adjective.capitalize()} {base} — " if adjective else f"{base} — "
    suffix = f" | {category}"
    assert row["seo_title"].startswith(prefix) and row["seo_title"].endswith(suffix)
    title_words = row["seo_title"][len(prefix) : -len(suffix)].split(" ")
    if candidate_words:
        assert (
            len(title_words)
            == len(set(title_words) & set(candidate_words))
            == min(3, len(candidate_words))
        )
    else:
        assert title_words == category_words[:3]

    if row.get("cluster_id") is None:
        details = f" ({entry['product_count']} товаров). Характеристики: {', '.join(category_words[:4])}."
    else:
        details = f". ML-кластеризация (KMeans): кластер #{row['cluster_id']}. "
        details += f"Ключевые слова: {', '.join(merged[:5])}."
    assert row["seo_description"] == f"{base} из категории '{category}'{details}"


@cache
def best_categories(folder: str) -> dict[int, dict]:
    return {
        row["query_id"]: row for row in query(f"WITH {SCORING_CTES} FROM best", folder)
    }


def assert_recommendations(
    rows: list[dict], folder: str, labels: Iterable[int]
) -> None:
    """Check the recommendation for every phrase, given each catalog product's cluster label."""
    products = catalog(folder)
    best = best_categories(folder)
    cluster_by_product = dict(zip(map(key, products.products), labels))
    dominant_clusters = {
        c: most_common(v)
        for c, v in group_by_label(products.column("category"), labels).items()
    }
    cluster_words = {
        c: top_words(v)
        for c, v in group_by_label(labels, products.column("keywords")).items()
    }
    matches = {
        row["query_id"]: row for row in query(recommendations_sql.TITLE_MATCH, folder)
    }
    assert sorted(row["query_id"] for row in rows) == sorted(best)
    for row in rows:
        entry = best[row["query_id"]]
        match = matches[row["query_id"]]
        cluster = (
            cluster_by_product[key(match)]
            if match["matched_word"]
            else dominant_clusters[entry["category"]]
        )
        assert (row["cluster_id"], row["product_count"]) == (
            cluster,
            entry["product_count"],
        )
        assert row["category_keywords"] == ", ".join(entry["top_keywords"][:5])
        assert row["cluster_keywords"] == ", ".join(cluster_words[cluster][:5])
        assert_copy(row, entry["phrase"], entry, cluster_words[cluster])
