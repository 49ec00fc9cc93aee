"""Recommend a category, cluster, keywords, SEO title and description for each phrase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.config import SeoCopySettings
from shelfword.execution import run_concurrently, materialize, materialize_as_parquet
from shelfword.functions import seo_copy
from shelfword.operators.clusters import get_dominant_clusters
from shelfword.operators.lookup import Lookup
from shelfword.operators.scoring import CategoryScorer
from shelfword.operators.title_search import clustered_title_words, match_titles
from shelfword.schemas import PRODUCT_KEY, RECOMMENDATIONS


def with_seo_copy(
    df: DataFrame, row_key: Sequence[str], settings: SeoCopySettings
) -> DataFrame:
    """Add ``candidates``, ``adjective``, ``picks``, ``seo_title`` and ``seo_description``.

    ``df`` must have ``phrase``, ``category``, ``product_count``, ``top_keywords``, ``cluster_id``
    and ``cluster_keywords``. Cluster keywords rank after category keywords.
    """
    return _with_seo_texts(_with_candidate_keywords(df, settings), row_key, settings)


def _with_candidate_keywords(df: DataFrame, settings: SeoCopySettings) -> DataFrame:
    """Add the SEO copy columns that depend only on the category and cluster."""
    candidates = seo_copy.get_candidate_keywords(
        F.col("_merged"), F.col("category"), settings
    )
    return (
        df.withColumn("_merged", F.array_union("top_keywords", "cluster_keywords"))
        .withColumn("candidates", candidates)
        .withColumn(
            "adjective", seo_copy.find_first_adjective(F.col("candidates"), settings)
        )
    )


def _with_seo_texts(
    df: DataFrame, row_key: Sequence[str], settings: SeoCopySettings
) -> DataFrame:
    """Add the row-specific SEO copy columns to the output of ``_with_candidate_keywords``."""
    category = F.col("category")
    base_phrase = F.col("_base")
    keywords = seo_copy.sample_keywords(
        F.col("candidates"), F.col("top_keywords"), row_key, settings
    )
    title = seo_copy.seo_title(
        base_phrase, F.col("adjective"), F.col("picks"), category, settings
    )
    description = seo_copy.seo_description(
        base_phrase,
        category,
        F.col("product_count"),
        F.col("cluster_id"),
        F.col("_merged"),
        settings,
    )
    return (
        df.withColumns(
            {"_base": seo_copy.format_base_phrase(F.col("phrase")), "picks": keywords}
        )
        .withColumns({"seo_title": title, "seo_description": description})
        .drop("_base", "_merged")
    )


def _with_empty_cluster_keywords(df: DataFrame) -> DataFrame:
    return df.withColumn("cluster_keywords", F.array().cast("array<string>"))


def _with_null_cluster(df: DataFrame) -> DataFrame:
    return _with_empty_cluster_keywords(
        df.withColumn("cluster_id", F.lit(None).cast("int"))
    )


class ClusterFinder:
    """Assigns each categorized phrase the cluster of a product with a similar title.

    Falls back to the category's dominant cluster. ``titles`` holds the precomputed title words of
    the clustered products, if the index has them.
    """

    def __init__(
        self,
        clustered: DataFrame,
        cluster_keywords: DataFrame | None,
        titles: DataFrame | None,
    ):
        def build_keyword_lookup() -> Lookup | None:
            if cluster_keywords is None:
                return None
            return Lookup(cluster_keywords.dropna(subset="cluster_id"), "cluster_id")

        self._titles, self._usual, self._keywords = run_concurrently(
            clustered.sparkSession,
            lambda: (
                materialize_as_parquet(clustered_title_words(clustered))
                if titles is None
                else titles
            ),
            lambda: Lookup(get_dominant_clusters(clustered), "category"),
            build_keyword_lookup,
        )

    def add_cluster(self, categorized: DataFrame) -> DataFrame:
        """Add ``cluster_id`` to ``(phrase, category)`` rows, which must be unique by phrase."""
        matched = match_titles(materialize(categorized), self._titles, key="phrase")
        cluster_id = F.coalesce("product.cluster_id", "cluster_id").alias("cluster_id")
        return self._usual.join(matched, "left").select(
            *categorized.columns, cluster_id
        )

    def add_keywords(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_keywords`` for each row's ``cluster_id``."""
        if self._keywords is None:
            return _with_empty_cluster_keywords(df)
        joined = self._keywords.join(df, "left")
        return joined.withColumn(
            "cluster_keywords", F.coalesce("cluster_keywords", F.array())
        )


class Recommender:
    """Generates recommendations from a prepared index, reusable across DataFrames of phrases.

    Without ``clusters``, ``cluster_id`` is null. An empty category index raises an error.
    """

    def __init__(
        self,
        scorer: CategoryScorer,
        clusters: ClusterFinder | None = None,
        settings: SeoCopySettings = SeoCopySettings(),
    ):
        scorer.require_categories()
        self.scorer = scorer
        self.clusters = clusters
        self.settings = settings

    def recommend(self, phrases: DataFrame) -> DataFrame:
        """Return one recommendation per row. Each needs a unique ``query_id`` and a ``phrase``."""
        queries = materialize(phrases.select("query_id", "phrase"))
        assignments = self._places(queries)
        joined = self._candidates(assignments).join(assignments.join(queries))
        recommendations = _with_seo_texts(joined, ["query_id"], self.settings)
        keyword_cols = {
            "category_keywords": F.slice(
                "top_keywords", 1, self.settings.shown_keywords
            ),
            "cluster_keywords": F.slice(
                "cluster_keywords", 1, self.settings.shown_keywords
            ),
        }
        return recommendations.withColumns(keyword_cols).select(*RECOMMENDATIONS.names)

    def _places(self, queries: DataFrame) -> Lookup:
        """Map each distinct phrase to its category, and to its cluster if the index has any."""
        categorized = self.scorer.best(queries.select("phrase").distinct()).select(
            "phrase", "category"
        )
        return Lookup(
            self.clusters.add_cluster(categorized) if self.clusters else categorized,
            "phrase",
        )

    def _candidates(self, assignments: Lookup) -> Lookup:
        """Compute the candidate keywords once for each assigned (category, cluster) pair."""
        pairs = assignments.table.drop("phrase").distinct()
        enriched = (
            self.clusters.add_keywords(pairs)
            if self.clusters
            else _with_null_cluster(pairs)
        )
        candidates = _with_candidate_keywords(
            self.scorer.categories.join(enriched), self.settings
        )
        return Lookup(candidates.drop("name_stems"), *pairs.columns)


def generate_catalog_seo_copy(
    catalog: DataFrame, index: DataFrame, settings: SeoCopySettings = SeoCopySettings()
) -> DataFrame:
    """Generate an SEO title and description for each titled product from its title and category."""
    titled = catalog.select(*PRODUCT_KEY, "sku_id").where(
        F.col("raw_title").isNotNull()
    )
    joined = (
        Lookup(index, "category").join(titled).withColumn("phrase", F.col("raw_title"))
    )
    return with_seo_copy(_with_null_cluster(joined), PRODUCT_KEY, settings).select(
        *titled.columns, "candidates", "adjective", "seo_title", "seo_description"
    )
