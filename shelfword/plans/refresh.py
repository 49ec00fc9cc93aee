"""Incrementally update an index with new records.

Alongside the published tables, the index stores the deduplicated products and all word counts,
sorted by category. Incoming records are compared with existing rows that have the same product key.
Only inserted and superseded rows are tokenised and labelled, their counts are applied as signed
deltas, and only the affected categories and clusters are re-ranked. The result matches a full
rebuild over all records so far with the same model, regardless of arrival order or batching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.config import KeywordSettings
from shelfword.errors import MissingInputError, UnusableInputError
from shelfword.execution import materialize
from shelfword.model import ClusterModel
from shelfword.operators.catalog import deduplicate, compute_catalog_deltas
from shelfword.operators.clusters import label_vectors
from shelfword.operators.features import with_term_counts
from shelfword.operators.keywords import (
    merge_word_counts,
    count_words,
    build_keyword_lists,
    with_keywords,
)
from shelfword.operators.lookup import Lookup
from shelfword.operators.title_search import clustered_title_words, first_products
from shelfword.plans.index_tables import (
    LIST_TABLES,
    in_ranges,
    keyword_rules,
    laid_out,
    published_lists,
    with_lists,
    with_revision,
)
from shelfword.schemas import PRODUCT_KEY
from shelfword.sources.index_folder import IndexFolder, latest_labels
from shelfword.sources.versions import TableAppend, Version

Changes = dict[str, DataFrame | TableAppend]


def refresh_index(records: DataFrame, path: str) -> None:
    """Upsert product rows into all index tables at ``path``, using the saved rules and model."""
    version = _open_refreshable_version(records.sparkSession, path)
    if not version.tables:
        raise MissingInputError(f"No index found at {path}; build the index first")
    add_records(version, records)


def refresh_category_index(
    records: DataFrame,
    path: str,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Upsert product rows into a new or existing index and return its category keyword lists."""
    version = open_index(records.sparkSession, path, stop_words, settings)
    return add_records(version, records).read("category_keywords")


def read_category_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published category keyword lists, which stay readable during a refresh."""
    return IndexFolder(spark, path).read("category_keywords")


def saved_stop_words(spark: SparkSession, path: str) -> Sequence[str] | None:
    """Return the stop words that the index at ``path`` was built with, if any."""
    return Version.latest(spark, path).properties.get("rules", {}).get("stop_words")


def open_index(
    spark: SparkSession, path: str, stop_words: Sequence[str], settings: KeywordSettings
) -> Version:
    """Open the latest index version. Keyword rules must match so that counts can be retracted."""
    version = _open_refreshable_version(spark, path)
    rules = keyword_rules(stop_words, settings)
    if version.properties.get("rules", rules) != rules:
        raise UnusableInputError(
            f"The index at {path} was built with other keyword rules"
        )
    return version.with_properties(rules=rules)


def add_records(version: Version, records: DataFrame) -> Version:
    """Upsert product rows into a version from ``open_index`` and commit the result."""
    stop_words = version.properties["rules"]["stop_words"]
    settings = KeywordSettings(**version.properties["rules"]["settings"])
    if not version.tables:
        version = version.stage({"products": _deduplicate_and_sort(records)})
        tokenized = with_keywords(version.read("products"), stop_words)
        return with_lists(version, tokenized, "category", settings).commit({})

    incoming = materialize(deduplicate(records, through="description"))
    incoming_keys = Lookup(incoming.select(*PRODUCT_KEY), *PRODUCT_KEY)
    deltas = materialize(
        compute_catalog_deltas(incoming_keys.fetch(version.read("products")), incoming)
    )
    if deltas.isEmpty():
        return version
    tokenized = with_keywords(deltas, stop_words)
    changes = {
        "products": TableAppend(
            deltas.where("sign > 0").drop("sign"), _deduplicate_and_sort
        )
    }
    if "clustered_products" in version.tables:
        tokenized = materialize(tokenized)
        labelled = materialize(
            _assign_clusters_to_changes(version, tokenized, incoming_keys)
        )
        changes |= _build_word_count_changes(version, labelled, "cluster_id", settings)
        changes |= _build_cluster_label_changes(
            with_revision(labelled.where("sign > 0"), version)
        )
    changes |= _build_word_count_changes(version, tokenized, "category", settings)
    return version.commit(changes)


def _open_refreshable_version(spark: SparkSession, path: str) -> Version:
    index = IndexFolder(spark, path)
    if "products" not in index.version.tables and (
        index.version.tables or index.read_if_present("category_keywords") is not None
    ):
        raise UnusableInputError(
            f"The index at {path} has no state to refresh; build it again"
        )
    return index.version


def _deduplicate_and_sort(products: DataFrame) -> DataFrame:
    return in_ranges(deduplicate(products, through="description"), *PRODUCT_KEY)


def _build_word_count_changes(
    version: Version, deltas: DataFrame, group_col: str, settings: KeywordSettings
) -> Changes:
    """Build word count deltas and updated keyword lists from tokenised product deltas."""
    counts_table, lists_table = LIST_TABLES[group_col]
    count_deltas = materialize(count_words(deltas, [group_col], settings, "sign"))
    # Every changed group has a row with a null word, even if its product count stays the same.
    affected_groups = Lookup(
        count_deltas.where(F.isnull("word")).select(group_col), group_col
    )
    counts = merge_word_counts(
        affected_groups.fetch(version.read(counts_table)).unionByName(count_deltas),
        [group_col],
    )
    keyword_lists = published_lists(
        build_keyword_lists(counts, [group_col], settings), group_col
    )
    return {
        counts_table: TableAppend(
            count_deltas,
            lambda df: laid_out(merge_word_counts(df, [group_col]), group_col),
        ),
        lists_table: affected_groups.join(
            version.read(lists_table), "anti"
        ).unionByName(keyword_lists),
    }


def _assign_clusters_to_changes(
    version: Version, deltas: DataFrame, incoming_keys: Lookup
) -> DataFrame:
    """Add clusters to tokenised deltas: predicted for inserted rows, stored for superseded rows."""
    model = ClusterModel.from_json(version.properties["model"])
    inserted = label_vectors(
        with_term_counts(deltas.where("sign > 0"), len(model.idf)), model
    )
    existing = latest_labels(incoming_keys.fetch(version.read("clustered_products")))
    old_labels = Lookup(existing.select(*PRODUCT_KEY, "cluster_id"), *PRODUCT_KEY)
    return inserted.drop("squared_distance").unionByName(
        old_labels.join(deltas.where("sign < 0"))
    )


def _build_cluster_label_changes(clustered: DataFrame) -> Changes:
    def merge_labels(df: DataFrame) -> DataFrame:
        return in_ranges(latest_labels(df), *PRODUCT_KEY)

    def merge_title_words(df: DataFrame) -> DataFrame:
        return in_ranges(first_products(df), "category", "title_word")

    return {
        "clustered_products": TableAppend(clustered, merge_labels),
        "title_words": TableAppend(clustered_title_words(clustered), merge_title_words),
    }
