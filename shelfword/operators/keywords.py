"""Product keyword extraction, per-group word counts and top keyword indexes."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.config import KeywordSettings
from shelfword.execution import run_concurrently, materialize
from shelfword.functions import text
from shelfword.functions.arrays import append_null
from shelfword.operators.catalog import (
    filter_categorised,
    deduplicate,
    empty_text_as_null,
    select_canonical_rows,
    compute_catalog_deltas,
)
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import collect_in_rank_order, top_k
from shelfword.schemas import PRODUCT_KEY


def add_keywords(
    df: DataFrame,
    input_column: Column | str,
    stop_words: Sequence[str],
    output_column: str = "keywords",
) -> DataFrame:
    """Add a column of lowercase tokens, with non-letter characters and stop words removed.

    Token order, duplicates and short words are preserved. ``stop_words`` must be lowercase.
    """
    remover = StopWordsRemover(
        inputCol="_runs",
        outputCol=output_column,
        stopWords=["", *stop_words],
        caseSensitive=True,
    )
    return remover.transform(
        df.withColumn("_runs", text.split_letter_tokens(input_column))
    ).drop("_runs")


def full_text() -> Column:
    return F.concat_ws(" ", "raw_title", "description")


def with_keywords(products: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace ``description`` with ``keywords`` from the title and description, in that order."""
    return add_keywords(products, full_text(), stop_words).drop("description")


def build_catalog_with_keywords(
    products: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Return ``(sku_id, category, raw_title, keywords)`` for each deduplicated product."""
    return with_keywords(deduplicate(products, through="description"), stop_words)


def should_count_word(word: Column, settings: KeywordSettings) -> Column:
    """Check whether a word meets the minimum length or is the null sentinel for product counts."""
    return word.isNull() | (F.length(word) >= settings.min_length)


def count_words(
    tokenised: DataFrame,
    group_keys: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
    weight_column: str | None = None,
) -> DataFrame:
    """Count words per group, returning ``(*group_keys, word, occurrences)``.

    A sentinel row with a null word holds each group's product count, so one scan yields both word
    and product counts. If ``weight_column`` is set, each product is weighted by its value; a weight
    of -1 retracts the product from earlier counts.
    """
    words = tokenised.withColumn("word", F.explode(append_null("keywords")))
    occurrences = F.sum(weight_column) if weight_column else F.count("*")
    eligible_words = words.where(should_count_word(F.col("word"), settings))
    return eligible_words.groupBy(*group_keys, "word").agg(
        occurrences.alias("occurrences")
    )


def merge_word_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum unioned ``count_words`` results, dropping words with a net count of zero."""
    totals = counts.groupBy(*group_keys, "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return totals.where(F.col("occurrences") != 0)


def select_top_words(
    counts: DataFrame,
    group_keys: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Return the rows for each group's most frequent words, ranked in ``word_rank``."""
    eligible_words = counts.where(F.length("word") >= settings.min_length)
    return top_k(
        eligible_words,
        group_keys,
        [F.desc("occurrences"), "word"],
        settings.list_size,
        "word_rank",
    )


def build_keyword_lists(
    counts: DataFrame,
    group_keys: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Build each group's top keyword list from the output of ``count_words``.

    Returns ``(*group_keys, top_keywords, total_keyword_count, product_count)``. Keywords are sorted
    by descending frequency with ties broken by code point, and the total covers only the listed
    words. Groups with no counted words are omitted.
    """
    is_word = F.col("word").isNotNull()
    sort_order = [is_word, F.desc("occurrences"), "word"]
    top_counts = top_k(counts, group_keys, sort_order, 1 + settings.list_size, "place")
    keyword_lists = top_counts.groupBy(*group_keys).agg(
        collect_in_rank_order("word", "place").alias("top_keywords"),
        F.sum(F.when(is_word, F.col("occurrences"))).alias("total_keyword_count"),
        F.sum(F.when(~is_word, F.col("occurrences"))).alias("product_count"),
    )
    return keyword_lists.where(F.col("total_keyword_count").isNotNull())


def build_keyword_index(
    tokenised: DataFrame,
    group_keys: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Compute the top keywords and product count for each group of tokenised products."""
    return build_keyword_lists(
        count_words(tokenised, group_keys, settings), group_keys, settings
    )


def build_category_index(
    products: DataFrame,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Build the per-category keyword index directly from product rows."""
    return build_keyword_index(
        build_catalog_with_keywords(products, stop_words), ["category"], settings
    )


def build_cluster_index(
    clustered: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Return ``(cluster_id, cluster_keywords)`` from tokenised products with a ``cluster_id``."""
    index = build_keyword_index(clustered, ["cluster_id"], settings)
    return index.select("cluster_id", F.col("top_keywords").alias("cluster_keywords"))


def build_brand_index(
    products: DataFrame,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Build the keyword index per category and lowercased brand."""
    branded = deduplicate(products, through="brand").where(F.col("brand").isNotNull())
    tokenised = with_keywords(branded.withColumn("brand", F.lower("brand")), stop_words)
    return build_keyword_index(tokenised, ["category", "brand"], settings)


def get_largest_categories(index: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` category index rows by product count, ranked in ``place``."""
    top_categories = index.orderBy(F.desc("product_count"), "category").limit(limit)
    entry = F.struct(-F.col("product_count"), F.struct(*index.columns).alias("row"))
    sorted_rows = top_categories.agg(
        F.sort_array(F.collect_list(entry))["row"].alias("rows")
    )
    ranked = sorted_rows.select(F.posexplode("rows").alias("position", "row"))
    return ranked.select("row.*", (F.col("position") + 1).alias("place"))


def index_summary(
    products: DataFrame,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Return a one-row reconciliation of an index build's input rows, using a single scan."""
    tokenised = with_keywords(
        select_canonical_rows(empty_text_as_null(products), "description"), stop_words
    )
    per_category = tokenised.groupBy("category").agg(
        F.sum("row_count").alias("rows"),
        F.count("*").alias("products"),
        F.count_if(F.size("keywords") == 0).alias("wordless"),
        F.bool_or(
            F.exists("keywords", lambda word: should_count_word(word, settings))
        ).alias("indexed"),
    )
    has_category = F.col("category").isNotNull()

    def sum_if(count: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    return per_category.agg(
        sum_if(F.col("rows"), F.lit(True)).alias("rows_read"),
        sum_if(F.col("rows"), ~has_category).alias("without_category"),
        sum_if(F.col("rows") - F.col("products"), has_category).alias("duplicates"),
        sum_if(F.col("products"), has_category).alias("product_count"),
        sum_if(F.col("wordless"), has_category).alias("without_keywords"),
        F.count("category").alias("category_count"),
        F.count_if(has_category & F.col("indexed")).alias("indexed_categories"),
    )


def build_old_and_new_indexes(
    products: DataFrame,
    new_records: DataFrame,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Build the category index before and after merging new records, tokenising the catalog once."""
    group_keys = ["category"]

    def count_catalog_words() -> DataFrame:
        return materialize(
            count_words(
                build_catalog_with_keywords(products, stop_words), group_keys, settings
            )
        )

    def compute_count_deltas() -> DataFrame:
        incoming = materialize(deduplicate(new_records, through="description"))
        incoming_keys = Lookup(incoming.select(*PRODUCT_KEY), *PRODUCT_KEY)
        changes = compute_catalog_deltas(
            incoming_keys.join(filter_categorised(products), "semi"), incoming
        )
        return materialize(
            count_words(
                with_keywords(changes, stop_words), group_keys, settings, "sign"
            )
        )

    counts, deltas = run_concurrently(
        products.sparkSession, count_catalog_words, compute_count_deltas
    )
    updated_counts = merge_word_counts(counts.unionByName(deltas), group_keys)
    return build_keyword_lists(counts, group_keys, settings), build_keyword_lists(
        updated_counts, group_keys, settings
    )


def diff_indexes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new category index with each row's ``status`` and added and dropped keywords."""
    values = F.struct("top_keywords", "total_keyword_count", "product_count")
    joined = new.join(old.select("category", values.alias("old")), "category", "left")
    old_words = F.coalesce("old.top_keywords", F.array())
    status = F.when(F.col("old").isNull(), "new").when(F.col("old") == values, "same")
    return joined.select(
        *new.columns,
        status.otherwise("changed").alias("status"),
        F.array_except("top_keywords", old_words).alias("added_keywords"),
        F.array_except(old_words, "top_keywords").alias("dropped_keywords"),
    )
