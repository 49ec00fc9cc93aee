"""Deduplicate product rows into the catalog, which has one row per category and title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.functions.text import empty_as_null
from shelfword.operators.ranking import aggregate_by_string_keys
from shelfword.schemas import PRODUCT_COLUMNS, PRODUCT_KEY

# Deduplication keeps each product's first row when sorted by these columns.
PRECEDENCE_COLUMNS = tuple(name for name in PRODUCT_COLUMNS if name not in PRODUCT_KEY)
_TEXT_COLUMNS = ("category", "raw_title", "description", "brand", "colors")


def empty_text_as_null(products: DataFrame) -> DataFrame:
    text_columns = [name for name in products.columns if name in _TEXT_COLUMNS]
    return products.withColumns(
        {name: empty_as_null(F.col(name)) for name in text_columns}
    )


def filter_categorised(products: DataFrame) -> DataFrame:
    """Keep the rows that have a category, and convert empty text to null."""
    return empty_text_as_null(products.where(F.col("category") != ""))


def build_precedence_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key (ascending, nulls last) from ``columns`` so ``min`` selects a row."""
    field_pairs = [
        (F.col(name).isNull().alias(f"no_{name}"), F.col(name)) for name in columns
    ]
    return F.struct(*[field for pair in field_pairs for field in pair])


def select_canonical_rows(products: DataFrame, through: str) -> DataFrame:
    """Return each product's canonical row, with its number of input rows as ``row_count``.

    Only ``PRECEDENCE_COLUMNS`` up to ``through`` are read and shuffled; later ones can't affect
    the result. Map-side aggregation keeps a heavily duplicated product from becoming a hot key.
    """
    columns = PRECEDENCE_COLUMNS[: PRECEDENCE_COLUMNS.index(through) + 1]
    canonical = F.min(build_precedence_key(columns)).alias("kept")
    groups = aggregate_by_string_keys(
        products, PRODUCT_KEY, canonical, F.count("*").alias("row_count")
    )
    output_columns = [
        name for name in PRODUCT_COLUMNS if name in (*PRODUCT_KEY, *columns)
    ]
    return groups.select(*PRODUCT_KEY, "kept.*", "row_count").select(
        *output_columns, "row_count"
    )


def deduplicate(products: DataFrame, through: str = "colors") -> DataFrame:
    """Return the catalog: one row per exact category and title, regardless of input order."""
    return select_canonical_rows(filter_categorised(products), through).drop(
        "row_count"
    )


def compute_catalog_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deltas from deduplicated ``incoming`` rows: ``sign`` is 1 to add, -1 to remove.

    ``existing`` holds the catalog rows for the incoming products, possibly several per product.
    """
    value_columns = [name for name in PRECEDENCE_COLUMNS if name in incoming.columns]
    combined = existing.select(
        *PRODUCT_KEY, build_precedence_key(value_columns).alias("old")
    ).unionByName(
        incoming.select(*PRODUCT_KEY, build_precedence_key(value_columns).alias("new")),
        allowMissingColumns=True,
    )
    comparisons = combined.groupBy(*PRODUCT_KEY).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )
    rows_by_sign = F.create_map(F.lit(1), F.col("new"), F.lit(-1), F.col("old"))
    return (
        comparisons.where(F.col("old").isNull() | (F.col("new") < F.col("old")))
        .select(*PRODUCT_KEY, F.explode(rows_by_sign).alias("sign", "row"))
        .where(F.col("row").isNotNull())
        .select(*PRODUCT_KEY, "row.*", "sign")
        .select(*incoming.columns, "sign")
    )


def duplicate_report(products: DataFrame) -> DataFrame:
    """Report the rows and distinct descriptions that deduplication drops in each category."""
    # Descriptions are only compared for equality, so shuffle digests instead of the full text.
    digest = F.unhex(F.sha2("description", 256)).alias("digest")
    variants = filter_categorised(products).groupBy(*PRODUCT_KEY, digest).count()
    groups = variants.groupBy(*PRODUCT_KEY).agg(
        F.sum("count").alias("rows"), F.count("digest").alias("descriptions")
    )
    report = groups.groupBy("category").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("product_count"),
        F.max("rows").alias("largest_group"),
        F.sum(F.greatest(F.col("descriptions") - 1, F.lit(0))).alias(
            "extra_descriptions"
        ),
    )
    removed_count = F.col("row_count") - F.col("product_count")
    return report.withColumn("removed_share", removed_count / F.col("row_count"))


def sku_conflicts(products: DataFrame) -> DataFrame:
    """Find SKUs listed under multiple products, and count the products where each is canonical."""
    with_sku = filter_categorised(products.where(F.col("sku_id").isNotNull()))
    listings = materialize(with_sku.groupBy("sku_id", *PRODUCT_KEY).count())
    conflicts = (
        listings.groupBy("sku_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("product_count"),
            F.count_distinct("category").alias("category_count"),
        )
        .where(F.col("product_count") > 1)
    )
    canonical_skus = listings.groupBy(*PRODUCT_KEY).agg(F.min("sku_id").alias("sku_id"))
    indexed_counts = canonical_skus.groupBy("sku_id").agg(
        F.count("*").alias("indexed_count")
    )
    return conflicts.join(indexed_counts, "sku_id", "left").fillna({"indexed_count": 0})
