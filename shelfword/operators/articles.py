"""Article versioning: feed records sharing a ``sku_id`` are deduplicated to the latest one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.operators.lookup import Lookup
from shelfword.schemas import PRODUCT_COLUMNS

_NON_KEY_COLUMNS = tuple(name for name in PRODUCT_COLUMNS if name != "sku_id")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest record per ``sku_id``, with its record count as ``version_count``.

    A null ``fetched_at`` sorts as oldest, and ties are broken by the highest ``line_id``.
    """
    return merge_versions(records.withColumn("version_count", F.lit(1)))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge ``get_latest_versions`` results for disjoint sets of records, in any order."""
    merged = versions.groupBy("sku_id").agg(
        F.max(F.struct("fetched_at", "line_id", *_NON_KEY_COLUMNS)).alias("latest"),
        F.sum("version_count").alias("version_count"),
    )
    return merged.select("sku_id", "latest.*", "version_count")


def upsert(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest`` (one row per ``sku_id``), replacing all matching rows in ``products``.

    ``action`` marks each row as ``kept``, ``updated`` or ``inserted``. Matches are found from the
    ids alone, which avoids shuffling unchanged rows. ``products`` is scanned several times and
    should be materialized.
    """
    incoming_skus = Lookup(latest.select("sku_id"), "sku_id")
    matched_skus = incoming_skus.matching(products.select("sku_id")).distinct()
    updated_skus = Lookup(matched_skus.withColumn("action", F.lit("updated")), "sku_id")
    unchanged = updated_skus.not_matching(products.select(*PRODUCT_COLUMNS))
    incoming = updated_skus.join(latest.select(*PRODUCT_COLUMNS), "left").fillna(
        {"action": "inserted"}
    )
    return unchanged.withColumn("action", F.lit("kept")).unionByName(incoming)
