"""A versioned product table maintained by upserts on ``sku_id``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.operators.articles import get_latest_versions, upsert
from shelfword.operators.feed import get_accepted_records
from shelfword.schemas import PRODUCT_COLUMNS
from shelfword.sources.versions import Version

log = logging.getLogger(__name__)


def store_products(products: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with ``products``."""
    snapshot = products.select(*PRODUCT_COLUMNS, F.lit("inserted").alias("action"))
    Version.latest(products.sparkSession, path).commit({"products": snapshot})


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest product snapshot, including each row's ``action`` from the last commit."""
    return Version.latest(spark, path).read("products")


def merge_feed(feed_lines: DataFrame, path: str) -> int:
    """Atomically upsert the latest feed record for each SKU into the table.

    Returns the number of records skipped because ``sku_id`` is null.
    """
    version = Version.latest(feed_lines.sparkSession, path)
    target = version.read("products")
    updates = materialize(get_latest_versions(get_accepted_records(feed_lines)))
    has_sku_id = F.col("sku_id").isNotNull()
    version.commit({"products": upsert(target, updates.where(has_sku_id))})
    skipped_count = (
        updates.where(~has_sku_id).agg(F.sum("version_count")).first()[0] or 0
    )
    log.info("Merged the feed into %s; %d records had no sku_id", path, skipped_count)
    return skipped_count
