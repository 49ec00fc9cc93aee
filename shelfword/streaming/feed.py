"""Streaming jobs for feed lines. They use no watermark, so late data is never dropped."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfword import schemas
from shelfword.config import KeywordSettings
from shelfword.operators.articles import get_latest_versions, merge_versions
from shelfword.operators.feed import get_accepted_records, parse_lines
from shelfword.plans import refresh
from shelfword.plans.ingest import IngestReport
from shelfword.schemas import PRODUCT_COLUMNS
from shelfword.sources.tables import read_parquet
from shelfword.sources.versions import TableAppend, Version
from shelfword.streaming.runner import append_to_table, commit_each_batch

log = logging.getLogger(__name__)

_INGESTED_SCHEMA = (
    StructType([*schemas.FEED_LINES, *schemas.PRODUCTS])
    .add("reason", "string")
    .add("outcome", "string")
)


def ingest_stream(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append accepted records to the table at ``path``.

    Rejected lines are written to a separate partition in the same commit, so their count is exact
    across restarts.
    """
    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_rejected, "rejected").otherwise("accepted")
    columns = {"line": F.when(is_rejected, F.col("line")), "outcome": outcome}
    return append_to_table(
        parse_lines(lines).withColumns(columns), path, every, "outcome"
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read the records accepted by ``ingest_stream``, with their ``line_id`` and ``shard``."""
    accepted = read_parquet(spark, path, _INGESTED_SCHEMA).where(
        F.col("outcome") == "accepted"
    )
    return accepted.select("line_id", "shard", *PRODUCT_COLUMNS)


def read_ingest_report(spark: SparkSession, path: str) -> IngestReport:
    """Count the lines that ``ingest_stream`` has accepted and rejected so far."""
    counts = dict(
        read_parquet(spark, path, _INGESTED_SCHEMA).groupBy("outcome").count().collect()
    )
    report = IngestReport(counts.get("accepted", 0), counts.get("rejected", 0))
    log.info(
        "Accepted %d records and rejected %d lines so far",
        report.accepted,
        report.rejected,
    )
    return report


def upsert_stream(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each article into the table at ``path``.

    Each batch appends only its own articles. These are merged with existing rows on read and
    periodically compacted with batches of similar size, so small batches never rewrite a large table.
    """

    def upsert_batch(version: Version, batch_df: DataFrame) -> Version:
        return version.commit(
            {"articles": TableAppend(get_latest_versions(batch_df), merge_versions)}
        )

    records = get_accepted_records(lines).where(F.col("sku_id").isNotNull())
    return commit_each_batch(
        records, Version.latest(lines.sparkSession, path), upsert_batch, every
    )


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each article written by ``upsert_stream``."""
    latest = merge_versions(Version.latest(spark, path).read("articles"))
    return latest.select(*PRODUCT_COLUMNS, "line_id", "version_count")


def category_index_stream(
    lines: DataFrame,
    path: str,
    stop_words: Sequence[str],
    settings: KeywordSettings = KeywordSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Refresh and publish the index at ``path`` on each batch, preserving any existing clusters."""
    records = get_accepted_records(lines).select(
        "sku_id", "category", "raw_title", "description"
    )
    version = refresh.open_index(lines.sparkSession, path, stop_words, settings)
    return commit_each_batch(records, version, refresh.add_records, every)
