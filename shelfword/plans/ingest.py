"""Ingest feed shards into the tab-separated product table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.operators.feed import (
    limit_records_per_shard,
    parse_lines,
    get_rejected_lines,
)
from shelfword.sources.product_table import write_product_table
from shelfword.sources.shards import read_shards
from shelfword.sources.tables import write_parquet

log = logging.getLogger(__name__)

DEFAULT_SHARD_LIMIT = 1_000_000


@dataclass(frozen=True)
class IngestReport:
    """Counts of accepted and rejected input lines."""

    accepted: int
    rejected: int


def ingest(
    spark: SparkSession, shards_path: str, table_path: str, append: bool = False
) -> IngestReport:
    """Parse the shards at ``shards_path`` and overwrite or append to the product table."""
    return ingest_lines(read_shards(spark, shards_path), table_path, append)


def ingest_lines(
    lines: DataFrame, table_path: str, append: bool = False
) -> IngestReport:
    """Write the accepted lines, collecting counts during the write to avoid parsing twice."""
    observation = Observation()
    is_accepted = F.col("reason").isNull()
    parsed = parse_lines(lines.select("line")).drop("line")
    observed = parsed.observe(
        observation,
        F.count_if(is_accepted).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
    write_product_table(observed.where(is_accepted), table_path, append)
    report = IngestReport(**observation.get)
    log.info(
        "Accepted %d records and rejected %d lines", report.accepted, report.rejected
    )
    return report


def ingest_first_records(
    lines: DataFrame,
    table_path: str,
    limit: int = DEFAULT_SHARD_LIMIT,
    append: bool = False,
) -> tuple[DataFrame, int]:
    """Write the first ``limit`` accepted records per shard and return them with their count."""
    records = materialize(limit_records_per_shard(lines, limit))
    write_product_table(records, table_path, append)
    count = records.count()
    log.info("Kept %d records, at most %d from each shard", count, limit)
    return records, count


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines and their reasons, and return it."""
    return write_parquet(get_rejected_lines(lines), path)
