"""Resumable end-to-end pipeline: ingest, index and recommend."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfword.plans.index import build_index
from shelfword.plans.ingest import ingest
from shelfword.plans.recommend import recommend
from shelfword.sources import files
from shelfword.sources.index_folder import IndexFolder
from shelfword.sources.product_table import read_product_table
from shelfword.sources.tables import write_parquet

log = logging.getLogger(__name__)

# An existing product table with fewer lines than this (including one header) is re-ingested.
MIN_REUSED_LINES = 500_000


@dataclass(frozen=True)
class WorkFolder:
    """Output paths for each pipeline stage."""

    path: str

    @property
    def products(self) -> str:
        return f"{self.path}/products"

    @property
    def index(self) -> str:
        return f"{self.path}/index"

    @property
    def recommendations(self) -> str:
        return f"{self.path}/recommendations"


class StageReport(NamedTuple):
    """A stage's action (``ran`` or ``reused``) and its output row count."""

    stage: str
    action: str
    row_count: int


def run_all(
    shards_path: str,
    phrases: DataFrame,
    stop_words: Sequence[str],
    work_dir: WorkFolder,
    rebuild: bool = False,
    min_reused_lines: int = MIN_REUSED_LINES,
) -> list[StageReport]:
    """Run the three stages in order, propagating the first failure.

    A complete product table is reused if it is large enough, and a complete index is reused unless
    ``rebuild`` is set. Partial outputs are never reused. Recommendations are always recomputed.
    """
    spark = phrases.sparkSession
    reports = [
        _ingest_stage(spark, shards_path, work_dir, min_reused_lines),
        _index_stage(spark, stop_words, work_dir, rebuild),
        _recommend_stage(phrases, work_dir),
    ]
    log.info("Finished the run in %s: %s", work_dir.path, reports)
    return reports


def _ingest_stage(
    spark: SparkSession, shards_path: str, work_dir: WorkFolder, min_reused_lines: int
) -> StageReport:
    if files.is_finished(spark, work_dir.products):
        row_count = read_product_table(spark, work_dir.products).count()
        if row_count + 1 >= min_reused_lines:
            return StageReport("ingest", "reused", row_count)
    return StageReport(
        "ingest", "ran", ingest(spark, shards_path, work_dir.products).accepted
    )


def _index_stage(
    spark: SparkSession, stop_words: Sequence[str], work_dir: WorkFolder, rebuild: bool
) -> StageReport:
    index = IndexFolder(spark, work_dir.index)
    if index.is_finished() and not rebuild:
        return StageReport("index", "reused", index.read("clustered_products").count())
    report = build_index(spark, work_dir.products, work_dir.index, stop_words)
    return StageReport("index", "ran", report.products)


def _recommend_stage(phrases: DataFrame, work_dir: WorkFolder) -> StageReport:
    recommendations = write_parquet(
        recommend(phrases, work_dir.index), work_dir.recommendations
    )
    return StageReport("recommend", "ran", recommendations.count())
