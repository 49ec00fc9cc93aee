"""Feed shards: UTF-8 JSON Lines files, usually compressed with zstd."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.sources.line_files import export_lines, read_lines


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of the shards at a path as ``(line_id, shard, line)``."""
    lines = read_lines(spark, path, "feed shards")
    return lines.select("line_id", F.col("file_name").alias("shard"), "line")


def write_shards(feed_lines: DataFrame, output_dir: str) -> None:
    """Write feed lines to a new directory, one compressed file per shard."""
    export_lines(feed_lines, "shard", output_dir, compress=True)
