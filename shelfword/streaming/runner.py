"""Helpers for streaming file sources and exactly-once sinks.

Each job stores its Spark checkpoint inside its output folder, so the two are retained or reset
together. ``every`` is a trigger interval such as "1 minute". Without it, a job processes the
available data and stops, and the next run resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfword.sources import files
from shelfword.sources.versions import Version


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream with an explicit schema."""
    files.require_exists(spark, input_dir, "inbox folder")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def start(writer: DataStreamWriter, path: str, every: str | None) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_to_table(
    stream: DataFrame, path: str, every: str | None, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet table. Readers see only the files of committed batches."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start(writer.partitionBy(*partition_by), path, every)


def commit_each_batch(
    stream: DataFrame,
    version: Version,
    commit_batch: Callable[[Version, DataFrame], Version],
    every: str | None,
    prefix: str = "",
) -> StreamingQuery:
    """Call ``commit_batch`` on each micro-batch to commit the next version.

    The batch ID is stored in the same commit, so a batch that Spark replays after a restart is
    detected and skipped. A different job on the same tables needs its own ``prefix``, which
    namespaces its checkpoint and its ``{prefix}batch_id`` property.
    """
    batch_id_key = f"{prefix}batch_id"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal version
        if batch_id > version.properties.get(batch_id_key, -1):
            version = commit_batch(
                version.with_properties(**{batch_id_key: batch_id}), batch_df
            )

    checkpoint_root = f"{version.root}/{prefix}stream" if prefix else version.root
    return start(stream.writeStream.foreachBatch(process_batch), checkpoint_root, every)
