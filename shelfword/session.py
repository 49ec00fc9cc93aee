"""SparkSession setup for the CLI. Library callers provide their own session."""

from pyspark.sql import SparkSession

from shelfword.execution import create_scratch_dir

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text processing is CPU-intensive per byte, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A job uses a few hundred generated classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``.

    Checkpoints go to a subdirectory of the shared scratch directory and are deleted on exit.
    """
    builder = SparkSession.builder.appName("shelfword")
    spark = builder.config(map=DEFAULTS | (config_overrides or {})).getOrCreate()
    spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))
    return spark
