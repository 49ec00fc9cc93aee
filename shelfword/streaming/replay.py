"""Backfill by replaying a stored table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfword.execution import create_scratch_dir
from shelfword.streaming.runner import read_stream

StreamingJob = Callable[[DataFrame], StreamingQuery]


def replay(df: DataFrame, id_column: str, job: StreamingJob, batches: int = 3) -> None:
    """Replay all rows in batches of roughly equal size, ordered by ``id_column``.

    ``job`` is restarted for each batch and resumes from its checkpoint.
    """
    spark = df.sparkSession
    input_dir = create_scratch_dir(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    quantiles = [(batch_index + 1) / batches for batch_index in range(batches)]
    upper_bounds = df.agg(F.percentile_approx(id_column, quantiles)).first()[0] or []
    batch_expr = sum(
        ((F.col(id_column) > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(0),
    )
    for batch_index in range(batches):
        batch_df = df.where(batch_expr == batch_index).repartition(
            num_partitions, id_column
        )
        batch_df.write.mode("append").parquet(input_dir)
        job(read_stream(spark, input_dir, df.schema)).awaitTermination()
