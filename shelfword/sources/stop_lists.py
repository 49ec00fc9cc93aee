"""Load stop word lists, which are serialized with Spark tasks and stored in saved models."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword import schemas
from shelfword.sources import files


def collect_stop_words(df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct lowercased values of the ``word`` column in sorted order."""
    words = df.select(F.lower("word")).dropna().toArrow().column(0)
    return tuple(sorted(words.unique().to_pylist()))


def read_stop_words(spark: SparkSession, path: str | None = None) -> tuple[str, ...]:
    """Read stop words from Parquet or text (one per line), defaulting to Spark's Russian list."""
    if path is None:
        return tuple(sorted(set(StopWordsRemover.loadDefaultStopWords("russian"))))
    files.require_exists(spark, path, "stop list")
    file_format = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    return collect_stop_words(
        spark.read.schema(schemas.STOP_WORDS).format(file_format).load(path)
    )
