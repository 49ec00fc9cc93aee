"""Skew-resistant ranking within groups, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.operators.lookup import Lookup

Order = Sequence[Column | str]


def top_k(
    rows: DataFrame, by: Sequence[str], order: Order, k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    For a small ``k``, Spark's window group limit keeps ``k`` rows per group in each task before
    the shuffle. Above that optimization's threshold, this falls back to ``with_row_numbers``.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(threshold):
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = rows.withColumn(rank, F.row_number().over(window))
    else:
        ranked = with_row_numbers(rows, by, order, rank)
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Order, rank: str
) -> DataFrame:
    """Add 1-based row numbers within each group, for groups of any size.

    Rows are range-partitioned, so a large group spans many partitions. A row's number is its
    position in the group within its partition, plus the group's row count in preceding partitions.
    """
    partitioned = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    materialized = materialize(partitioned.withColumns(id_cols))
    partition_stats = materialized.groupBy(*by, "_range").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    prior_count = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        *by, "_range", (prior_count - F.col("_first") + 1).alias("_offset")
    )
    joined = Lookup(offsets, *by, "_range").join(materialized)
    return joined.select(
        *rows.columns, (F.col("_place") + F.col("_offset")).alias(rank)
    )


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: Order, value_col: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` within groups of any size.

    As in ``with_row_numbers``, a large group spans many range partitions, each summed separately.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    subtotals = materialized.groupBy(*by, "_range").agg(F.sum(value_col).alias("_sum"))
    prior_sum = F.sum("_sum").over(Window.partitionBy(*by).orderBy("_range")) - F.col(
        "_sum"
    )
    offsets = Lookup(
        subtotals.select(*by, "_range", prior_sum.alias("_offset")), *by, "_range"
    )
    window = Window.partitionBy(*by, "_range").orderBy(*order)
    local_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = (F.col("_offset") + local_sum).alias("running_total")
    return offsets.join(materialized).select(*rows.columns, running_total)


def aggregate_by_string_keys(
    rows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run a faster ``groupBy(by).agg(...)`` for string keys and aggregates that select a row.

    Spark uses sort-based aggregation for these. Prepending a hash to the keys makes nearly every
    comparison one of integers rather than of strings with a common prefix. Its upper 32 bits depend
    only on the first key, so the output is clustered by that key, which speeds up counting by it.
    """
    key_hash = F.shiftleft(F.xxhash64(by[0]), 32) + F.shiftrightunsigned(
        F.xxhash64(*by), 32
    )
    return rows.groupBy(key_hash.alias("_hash"), *by).agg(*aggregates).drop("_hash")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the lowest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def collect_in_rank_order(value_col: str, rank: str) -> Column:
    """Aggregate a group's non-null values from ``top_k`` into an array ordered by rank."""
    return F.array_compact(
        F.sort_array(F.collect_list(F.struct(rank, value_col)))[value_col]
    )
