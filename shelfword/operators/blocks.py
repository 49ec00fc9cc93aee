"""Block-wise cogrouping of two DataFrames, for comparisons computed as matrix products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps


def cogroup_block_pairs(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_blocks: Column,
    right_blocks: Column,
) -> PandasCogroupedOps:
    """Cogroup every block of ``left`` with every block of ``right`` within each ``by`` group.

    Rows are hashed into blocks, so each left-right pair is covered once without being materialized.
    Each block count must be constant within a group, across both DataFrames.
    """

    def replicate_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        block_id = F.pmod(F.xxhash64(*df.columns), num_blocks)
        replica_id = F.explode(F.sequence(F.lit(0), num_replicas.cast("bigint") - 1))
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return df.select("*", block_id, replica_id).toDF(
            *df.columns, block_col, replica_col
        )

    keys = [*by, "left_block", "right_block"]
    left_grouped = replicate_blocks(
        left, "left_block", left_blocks, "right_block", right_blocks
    ).groupBy(*keys)
    right_grouped = replicate_blocks(
        right, "right_block", right_blocks, "left_block", left_blocks
    ).groupBy(*keys)
    return left_grouped.cogroup(right_grouped)
