"""Skew-aware joins for keys that may dominate the large side, such as a category or common word."""

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import materialize

# Session config: tables with an estimated size below this many bytes are broadcast.
BROADCAST_LIMIT_SETTING = "spark.shelfword.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# A skewed key is salted into splits this many times smaller than an average shuffle partition.
# Splits are hash-partitioned, so it takes many small ones to balance the load.
SPLITS_PER_PARTITION = 16
# Maximum number of keys in an IN filter that can be pushed down to a Parquet scan.
MAX_FILTER_KEYS = 200
# Maximum number of 64-bit words in the Bloom filter of a large table's keys, whatever its size.
BLOOM_WORDS = 2**19


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins.

    A small table is broadcast. Otherwise both sides are shuffled, and keys that are skewed on the
    other side are salted. Joins are null-safe. For an aggregate of a small lookup, pass that lookup
    as ``summary_of`` to skip materialization and size estimation.
    """

    def __init__(self, table: DataFrame, *keys: str, summary_of: Self | None = None):
        is_known_small = summary_of is not None and summary_of.is_small
        self.table = table if is_known_small else materialize(table)
        self.keys = keys
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.is_small = is_known_small or estimate_size_bytes(self.table) < int(limit)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` with the lookup table; ``how`` is inner, left, semi or anti."""
        if self.is_small:
            return join_null_safe(rows, F.broadcast(self.table), self.keys, how)
        return _salted_join(rows, self.table, self.keys, how)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi join ``df``, shuffling only likely matches. It should be cheap to rescan."""
        return self.join(df if self.is_small else self._screen(df)[0], "semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Anti join ``df``, shuffling only likely matches. It should be cheap to rescan."""
        if self.is_small:
            return self.join(df, "anti")
        candidates, unmatched = self._screen(df)
        return unmatched.unionByName(self.join(candidates, "anti"))

    def _screen(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches using the Bloom filter."""
        word_index, mask = _bloom_index_and_mask(_key_hash(self.table, self.keys))
        joined = rows.withColumn("_word", word_index).join(
            F.broadcast(self._bloom), "_word", "left"
        )
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates = joined.where(might_match)
        unmatched = joined.where(~might_match)
        return candidates.select(*rows.columns), unmatched.select(*rows.columns)

    @cached_property
    def _bloom(self) -> DataFrame:
        word_index, mask = _bloom_index_and_mask(_key_hash(self.table, self.keys))
        bloom_df = self.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return materialize(bloom_df)

    def scan_filter(self) -> Column:
        """Build a pushdown predicate that keeps all matches. It is selective only with few keys."""
        condition = F.lit(True)
        key_rows = self.table.select(*self.keys).take(MAX_FILTER_KEYS + 1)
        if len(key_rows) <= MAX_FILTER_KEYS:
            for key, values in zip(self.keys, zip(*key_rows)):
                in_filter = F.col(key).isin(*set(values) - {None})
                condition &= in_filter | F.isnull(key) if None in values else in_filter
        return condition

    def fetch(self, parquet_df: DataFrame) -> DataFrame:
        """Return the matching rows of a Parquet scan, probing only the key columns first.

        Other columns are read only from files that contain a match. Those paths are collected to
        the driver, but are bounded by the file listing that the scan already holds.
        """
        file_path = F.col("_metadata.file_path")
        candidates = parquet_df.where(self.scan_filter())
        matched_keys = self.matching(
            candidates.select(*self.keys, file_path.alias("_file"))
        )
        paths = [path for (path,) in matched_keys.select("_file").distinct().collect()]
        return self.matching(candidates.where(file_path.isin(*paths)))


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the size of ``table`` as a hash table: each row's string length plus overhead."""
    row_string = F.struct(*table.columns).cast("string")
    overhead = 48 + 8 * len(table.columns)
    return table.agg(F.sum(F.octet_length(row_string) + overhead)).first()[0] or 0


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _key_hash(table: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(key).cast(table.schema[key].dataType) for key in keys])


def _bloom_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of the three bits it sets."""
    one = F.lit(1).cast("bigint")
    positions = [F.shiftrightunsigned(key_hash, shift) % 64 for shift in (46, 52, 58)]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return F.pmod(key_hash, F.lit(BLOOM_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with skewed keys salted, replicating only those keys' ``table`` rows across salts."""
    key_hash = _key_hash(table, keys)
    skewed_keys = F.broadcast(_find_skewed_keys(rows, key_hash))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            skewed_keys, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads out duplicate rows and, unlike rand(), is stable across task retries.
    row_salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = with_salt(table, all_salts).hint("merge")
    return join_null_safe(
        with_salt(rows, row_salt), replicated, [*keys, "_salt"], how
    ).drop("_salt")


def _find_skewed_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of each key larger than a split; at most one row per split."""
    counts = materialize(rows.groupBy(key_hash.alias("_key_hash")).count())
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    num_splits = SPLITS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_split = total_rows // num_splits + 1
    num_salts = F.ceil(F.col("count") / rows_per_split).alias("_salts")
    return counts.where(F.col("count") > rows_per_split).select("_key_hash", num_salts)
