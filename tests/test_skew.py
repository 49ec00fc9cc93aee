"""Test that joins and rankings stay correct and balanced when one key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfword.execution import session_settings
from shelfword.operators import lookup
from shelfword.operators.articles import upsert
from shelfword.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, join_null_safe
from shelfword.operators.ranking import with_row_numbers, with_running_totals, top_k
from tests.support import create_df, get_physical_plan, to_tuples

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def fixed_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 != 1, F.col("id") % 1000
    )
    return spark.range(0, NUM_ROWS, 1, 16).select("id", key.cast("int").alias("key"))


@pytest.fixture
def table(spark):
    key = F.nullif(F.col("id") % 500, F.lit(3)).alias("key")
    return spark.range(600).select(key, F.col("id").alias("value"))


def get_max_partition_fraction(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def to_sorted_tuples(df) -> list:
    return sorted(to_tuples(df), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_lookup_matches_null_safe_join(spark, skewed, table, how, limit):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = Lookup(table, "key").join(skewed, how)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        join_null_safe(skewed, table, ["key"], how)
    )


def test_table_with_few_wide_rows_is_not_broadcast(spark):
    wide_df = spark.range(10).withColumn("words", F.array_repeat(F.lit("слово"), 2000))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert Lookup(wide_df.select("id"), "id").is_small
        assert not Lookup(wide_df, "id").is_small


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("columns", [["id", "key"], ["key"]])
def test_salting_distributes_hot_key_even_with_duplicate_rows(skewed, table, columns):
    df = skewed.select(*columns)
    assert get_max_partition_fraction(df.join(table, "key", "left")) > 0.33
    assert get_max_partition_fraction(Lookup(table, "key").join(df, "left")) < 0.25


def test_row_numbering_splits_hot_key_across_partitions(skewed):
    order_by = [F.desc(F.col("id") % 17), "id"]
    numbered_df = with_row_numbers(skewed, ["key"], order_by, "place")
    window = Window.partitionBy("key").orderBy(*order_by)
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        skewed.withColumn("place", F.row_number().over(window))
    )
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_top_k_limits_rows_before_shuffle_for_small_k(skewed):
    plan = get_physical_plan(top_k(skewed, ["key"], ["id"], 10, "place"))
    assert "10, Partial" in plan[plan.index("Exchange") :]


def test_top_k_is_exact_for_large_k(skewed):
    hot_key_df = (
        top_k(skewed, ["key"], ["id"], 5000, "place").where("key = 7").select("id")
    )
    expected_df = skewed.where("key = 7").select("id").sort("id").limit(5000)
    assert sorted(to_tuples(hot_key_df)) == to_tuples(expected_df)


def test_rank_column_is_int_for_small_and_large_k(skewed):
    assert {
        top_k(skewed, ["key"], ["id"], k, "place").dtypes[-1][1] for k in (1, 5000)
    } == {"int"}


def test_running_totals_span_range_partitions_of_hot_key(skewed):
    running_total = F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    actual_df = with_running_totals(skewed, ["key"], ["id"], "id")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        skewed.withColumn("running_total", running_total)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("words", [1, lookup.BLOOM_WORDS])
def test_bloom_filtered_joins_are_exact_regardless_of_saturation(
    skewed, table, monkeypatch, words
):
    monkeypatch.setattr(lookup, "BLOOM_WORDS", words)
    key_lookup = Lookup(table, "key")
    for how, joined_df in (
        ("semi", key_lookup.matching(skewed)),
        ("anti", key_lookup.not_matching(skewed)),
    ):
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            join_null_safe(skewed, table, ["key"], how)
        )


@pytest.mark.usefixtures("no_broadcast")
def test_upsert_does_not_shuffle_unchanged_products(spark, monkeypatch):
    shuffled_dfs = []
    original_join = lookup._salted_join
    monkeypatch.setattr(
        lookup,
        "_salted_join",
        lambda *args: shuffled_dfs.append(args[0]) or original_join(*args),
    )
    products_df = create_df(spark, "products", [(n,) for n in (*range(1000), 7, None)])
    merged_df = upsert(products_df, create_df(spark, "products", [(7,), (5000,)]))
    action_counts = dict(to_tuples(merged_df.groupBy("action").count()))
    assert action_counts == {"kept": 1000, "updated": 1, "inserted": 1}
    assert max(df.count() for df in shuffled_dfs if "description" in df.columns) == 2
