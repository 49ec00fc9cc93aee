"""Tests for ingesting compressed shards into the product table. Malformed lines are synthetic."""

import csv
import itertools
import operator

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfword.errors import JobError
from shelfword.functions import json_values
from shelfword.operators import feed
from shelfword.plans.ingest import IngestReport, ingest, ingest_first_records
from shelfword.schemas import PRODUCT_COLUMNS
from shelfword.sources.line_files import LINES_PER_CHUNK
from shelfword.sources.shards import read_shards, write_shards
from tests.support import (
    create_feed_df,
    get_file_mtimes,
    get_physical_plan,
    to_tuples,
    write_shard,
)

FULL_RECORD = (
    r'{"nm_id":1,"subj_name":"Платья","imt_name":" Платье\tлетнее ","description":"а\r\nб",'
    '"brand_name":"Лето","price_u":129950,"rating":4.5,"feedbacks":7,"colors":["белый","синий"]}'
)


def make_product_row(**values) -> tuple:
    values = {"price": 0.0, "rating": 0.0, "feedbacks": 0} | values
    return tuple(values.get(column) for column in PRODUCT_COLUMNS)


EXPECTED_BY_LINE = {
    FULL_RECORD: (
        1,
        "Платья",
        "Платье летнее",
        "а  б",
        "Лето",
        1299.5,
        4.5,
        7,
        "белый, синий",
    ),
    "{broken": "invalid_json",
    '{"id":3,"subjectName":"Сумки","name":"Сумка","brand":"Б"}': make_product_row(
        sku_id=3, category="Сумки", raw_title="Сумка", brand="Б"
    ),
    '{"nm_id":0,"id":4,"subj_name":"","subjectName":"Сумки"}': make_product_row(
        sku_id=4, category="Сумки"
    ),
    '{"nm_id":5,"subj_name":" ","subjectName":"Сумки"}': make_product_row(sku_id=5),
    '{"nm_id":6,"rating":null,"price_u":null,"colors":"red"}': make_product_row(
        sku_id=6, rating=None
    ),
    '{"nm_id":7,"price_u":"0"}': "bad_price",
    '{"nm_id":8,"colors":[{"name":"red"}]}': "bad_colors",
    '{"nm_id":9,"colors":["red",null]}': "bad_colors",
    '{"price_u":[1],"colors":[1]}': "bad_price",
    '[{"nm_id":10}]': "not_object",
    "null": "not_object",
    "": "invalid_json",
    '{"id":1}{"id":2}': "invalid_json",
    '{"id":1},7] rest': "invalid_json",
    '{"name":"raw\ttab"}': "invalid_json",
    "{}": make_product_row(),
    '{"id":11,\r"id":12}': make_product_row(sku_id=12),
    r'{"nm_id":13,"imt_name":"TV 32\" HD \\"}': make_product_row(
        sku_id=13, raw_title='TV 32" HD \\'
    ),
    '{"nm_id":"14","name":1034,"rating":"4.5","feedbacks":"12"}': make_product_row(
        sku_id=14, raw_title="1034", rating=4.5, feedbacks=12
    ),
    '{"nm_id":"арт-1","id":15,"rating":"4,5","feedbacks":1.5}': make_product_row(
        rating=None, feedbacks=None
    ),
    '{"id":9007199254740993,"feedbacks":1e3}': make_product_row(
        sku_id=2**53 + 1, feedbacks=1000
    ),
    '{"NAME":"x","seller":{"id":16,"name":"y"},"brand":"false"}': make_product_row(
        brand="false"
    ),
    f'{{"name":{"1" * 40},"brand":12345678.5e1,"description":1e-7}}': make_product_row(
        raw_title="1" * 40, brand="123456785.0", description="0.0000001"
    ),
    '{"id":1e999,"rating":"1e999","feedbacks":1e99999}': make_product_row(
        rating=None, feedbacks=None
    ),
    '{"rating":-1e999}': make_product_row(rating=None),
}
ACCEPTED_ROWS = [
    expected for expected in EXPECTED_BY_LINE.values() if isinstance(expected, tuple)
]


@pytest.fixture
def shard(tmp_path) -> str:
    return write_shard(tmp_path / "shards" / "one.json.zst", EXPECTED_BY_LINE)


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "products")


def test_rejected_lines_have_expected_reasons(spark, shard):
    rejected_df = feed.get_rejected_lines(read_shards(spark, shard)).select(
        "line", "reason"
    )
    assert dict(to_tuples(rejected_df)) == {
        k: v for k, v in EXPECTED_BY_LINE.items() if isinstance(v, str)
    }


def test_ingest_does_not_overwrite_non_table_path(spark, shard, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    for invalid_path in (shard, str(tmp_path / "shards"), str(tmp_path)):
        with pytest.raises(JobError, match="Not overwriting"):
            ingest(spark, shard, invalid_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ingest_tolerates_invalid_utf8_and_crlf(spark, tmp_path, table):
    (tmp_path / "bad.zst").write_bytes(
        zstandard.compress(b'{"id":1}\r\n\xff\xfe\r\n{"id":2}')
    )
    assert ingest(spark, str(tmp_path / "bad.zst"), table) == IngestReport(2, 1)


OVERSIZED_FIELDS = {
    "long string": lambda: f'"x":"{"a" * 20_000_001}"',
    "long key": lambda: f'"{"k" * 50_001}":1',
    "long number": lambda: f'"x":{"1" * 5000}',
    "deep lists": lambda: f'"x":{"[" * 50_000}"]"{"]" * 50_000}',
    "deep objects": lambda: '"x":' + '{"a":' * 1500 + "1" + "}" * 1500,
}


@pytest.mark.parametrize("kind", OVERSIZED_FIELDS)
def test_valid_lines_of_any_size_or_depth_are_accepted(spark, kind):
    field = OVERSIZED_FIELDS[kind]()
    feed_df = create_feed_df(
        spark, [f'{{"id":1,{field},"name":"а"}}', f'{{"id":1,{field[:-1]},}}']
    )
    parsed_df = (
        feed.parse_lines(feed_df)
        .orderBy("line_id")
        .select("sku_id", "raw_title", "reason")
    )
    assert to_tuples(parsed_df) == [(1, "а", None), (None, None, "invalid_json")]
    assert feed.profile_json_keys(feed_df).count() == 3


def test_valid_lines_are_parsed_in_jvm_without_changing_config(spark, monkeypatch):
    monkeypatch.setattr(json_values, "_load", operator.neg)
    assert to_tuples(
        feed.parse_feed_products(create_feed_df(spark, [FULL_RECORD]))
    ) == [EXPECTED_BY_LINE[FULL_RECORD]]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_bom_is_accepted_at_file_start_but_rejected_in_line(spark, tmp_path, table):
    bom_line = '\N{BYTE ORDER MARK}{"id":1}'
    assert (
        ingest(spark, write_shard(tmp_path / "signed.zst", [bom_line]), table).accepted
        == 1
    )
    feed_df = create_feed_df(spark, [bom_line] * (LINES_PER_CHUNK + 1))
    write_shards(feed_df, str(tmp_path / "archive"))
    assert ingest(spark, str(tmp_path / "archive"), table).accepted == 0
    for source_df in (feed_df, read_shards(spark, str(tmp_path / "archive"))):
        rejected_df = feed.get_rejected_lines(source_df).groupBy("line").count()
        assert to_tuples(rejected_df) == [(bom_line, LINES_PER_CHUNK + 1)]


def test_default_limit_ranks_only_id_columns(spark, table, monkeypatch):
    ranked_dfs, top_k = [], feed.top_k
    monkeypatch.setattr(
        feed, "top_k", lambda *args: ranked_dfs.append(args[0]) or top_k(*args)
    )
    assert (
        ingest_first_records(create_feed_df(spark, ["{}", "bad", "{}"]), table)[1] == 2
    )
    assert [df.columns for df in ranked_dfs] == [["shard", "line_id"]]


def test_single_shard_is_repartitioned_across_all_cores(spark, shard):
    cores = spark.sparkContext.defaultParallelism
    assert read_shards(spark, shard).rdd.getNumPartitions() == (
        cores if cores > 2 else 1
    )


def test_partitions_are_balanced_with_one_more_shard_than_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for shard_id in range(cores + 1):
        (tmp_path / f"{shard_id}.json.zst").write_bytes(
            zstandard.compress(b"{}\n" * 2000)
        )
    sizes = read_shards(spark, str(tmp_path)).rdd.glom().map(len).collect()
    assert sum(sizes) == 2000 * (cores + 1)
    assert cores <= 2 or (len(sizes) == cores and max(sizes) < 1.2 * min(sizes))


def test_lines_are_parsed_once_and_not_shuffled(spark):
    products_df = feed.parse_feed_products(create_feed_df(spark, ["{}"])).where(
        "category is not null"
    )
    assert get_physical_plan(products_df).count("parseJson") == 1
    assert "Exchange" not in get_physical_plan(products_df)


def test_multi_chunk_shard_is_written_as_single_file_in_line_order(spark, tmp_path):
    lines = [f"строка {i}" for i in range(12 * LINES_PER_CHUNK)]
    write_shards(create_feed_df(spark, lines).repartition(5), str(tmp_path / "архив 1"))
    (archive,) = (tmp_path / "архив 1").glob("*/[!.]*")
    with zstandard.open(archive, "rt", encoding="utf-8") as reader:
        assert reader.read().splitlines() == lines
    round_trip_df = read_shards(spark, str(tmp_path / "архив 1")).orderBy("line_id")
    assert [row.line for row in round_trip_df.collect()] == lines


CELLS = st.none() | st.text("а \"\\\t\r\n,#'\0\xa0", min_size=1, max_size=5)
LONGS = st.none() | st.integers(-(2**63), 2**63 - 1)
DOUBLES = st.none() | st.floats()
PRODUCT_ROWS = st.tuples(
    LONGS, CELLS, CELLS, CELLS, CELLS, DOUBLES, DOUBLES, LONGS, CELLS
)
