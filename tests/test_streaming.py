"""Test that streaming output is independent of batching, arrival order and restarts."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.execution import session_settings
from shelfword.model import ClusterModel
from shelfword.operators.recommender import Recommender
from shelfword.plans.ingest import ingest_lines
from shelfword.plans.refresh import read_category_index
from shelfword.queries import inputs, streams, streams_sql
from shelfword.queries.display import join_array_columns
from shelfword.queries.shared_sql import FEED_CTES
from shelfword.sources import files, tables
from shelfword.sources.models import load_model, save_model
from shelfword.streaming import clusters, feed, phrases
from shelfword.streaming.replay import StreamingJob, replay
from shelfword.streaming.runner import read_stream
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_dicts,
    create_feed_df,
    to_tuples,
)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_roughly(spark, tmp_path, path) -> Callable[[DataFrame, StreamingJob], None]:
    """Stream a DataFrame out of order in four micro-batches, forcing a replay of the second."""

    def run(df: DataFrame, job: StreamingJob) -> None:
        source_dir = str(tmp_path / "inbox")
        for bucket in (1, 0):
            bucket_df = df.where(F.pmod(F.xxhash64(df.columns[0]), F.lit(2)) == bucket)
            bucket_df.repartition(2).write.mode("append").parquet(source_dir)
            job(
                read_stream(spark, source_dir, df.schema, files_per_batch=1)
            ).awaitTermination()
            if bucket:
                # Simulate a crash after the output is written but before the checkpoint commit.
                for commit_file in Path(path).glob("**/_checkpoint/commits/*1*"):
                    commit_file.unlink()
        job(
            read_stream(spark, source_dir, df.schema, files_per_batch=1)
        ).awaitTermination()

    return run


def test_ingest(spark, awkward_dir, path, run_roughly):
    lines_df = tables.feed_lines(spark, awkward_dir)
    run_roughly(lines_df, lambda stream_df: feed.ingest_stream(stream_df, path))
    assert_matches_sql(
        feed.read_ingested(spark, path), streams_sql.STREAM_INGEST_FEED, awkward_dir
    )
    assert feed.read_ingest_report(spark, path) == ingest_lines(
        lines_df, f"{path}-at-once"
    )


def test_upsert(spark, awkward_dir, path, run_roughly):
    lines_df = tables.feed_lines(spark, awkward_dir)
    run_roughly(lines_df, lambda stream_df: feed.upsert_stream(stream_df, path))
    articles_df = feed.read_articles(spark, path)
    assert_matches_sql(articles_df, streams_sql.STREAM_UPSERT_PRODUCTS, awkward_dir)


def test_batch_is_reprocessed_after_failure_before_commit(
    spark, awkward_dir, path, monkeypatch
):
    def fail_once_then_restart(stream_df: DataFrame):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "publish_text", lambda *_: 1 / 0)
            feed.upsert_stream(stream_df, path).awaitTermination()
        return feed.upsert_stream(stream_df, path)

    replay(
        tables.feed_lines(spark, awkward_dir),
        "line_id",
        fail_once_then_restart,
        batches=2,
    )
    articles_df = feed.read_articles(spark, path)
    assert_matches_sql(articles_df, streams_sql.STREAM_UPSERT_PRODUCTS, awkward_dir)


def test_category_index(spark, awkward_dir, path, run_roughly):
    lines_df = tables.feed_lines(spark, awkward_dir)
    stop_words = tables.stop_words(spark, awkward_dir)
    run_roughly(
        lines_df,
        lambda stream_df: feed.category_index_stream(stream_df, path, stop_words),
    )
    index_df = join_array_columns(read_category_index(spark, path))
    assert_matches_sql(index_df, streams_sql.STREAM_CATEGORY_INDEX, awkward_dir)


def test_category_index_stream_publishes_after_each_batch(spark, tmp_path, path):
    source_dir = str(tmp_path / "inbox")
    Path(source_dir).mkdir()
    stream_df = read_stream(spark, source_dir, create_feed_df(spark, []).schema)
    query = feed.category_index_stream(stream_df, path, (), every="100 milliseconds")
    try:
        for sku_id, word in ((2, "старый"), (1, "новый")):
            line = f'{{"id":{sku_id},"subj_name":"ТВ","description":"{word}"}}'
            create_feed_df(spark, [line]).coalesce(1).write.mode("append").parquet(
                source_dir
            )
            query.processAllAvailable()
            assert to_tuples(read_category_index(spark, path)) == [("ТВ", [word], 1, 1)]
    finally:
        query.stop()


def test_recommend(spark, awkward_dir, path, run_roughly):
    phrases_df = tables.phrases(spark, awkward_dir)
    recommender = Recommender(inputs.scorer(spark, awkward_dir))
    run_roughly(
        phrases_df,
        lambda stream_df: phrases.recommend_stream(stream_df, recommender, path),
    )
    actual_df = phrases.read_recommendations(spark, path)
    assert_same_rows(to_tuples(actual_df), to_tuples(recommender.recommend(phrases_df)))


def test_daily_demand_counts_utc_days_in_any_time_zone(
    spark, awkward_dir, path, run_roughly
):
    phrases_df = tables.phrases(spark, awkward_dir)
    scorer = inputs.scorer(spark, awkward_dir)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Vladivostok"}):
        run_roughly(
            phrases_df,
            lambda stream_df: phrases.daily_demand_stream(stream_df, scorer, path),
        )
    demand_df = phrases.read_daily_demand(spark, path)
    assert_matches_sql(demand_df, streams_sql.STREAM_DAILY_CATEGORY_DEMAND, awkward_dir)


def test_assigns_incoming_records_to_nearest_saved_centre(spark, catalog_dir):
    records = by_hand.query(
        f"WITH {FEED_CTES} FROM records WHERE category NOTNULL", catalog_dir
    )
    stop_words = by_hand.stop_words(catalog_dir)
    keyword_lists = [
        by_hand.extract_keywords([r["raw_title"], r["description"]], stop_words)
        for r in records
    ]
    vectors = by_hand.term_counts(keyword_lists) * by_hand.catalog(catalog_dir).idf
    labels, _ = by_hand.nearest(vectors, by_hand.centres_from_categories(catalog_dir))
    expected = [
        (record["line_id"], record["sku_id"], *by_hand.key(record), label)
        for record, label in zip(records, labels.tolist())
    ]
    assert_same_rows(
        to_tuples(streams.stream_assign_clusters(spark, catalog_dir)), expected
    )


def build_two_word_model() -> tuple[ClusterModel, np.ndarray]:
    centres = by_hand.term_counts([["лампа"], ["сумка"]])
    return ClusterModel((), np.ones(500), centres, np.array([2.0, 4.0])), centres


def create_lamp_feed_df(spark, *term_counts: int) -> DataFrame:
    titles = [f"{i} {'лампа ' * count}" for i, count in enumerate(term_counts)]
    return create_feed_df(
        spark, [f'{{"subj_name":"Лампы","name":"{title}"}}' for title in titles]
    )


def test_centre_updates_apply_decay_to_older_products(spark, path):
    model, (lamp_centre, bag_centre) = build_two_word_model()
    save_model(spark, model, path)
    lines_df = create_lamp_feed_df(spark, 3, 6)
    replay(
        lines_df,
        "line_id",
        lambda stream_df: clusters.update_centres_stream(stream_df, path, 0.5),
        2,
    )
    assert np.allclose(load_model(spark, path).centres, [4 * lamp_centre, bag_centre])
    expected_updates = [
        (0, 0, 1, 2.0, 1.0),
        (0, 1, 0, 2.0, 0.0),
        (1, 0, 1, 2.0, 2.0),
        (1, 1, 0, 1.0, 0.0),
    ]
    assert_same_rows(
        to_tuples(clusters.read_centre_updates(spark, path)), expected_updates
    )


def test_centre_updates_are_idempotent_on_batch_replay(spark, path, run_roughly):
    model, (lamp_centre, bag_centre) = build_two_word_model()
    save_model(spark, model, path)
    lines_df = create_lamp_feed_df(spark, *[3] * 18)
    run_roughly(
        lines_df,
        lambda stream_df: clusters.update_centres_stream(stream_df, path, decay=1),
    )
    updated_model = load_model(spark, path)
    assert list(updated_model.sizes) == [20, 4] and np.allclose(
        updated_model.centres, [2.8 * lamp_centre, bag_centre]
    )


def test_centre_report_covers_every_batch_and_cluster(spark, short_dir):
    rows = to_dicts(streams.stream_update_centres(spark, short_dir))
    expected = np.ndindex(3, len(by_hand.centres_from_categories(short_dir)))
    assert sorted((row["batch_id"], row["cluster_id"]) for row in rows) == list(
        expected
    )
    assert all(row["shift"] == 0 for row in rows if row["product_count"] == 0)
    assert any(row["shift"] > 0 for row in rows)
