"""End-to-end pipeline tests through the Python API and the CLI."""

from pathlib import Path

import pytest

from shelfword import cli
from shelfword.errors import MissingInputError
from shelfword.plans.full_run import WorkFolder, run_all
from shelfword.plans.refresh import read_category_index
from shelfword.queries import feed_sql, keywords, recommendations
from shelfword.sources.models import load_model
from shelfword.streaming.feed import read_articles
from shelfword.streaming.phrases import read_daily_demand
from tests import by_hand
from tests.support import (
    to_dicts,
    create_feed_df,
    get_file_mtimes,
    create_df,
    run_sql,
    to_tuples,
    write_shard,
    write_tables,
)

# The malformed line is synthetic test data.
FEED_LINES = [
    '{"id":1,"subj_name":"Лампы","name":"Лампа настольная"}',
    '{"id":2,"subj_name":"Лампы","name":"Лампа настольная"}',
    '{"id":3,"subj_name":"Сумки","name":"Сумка для ноутбука"}',
    "{broken",
]


@pytest.fixture
def shard(tmp_path) -> str:
    return write_shard(tmp_path / "feed.json.zst", FEED_LINES)


@pytest.fixture
def work(tmp_path) -> WorkFolder:
    return WorkFolder(str(tmp_path / "work"))


@pytest.fixture
def run(spark, shard, work):
    def run_pipeline(**options) -> list[str]:
        reports = run_all(
            shard, create_df(spark, "phrases", [(1, "лампа")]), (), work, **options
        )
        expected_counts = [("ingest", 3), ("index", 2), ("recommend", 1)]
        assert [
            (report.stage, report.row_count) for report in reports
        ] == expected_counts
        return [report.action for report in reports]

    return run_pipeline


def test_completed_stages_are_reused_without_rewriting_files(run, work):
    assert run() == ["ran", "ran", "ran"]
    mtimes_before = get_file_mtimes(work.products), get_file_mtimes(work.index)
    assert run(min_reused_lines=4) == ["reused", "reused", "ran"]
    assert (
        get_file_mtimes(work.products),
        get_file_mtimes(work.index),
    ) == mtimes_before
    assert run(min_reused_lines=5) == ["ran", "reused", "ran"]
    assert run(min_reused_lines=4, rebuild=True) == ["reused", "ran", "ran"]


def test_uncommitted_stages_are_rerun(run, work):
    run()
    Path(work.products, "_SUCCESS").unlink()
    (commit_file,) = Path(work.index, "versions").glob("[0-9]*.json")
    commit_file.unlink()
    assert run(min_reused_lines=1) == ["ran", "ran", "ran"]


def test_pipeline_stops_at_first_failed_stage(spark, shard, work):
    with pytest.raises(MissingInputError):
        run_all(f"{shard}-gone", create_df(spark, "phrases", []), (), work)
    assert not Path(work.path).exists()


def test_feed_recommendations_match_ingested_catalog(spark, catalog_dir, tmp_path):
    ingested_dir = write_tables(
        tmp_path,
        products=to_tuples(run_sql(feed_sql.INGEST_FEED, catalog_dir)),
        phrases=to_tuples(run_sql("SELECT query_id, phrase FROM phrases", catalog_dir)),
        stop_words=to_tuples(run_sql("FROM stop_words", catalog_dir)),
    )
    index_rows = to_dicts(keywords.build_index(spark, ingested_dir))
    labels = by_hand.catalog(ingested_dir).aligned(index_rows, "cluster_id")
    rows = to_dicts(recommendations.feed_to_recommendations(spark, catalog_dir))
    by_hand.assert_recommendations(rows, ingested_dir, labels)


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args: str) -> str:
        assert cli.main(args) == 0
        return capsys.readouterr().out

    return run_cli


def test_cli_run_and_refresh_commands(spark, command, shard, work, awkward_dir):
    state_dir = f"{work.path}/state"
    output_dir = f"{work.path}/answers"
    new_shard = write_shard(
        Path(f"{shard}.more.zst"), ['{"id":4,"subj_name":"Зонты","name":"Зонт"}']
    )
    assert "recommend: ran, 1 rows" in command(
        "run", shard, work.path, "--phrase", "сумка"
    )
    assert "2 categories" in command("refresh", state_dir, "--table", work.products)
    assert "| Сумки" in command("recommend", state_dir, "--phrase", "сумка")
    assert "3 categories" in command("refresh", work.index, "--shards", new_shard)
    assert "'Зонты'. ML-кластеризация" in command(
        "recommend", work.index, "--phrase", "зонт"
    )
    assert "category_keywords" in command("list-unused", work.index)
    phrases_path = f"{awkward_dir}/phrases.parquet"
    command("recommend", work.index, "--phrases", phrases_path, "--output", output_dir)
    assert (
        spark.read.parquet(output_dir).count()
        == spark.read.parquet(phrases_path).count()
    )


def test_cli_failure_prints_error_and_exits_nonzero(spark, work, capsys):
    assert cli.main(["recommend", work.index, "--phrase", "лампа"]) == 1
    assert "build the index first" in capsys.readouterr().err


def test_cli_streaming_commands(spark, command, shard, work):
    feed_dir, phrases_dir, out_dir = (
        f"{work.path}/{name}" for name in ("lines", "asked", "out")
    )
    model_dir = work.index
    command("run", shard, work.path, "--phrase", "сумка")
    create_feed_df(spark, FEED_LINES).write.parquet(feed_dir)
    create_df(spark, "phrases", [(1, "сумка")]).write.parquet(phrases_dir)

    assert "rejected 1 " in command("stream-ingest", feed_dir, f"{out_dir}/records")
    command("stream-upsert", feed_dir, f"{out_dir}/articles", "--files-per-batch", "2")
    command("stream-index", feed_dir, f"{out_dir}/index")
    command("stream-index", feed_dir, work.index)
    command("stream-label", feed_dir, model_dir, f"{out_dir}/labels")
    command("stream-centres", feed_dir, model_dir, "--decay", "0.5")
    command("stream-recommend", phrases_dir, work.index, f"{out_dir}/answers")
    command("stream-demand", phrases_dir, work.index, f"{out_dir}/demand")

    assert read_articles(spark, f"{out_dir}/articles").count() == 3
    assert read_category_index(spark, f"{out_dir}/index").count() == 2
    assert spark.read.parquet(f"{out_dir}/labels").count() == 3
    assert list(load_model(spark, model_dir).sizes) == [0.5 * 2 + 2]
    assert spark.read.parquet(f"{out_dir}/answers").first().category == "Сумки"
    assert to_tuples(read_daily_demand(spark, f"{out_dir}/demand")) == [
        (None, "Сумки", 1, 0)
    ]
