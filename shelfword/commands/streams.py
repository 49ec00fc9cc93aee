"""Subcommands for the streaming jobs, which read Parquet files arriving in an input directory."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfword import schemas
from shelfword.commands import (
    NewParser,
    add_subcommand,
    add_stop_words_argument,
    resolve_stop_words,
)
from shelfword.operators.scoring import CategoryScorer
from shelfword.plans.recommend import load_recommender
from shelfword.sources.index_folder import IndexFolder
from shelfword.streaming import clusters, feed, phrases
from shelfword.streaming.runner import read_stream


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_stream(spark, args.inbox, schemas.FEED_LINES, args.files_per_batch)


def _read_phrase_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_stream(spark, args.inbox, schemas.PHRASES, args.files_per_batch)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append valid records from the feed stream to a table."""
    feed.ingest_stream(
        _read_feed_stream(spark, args), args.output, args.every
    ).awaitTermination()
    report = feed.read_ingest_report(spark, args.output)
    print(
        f"Accepted {report.accepted} records and rejected {report.rejected} lines so far"
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert products from the feed stream, keeping the latest version of each SKU."""
    feed.upsert_stream(
        _read_feed_stream(spark, args), args.state, args.every
    ).awaitTermination()


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update an index from the feed stream."""
    feed_stream = _read_feed_stream(spark, args)
    stop_words = resolve_stop_words(spark, args)
    feed.category_index_stream(
        feed_stream, args.index, stop_words, every=args.every
    ).awaitTermination()


def _assign_clusters(spark: SparkSession, args: Namespace) -> None:
    """Assign incoming feed records to clusters using a saved model."""
    feed_stream = _read_feed_stream(spark, args)
    clusters.assign_clusters_stream(
        feed_stream, args.model, args.output, args.every
    ).awaitTermination()


def _update_centroids(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a saved model's centroids from the feed stream."""
    feed_stream = _read_feed_stream(spark, args)
    clusters.update_centres_stream(
        feed_stream, args.model, args.decay, args.every
    ).awaitTermination()


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Generate recommendations for incoming phrases using a saved index."""
    phrase_stream = _read_phrase_stream(spark, args)
    recommender = load_recommender(spark, args.index)
    phrases.recommend_stream(
        phrase_stream, recommender, args.output, args.every
    ).awaitTermination()


def _aggregate_demand(spark: SparkSession, args: Namespace) -> None:
    """Count incoming phrases per day and category."""
    phrase_stream = _read_phrase_stream(spark, args)
    scorer = CategoryScorer(IndexFolder(spark, args.index).read("category_keywords"))
    phrases.daily_demand_stream(
        phrase_stream, scorer, args.state, args.every
    ).awaitTermination()


def register(add_parser: NewParser) -> None:
    jobs = {
        "stream-ingest": (_ingest, "output"),
        "stream-upsert": (_upsert, "state"),
        "stream-index": (_update_index, "index"),
        "stream-label": (_assign_clusters, "model", "output"),
        "stream-centres": (_update_centroids, "model"),
        "stream-recommend": (_recommend, "index", "output"),
        "stream-demand": (_aggregate_demand, "index", "state"),
    }
    parsers = {
        name: add_subcommand(add_parser, name, handler, "inbox", *path_args)
        for name, (handler, *path_args) in jobs.items()
    }
    for parser in parsers.values():
        parser.add_argument(
            "--every", help='such as "1 minute"; else catch up once and stop'
        )
        parser.add_argument("--files-per-batch", type=int)
    add_stop_words_argument(parsers["stream-index"])
    parsers["stream-centres"].add_argument(
        "--decay", type=float, default=clusters.DEFAULT_DECAY
    )
