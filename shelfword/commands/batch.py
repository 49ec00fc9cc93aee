"""Subcommands for the batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfword import schemas
from shelfword.commands import (
    NewParser,
    add_subcommand,
    add_stop_words_argument,
    resolve_stop_words,
)
from shelfword.config import ClusterSettings
from shelfword.execution import ensure_min_partitions
from shelfword.operators.feed import parse_feed_products
from shelfword.operators.keywords import get_largest_categories
from shelfword.operators.tsv import parse_product_lines
from shelfword.plans import (
    clustering,
    full_run,
    index,
    ingest,
    recommend,
    refresh,
    upsert,
)
from shelfword.sources.index_folder import IndexFolder
from shelfword.sources.line_files import read_lines
from shelfword.sources.product_table import read_product_table, write_product_table
from shelfword.sources.shards import read_shards
from shelfword.sources.stop_lists import read_stop_words
from shelfword.sources.tables import read_parquet, create_phrases_df, write_parquet
from shelfword.sources.versions import Version


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse JSON Lines shards into the tab-separated product table."""
    lines = read_shards(spark, args.shards)
    if args.limit is None:
        report = ingest.ingest_lines(lines, args.table, args.append)
        print(
            f"Accepted {report.accepted} records and rejected {report.rejected} lines"
        )
    else:
        _, count = ingest.ingest_first_records(
            lines, args.table, args.limit, args.append
        )
        print(f"Kept {count} records")
    if args.quarantine:
        ingest.quarantine(lines, args.quarantine)


def _import_tsv(spark: SparkSession, args: Namespace) -> None:
    """Import external TSV product files, including malformed lines, into the product table."""
    products = parse_product_lines(read_lines(spark, args.files, "product files"))
    write_product_table(products, args.table, args.append)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet table of feed lines into the stored products, keyed by SKU."""
    feed_lines = read_parquet(spark, args.feed_lines, schemas.FEED_LINES)
    if args.start_from:
        upsert.store_products(read_product_table(spark, args.start_from), args.state)
    print(
        f"Left out {upsert.merge_feed(feed_lines, args.state)} records without a sku_id"
    )
    if args.export:
        write_product_table(upsert.read_products(spark, args.state), args.export)


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Build the keyword index and the clustering model from the product table."""
    report = index.build_index(
        spark,
        args.table,
        args.index,
        read_stop_words(spark, args.stop_words),
        cluster_settings=ClusterSettings(
            buckets=args.buckets, k=args.clusters, seed=args.seed
        ),
        measure_silhouette=args.silhouette,
    )
    print(
        f"Indexed {report.products} products in {report.categories} categories "
        f"and {report.clusters} clusters in {report.seconds:.1f} s"
    )
    if args.silhouette:
        print(f"Silhouette: {report.silhouette}")
    category_keywords = IndexFolder(spark, args.index).read("category_keywords")
    get_largest_categories(category_keywords).show(truncate=False)


def _read_phrases(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.phrase:
        return create_phrases_df(spark, args.phrase)
    return ensure_min_partitions(read_parquet(spark, args.phrases, schemas.PHRASES))


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Generate recommendations for phrases using a saved index."""
    if args.phrase:
        recommendations = recommend.recommend_for_texts(spark, args.phrase, args.index)
    else:
        recommendations = recommend.recommend(_read_phrases(spark, args), args.index)
    if args.output:
        write_parquet(recommendations, args.output)
    else:
        recommendations.orderBy("query_id").show(truncate=False, vertical=True)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, index and recommend in one working directory, reusing previously completed stages."""
    phrases = _read_phrases(spark, args)
    stop_words = read_stop_words(spark, args.stop_words)
    work_dir = full_run.WorkFolder(args.work)
    for report in full_run.run_all(
        args.shards, phrases, stop_words, work_dir, args.rebuild
    ):
        print(f"{report.stage}: {report.action}, {report.row_count} rows")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally add a product table or new shards to an index, creating it if needed."""
    if args.shards:
        products = parse_feed_products(read_shards(spark, args.shards))
    else:
        products = read_product_table(spark, args.table)
    category_keywords = refresh.refresh_category_index(
        products, args.index, resolve_stop_words(spark, args)
    )
    print(f"The index has {category_keywords.count()} categories")


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories of an index or upserted table that only older versions reference."""
    for directory in Version.latest(spark, args.state).unused_folders():
        print(directory)


def _refit(spark: SparkSession, args: Namespace) -> None:
    """Warm-start a saved model on an updated product table and write the new cluster labels."""
    assignments = clustering.refit_model(
        read_product_table(spark, args.table), args.model
    )
    write_parquet(assignments, args.output)


def _reindex(spark: SparkSession, args: Namespace) -> None:
    """Rebuild an index's tables from the product table using its saved model, without refitting."""
    index.reindex(spark, args.table, args.index)


def register(add_parser: NewParser) -> None:
    ingest_parser = add_subcommand(add_parser, "ingest", _ingest, "shards", "table")
    ingest_parser.add_argument(
        "--limit", type=int, help="keep only this many records of each shard"
    )
    ingest_parser.add_argument(
        "--quarantine", metavar="PATH", help="write the rejected lines here"
    )
    import_parser = add_subcommand(
        add_parser, "import-tsv", _import_tsv, "files", "table"
    )
    for parser in (ingest_parser, import_parser):
        parser.add_argument(
            "--append", action="store_true", help="keep the table's rows"
        )

    upsert_parser = add_subcommand(add_parser, "upsert", _upsert, "feed_lines", "state")
    upsert_parser.add_argument(
        "--start-from", metavar="TABLE", help="first load this product table"
    )
    upsert_parser.add_argument(
        "--export", metavar="TABLE", help="write the result as a product table"
    )

    build_parser = add_subcommand(
        add_parser, "build-index", _build_index, "table", "index"
    )
    build_parser.add_argument("--clusters", type=int, default=ClusterSettings.k)
    build_parser.add_argument("--buckets", type=int, default=ClusterSettings.buckets)
    build_parser.add_argument("--seed", type=int, default=ClusterSettings.seed)
    build_parser.add_argument(
        "--silhouette", action="store_true", help="measure the clusters' quality"
    )

    recommend_parser = add_subcommand(add_parser, "recommend", _recommend, "index")
    recommend_parser.add_argument(
        "--output", metavar="PATH", help="write Parquet; else show 20 rows"
    )
    run_parser = add_subcommand(add_parser, "run", _run, "shards", "work")
    run_parser.add_argument(
        "--rebuild", action="store_true", help="replace a finished index"
    )
    for parser in (recommend_parser, run_parser):
        phrase_group = parser.add_mutually_exclusive_group(required=True)
        phrase_group.add_argument(
            "--phrases", metavar="PATH", help="Parquet table of query_id and phrase"
        )
        phrase_group.add_argument(
            "--phrase", action="append", help="one phrase; may be repeated"
        )

    refresh_parser = add_subcommand(add_parser, "refresh", _refresh, "index")
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", metavar="PATH")
    source_group.add_argument("--shards", metavar="PATH")
    for parser in (build_parser, run_parser, refresh_parser):
        add_stop_words_argument(parser)

    add_subcommand(add_parser, "refit", _refit, "table", "model", "output")
    add_subcommand(add_parser, "reindex", _reindex, "table", "index")
    add_subcommand(add_parser, "list-unused", _list_unused_folders, "state")
