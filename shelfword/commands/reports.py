"""Subcommand that runs a built-in report on a directory of catalog tables."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from shelfword.commands import NewParser, add_subcommand
from shelfword.queries import (
    catalog,
    clustering,
    feed,
    keywords,
    recommendations,
    streams,
)
from shelfword.sources.tables import write_parquet

REPORTS = {
    name: report
    for module in (feed, catalog, keywords, clustering, recommendations, streams)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report on a directory of catalog tables."""
    report_df = REPORTS[args.name](spark, args.folder)
    if args.output:
        write_parquet(report_df, args.output)
    else:
        report_df.show(truncate=60)


def register(add_parser: NewParser) -> None:
    parser = add_subcommand(add_parser, "report", _report)
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="name")
    for name, report in REPORTS.items():
        report_parser = subparsers.add_parser(name, help=report.__doc__)
        report_parser.add_argument("folder")
        report_parser.add_argument(
            "--output", metavar="PATH", help="write Parquet; else show 20 rows"
        )
