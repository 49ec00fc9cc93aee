"""CLI subcommands and their shared helpers."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfword.plans.refresh import saved_stop_words
from shelfword.sources.stop_lists import read_stop_words

Command = Callable[[SparkSession, Namespace], None]
NewParser = Callable[..., ArgumentParser]


def add_subcommand(
    add_parser: NewParser, name: str, handler: Command, *path_args: str
) -> ArgumentParser:
    """Register a subcommand with positional path arguments and the handler's docstring as help."""
    parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
    parser.set_defaults(run=handler)
    for path_arg in path_args:
        parser.add_argument(path_arg)
    return parser


def add_stop_words_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        metavar="PATH",
        help="a .parquet table or a file with a word per line; by default Spark's Russian list",
    )


def resolve_stop_words(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Load stop words from ``--stop-words``, falling back to the index's list, then the default."""
    index_stop_words = None if args.stop_words else saved_stop_words(spark, args.index)
    return (
        read_stop_words(spark, args.stop_words)
        if index_stop_words is None
        else index_stop_words
    )
