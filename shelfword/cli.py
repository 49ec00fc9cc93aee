"""Command-line interface with one subcommand per job. Paths may be any URI Spark can access."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from shelfword.commands import batch, reports, streams
from shelfword.errors import JobError
from shelfword.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = ArgumentParser(prog="shelfword", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (batch, streams, reports):
        module.register(subparsers.add_parser)
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except JobError as error:
        print(f"shelfword: {error}", file=sys.stderr)
        return 1
    return 0
