"""Run one corpus query on a folder of tables and write its result as Parquet."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from shelfword.errors import JobError
from shelfword.llm import queries
from shelfword.session import build_session
from shelfword.sources.tables import write_parquet

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_notices,
    queries.exact_copies,
    queries.near_duplicate_classes,
    queries.benchmark_overlaps,
    queries.token_counts,
    queries.packed_pieces,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(prog="python -m shelfword.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("folder")
        subparser.add_argument("output")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    try:
        write_parquet(args.query(build_session(), args.folder), args.output)
    except JobError as error:
        print(f"shelfword: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
