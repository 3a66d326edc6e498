"""Command-line interface: `python -m jobmill.llm <query> <data_dir> <output>`."""

import argparse
from collections.abc import Sequence

from jobmill.llm import queries
from jobmill.session import build_session
from jobmill.sources.tables import write_table

QUERIES = (
    queries.toxicity_scores,
    queries.license_notices,
    queries.texts_with_surrogates,
    queries.exact_copies,
    queries.near_duplicates,
    queries.texts_without_repeated_lines,
    queries.token_counts,
    queries.source_mix,
    queries.training_batches,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result."""
    parser = argparse.ArgumentParser(
        prog="jobmill.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        summary = query.__doc__.partition("\n")[0].replace("%", "%%")
        command = commands.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        command.add_argument("data_dir", help="folder of Parquet tables")
        command.add_argument("output", help="Parquet table to create or replace")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"jobmill {args.query.__name__}")
    write_table(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
