"""Command-line interface for running a query on a corpus directory and writing the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from noonhouse.llm import queries
from noonhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="noonhouse.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        signature = inspect.signature(query)
        if (
            "source_dir" in signature.parameters
            and signature.return_annotation is DataFrame
        ):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.set_defaults(query=query)
            subparser.add_argument("--source", required=True, metavar="FOLDER")
            subparser.add_argument(
                "--output", required=True, metavar="FOLDER", help="must be new"
            )
    options = parser.parse_args(argv)
    options.query(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
