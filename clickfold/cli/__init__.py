"""Run the click statistics jobs from the command line."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from clickfold.cli.arguments import ARGUMENTS
from clickfold.cli.commands import COMMANDS
from clickfold.queries.catalog import all_queries
from clickfold.runtime import build_session
from clickfold.schemas import SchemaError
from clickfold.sources.store import StoreError


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = ArgumentParser(prog="clickfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.set_defaults(action=action, run_at=datetime.now())
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28} {query.__doc__}" for name, query in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and, if it returns a DataFrame, show it or write it as Parquet."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickfold").setLevel(logging.INFO)
    try:
        result_df = args.action(
            SparkSession.getActiveSession() or build_session(), args
        )
    except (StoreError, SchemaError) as error:
        raise SystemExit(f"clickfold: {error}") from error
    if result_df is None:
        return
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)
