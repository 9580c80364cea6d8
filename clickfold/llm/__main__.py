"""Run a corpus operator with its production settings: ``python -m clickfold.llm <query> <tables> <target>``."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickfold.llm import queries
from clickfold.runtime import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.token_counts,
        queries.source_mix,
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.simhash_groups,
        queries.license_matches,
        queries.language_predictions,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m clickfold.llm",
        epilog="\n".join(
            f"{name:22} {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    parser.add_argument("tables", help="folder of <table>.parquet")
    parser.add_argument("target", help="new folder to write")
    parser.add_argument(
        "--cache", help="for token_counts: the folder that keeps counts between runs"
    )
    args = parser.parse_args(argv)
    if args.cache and args.query != "token_counts":
        parser.error("only token_counts has a cache")

    spark = SparkSession.getActiveSession() or build_session()
    options = {"cache": args.cache} if args.cache else {}
    QUERIES[args.query](spark, args.tables, **options).write.parquet(args.target)


if __name__ == "__main__":
    main()
