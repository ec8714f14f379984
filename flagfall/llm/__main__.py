"""Run one corpus operator with its production settings, and save its whole result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flagfall.catalogue import collect_queries
from flagfall.llm import queries
from flagfall.runtime.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = collect_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m flagfall.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with the source tables as <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
