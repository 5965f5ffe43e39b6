"""CLI entry point: run ``python -m failsift.llm``, or ``spark-submit`` with the same arguments."""

import argparse
from collections.abc import Sequence

from failsift.llm.queries import QUERIES
from failsift.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its result as Parquet."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m failsift.llm",
        description="Apply a corpus operator to a folder of Parquet tables.",
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and pages.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries[args.query](get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
