"""Run a predefined corpus job on a folder of input tables."""

import argparse
import inspect
from collections.abc import Sequence

from fieldsky.llm import queries
from fieldsky.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m fieldsky.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
