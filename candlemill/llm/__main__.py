"""Run a corpus query from the command line and save its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from candlemill import build_session
from candlemill.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and inspect.signature(function).parameters.keys() - {"tokenizer_dir"}
        == {"spark", "folder"}
    }
    parser = argparse.ArgumentParser(prog="candlemill.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--source", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder to save the result in, as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.master), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
