"""Run a corpus query on a directory of tables, and print the result or write it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from haulscope.llm import queries
from haulscope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="haulscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("folder", help="the folder that holds the tables")
            subparser.add_argument("--output", help="a new folder for the result")
            subparser.add_argument(
                "--master", help="Spark master; leave out under spark-submit"
            )
    options = parser.parse_args(argv)
    result = options.query(build_session(options.master), options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
