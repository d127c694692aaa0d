"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from haulscope import jobs
from haulscope.session import build_session
from haulscope.sources.published import Table

# Option parsers keyed by type annotation. Parameters of other types are only available from Python.
CONVERTERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "str | None": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime | None": datetime.fromisoformat,
    "Mapping[str, int]": json.loads,
    "Mapping[str, float]": json.loads,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("haulscope").setLevel(logging.INFO)
    job = options.pop("job")
    rows_to_show = options.pop("show")
    job(build_session(options.pop("master")), **options).show(
        rows_to_show, truncate=False
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulscope", description="Supply-chain analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in [*(getattr(jobs, name) for name in jobs.__all__), show_table]:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="rows of the result to print"
        )
    return parser


def show_table(spark: SparkSession, source: str) -> DataFrame:
    """Print a published table; the source is the table's directory."""
    return Table(spark, source).read()


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "source":
        subparser.add_argument("source", help="the folder to read from")
    elif parameter.name == "script":
        subparser.add_argument(
            flag, type=lambda path: Path(path).read_text("utf-8"), metavar="FILE"
        )
    elif parameter.annotation in CONVERTERS:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            type=CONVERTERS[parameter.annotation],
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )
