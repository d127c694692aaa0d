"""Register the source tables and dashboard panels as temp views and run Spark SQL against them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays, struct, to_json

from haulscope.functions.dates import SQL_FUNCTIONS
from haulscope.operators.summaries import create_empty_df, union_all
from haulscope.plans.dashboard.refresh import PANEL_JOBS
from haulscope.schema import EXPECTED_ROWS
from haulscope.sources.catalog import Source, read_source_tables
from haulscope.sources.published import Output

RESULT_SCHEMA = "statement_no int, statement_name string, result_row string"

# Matches one SQL token: a line comment, a block comment opener, a raw or regular string literal, a
# quoted identifier, a word, or any other character.
_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*|[rR]'[^']*'|[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|\w+|.""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_STATEMENT_NAME_PATTERN = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)


class StatementError(RuntimeError):
    """Raised when a statement fails. Earlier statements have already been run and published."""


@dataclass(frozen=True)
class Statement:
    number: int
    name: str
    text: str


def run_sql_statements(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Run a script's statements sequentially and return all result rows as JSON.

    Statements end with ``;`` and can be named with a comment such as ``-- name: late_by_carrier``.
    Each result is published with its own schema as ``statements/<name>``. If no script is given,
    the bundled standalone validation statements are run. Statements can use every view and function
    created by :func:`register_views`.
    """
    if script is None:
        script = _read_bundled_script("validation_statements")
    register_views(spark, source, script)
    output = Output(spark, output_dir)
    results = []
    for statement in split_script(script):
        try:
            result_df = spark.sql(statement.text)
            if not result_df.columns:
                continue
            published_df = output.publish(
                f"statements/{statement.name}", _deduplicate_column_names(result_df)
            )
        except PySparkException as error:
            message = f"Statement {statement.number} ({statement.name}) failed: {error}"
            raise StatementError(message) from error
        results.append(
            published_df.select(
                lit(statement.number).alias("statement_no"),
                lit(statement.name).alias("statement_name"),
                to_json(struct("*"), {"ignoreNullFields": "false"}).alias("result_row"),
            )
        )
    return union_all(results) if results else create_empty_df(spark, RESULT_SCHEMA)


def query_dashboard_views(
    spark: SparkSession, source: Source, statement: str | None = None
) -> DataFrame:
    """Run one SQL statement against the nine tables and 27 panels, exposed as views by name.

    The views read the current source tables, so no refresh is needed. The default statement is a
    monthly overview of delays, failures, on-time rate, cost and orders.
    """
    statement = statement or _read_bundled_script("monthly_overview")
    register_views(spark, source, statement)
    return spark.sql(statement)


def register_views(
    spark: SparkSession, source: Source, sql_text: str | None = None
) -> None:
    """Register the tables, the panels and ``expected_rows`` as temp views.

    Also registers the SQL functions ``text_date`` and ``text_time``. Planning a panel may sample a
    large table for hot keys, so if ``sql_text`` is given, only the panels it mentions are planned.
    """
    tables = read_source_tables(spark, source)
    panel_names = [
        name for name in PANEL_JOBS if sql_text is None or name in sql_text.lower()
    ]
    panels = {name: PANEL_JOBS[name](spark, tables) for name in panel_names}
    row_counts = map_from_arrays(
        lit(list(EXPECTED_ROWS)), lit(list(EXPECTED_ROWS.values()))
    )
    expected_df = spark.range(1).select(
        explode(row_counts).alias("table_name", "expected")
    )
    for name, df in {**tables, **panels, "expected_rows": expected_df}.items():
        df.createOrReplaceTempView(name)
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURN {body}"
        )


def split_script(script: str) -> list[Statement]:
    """Split a script on semicolons outside quotes and comments.

    Duplicate statement names are suffixed with the statement number.
    """
    statements: list[Statement] = []
    for number, text in enumerate(_iter_statement_texts(script), start=1):
        name = (
            name_match[1]
            if (name_match := _STATEMENT_NAME_PATTERN.search(text))
            else f"statement_{number}"
        )
        while any(name == existing.name for existing in statements):
            name = f"{name}_{number}"
        statements.append(Statement(number, name, text.strip()))
    return statements


def _iter_statement_texts(script: str) -> Iterator[str]:
    """Yield the text of each statement, skipping empty and comment-only ones."""
    start, position, has_code = 0, 0, False
    while token := _TOKEN_PATTERN.match(script, position):
        position = token.end()
        if token[0] == "/*":
            position = _find_comment_end(script, token.start())
        elif token[0] == ";":
            if has_code:
                yield script[start : token.start()]
            start, has_code = position, False
        elif not (token[0].isspace() or token[0].startswith("--")):
            has_code = True
    if has_code:
        yield script[start:]


def _find_comment_end(script: str, start: int) -> int:
    """Return the offset just past the block comment at ``start``, handling nested comments."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise StatementError("The script ends within a comment, so none of it was run")


def _read_bundled_script(name: str) -> str:
    return files(__package__).joinpath(f"{name}.spark.sql").read_text("utf-8")


def _deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position, since stored tables need unique names."""
    names: list[str] = []
    for position, name in enumerate(df.columns, start=1):
        while name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return df.toDF(*names)
