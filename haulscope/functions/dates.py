"""Strict parsing of date and timestamp strings, and timezone-independent date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, floor, trunc

from haulscope.functions.text import strict_cast

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# SQL function bodies equivalent to the same-named functions below. Each takes one ``text`` argument.
SQL_FUNCTIONS = {
    "text_date": strict_cast("text", DATE_PATTERN, "DATE"),
    "text_time": strict_cast("text", TIMESTAMP_PATTERN, "TIMESTAMP_NTZ"),
}


def text_date(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string column as a date; null if invalid."""
    return expr(strict_cast(column, DATE_PATTERN, "DATE"))


def text_time(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string column as TIMESTAMP_NTZ; null if invalid."""
    return expr(strict_cast(column, TIMESTAMP_PATTERN, "TIMESTAMP_NTZ"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return trunc(date_col, "month").alias("month")


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds between two TIMESTAMP_NTZ values, unaffected by daylight saving time."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a TIMESTAMP_NTZ."""
    return floor(
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp) / bucket_seconds
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
