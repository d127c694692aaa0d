"""Exact ratios and tolerance checks. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    try_mod,
)

AMOUNT_TYPE = "decimal(22,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded half away from zero to ``scale`` decimals (at most five).

    The numerator may have two decimal places; the denominator must be an integer. Dividing
    directly would cause double rounding, so the quotient is first truncated to ``scale + 1``
    decimals, which preserves every digit the final rounding depends on.
    """
    multiplier = 10 ** (scale + 1)
    scaled = numerator.cast("decimal(28,2)") * multiplier
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return round_to_double(truncated / multiplier, scale)


def round_to_double(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero and cast it to double."""
    return F.round(value, scale).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Aggregate function: return the exactly rounded mean of the non-null values."""
    return rounded_ratio(F.sum(value), count(value), scale)


def amount_or_zero(value: Column) -> Column:
    """Cast a monetary amount or weight to ``AMOUNT_TYPE``, replacing null with 0."""
    return coalesce(value, lit(0)).cast(AMOUNT_TYPE)


def to_cents(amount_col: str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (col(amount_col) * 100).cast("bigint")


def exceeds_tolerance(value: Column, expected: Column, tolerance_pct: int) -> Column:
    """Return whether ``value`` deviates by more than ``tolerance_pct`` percent from ``expected``.

    The comparison avoids column division, so decimals exactly on the boundary are within tolerance.
    """
    return F.abs(value - expected) > F.abs(expected) * (Decimal(tolerance_pct) / 100)


def clamp(
    value: Column, lower_bound: Column | int, upper_bound: Column | int
) -> Column:
    """Clamp the value to the given bounds; null becomes ``lower_bound``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns, lit(0))
