"""Deduplicate a DataFrame to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before
    the shuffle.
    """
    return _deduplicate_by_key(df, key_cols, order_by, max_by)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_chosen")
    return (
        df.groupBy(*key_cols)
        .agg(selected_row)
        .select(*key_cols, "_chosen.*")
        .select(*df.columns)
    )
