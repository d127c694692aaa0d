"""Id range filters for data skipping through predicate pushdown."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

MAX_BLOCKS = 4096
MAX_RANGES = 128


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a filter of a few ranges covering the ids in ``df``, so a scan can skip most of a table.

    Ids are aggregated into min/max ranges over a bounded number of blocks, and the widest gaps
    between them are excluded. An outlier id thus gets its own range instead of widening another.
    The filter is also evaluated on every row read, so gaps too small to help are not excluded.
    """
    for shift in range(8, 64, 6):
        blocks = df.groupBy(shiftright(id_col, shift)).agg(F.min(id_col), F.max(id_col))
        id_ranges = sorted(row[1:] for row in blocks.take(MAX_BLOCKS + 1))
        if len(id_ranges) <= MAX_BLOCKS:
            break
    if not id_ranges:
        return lit(False)
    gap_threshold = sum(high - low + 1 for low, high in id_ranges) // MAX_BLOCKS
    gaps = [(left[1], right[0]) for left, right in pairwise(id_ranges)]
    gaps = [
        (prev_max, next_min)
        for prev_max, next_min in gaps
        if next_min - prev_max - 1 > gap_threshold
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds_sql = f"{id_col} >= {id_ranges[0][0]} AND {id_col} <= {id_ranges[-1][1]}"
    return expr(f"{bounds_sql} AND {_not_in_gaps_sql(sorted(widest_gaps), id_col)}")


def _not_in_gaps_sql(gaps: list[tuple[int, int]], id_col: str) -> str:
    """Build a SQL predicate excluding the sorted gaps, as a binary search that can be pushed down."""
    if not gaps:
        return "true"
    mid = len(gaps) // 2
    prev_max, next_min = gaps[mid]
    left_sql = _not_in_gaps_sql(gaps[:mid], id_col)
    right_sql = _not_in_gaps_sql(gaps[mid + 1 :], id_col)
    return f"({id_col} <= {prev_max} AND {left_sql} OR {id_col} >= {next_min} AND {right_sql})"
