"""Global row numbers, running totals and ranks without a single-partition window.

Rows are range-partitioned, sorted and materialized. A row's global position is its position within
its partition plus the row count of all earlier partitions. Only one summary row per partition is
collected. The sort order must have no ties, so that a retried task reproduces its partition exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
)

from haulscope.operators.skew import apply_with_skew_handling
from haulscope.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class OrderedRows(NamedTuple):
    """Numbered rows, with the row count and the grand total of the summed column, if any."""

    rows: DataFrame
    count: int
    total: int | Decimal = 0


def add_row_numbers(df: DataFrame, order_by: SortOrder) -> OrderedRows:
    """Add ``position``, the 1-based global row number in the given order."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("_run").count().collect())
    numbered = sorted_df.withColumn(
        "position", _partition_offset(partition_sizes, "bigint") + col("_place")
    )
    return OrderedRows(numbered.drop("_run", "_place"), sum(partition_sizes.values()))


def running_total(df: DataFrame, order_by: SortOrder, amount_col: str) -> OrderedRows:
    """Add ``position`` and ``running_total``, the exact inclusive cumulative sum of ``amount_col``.

    ``amount_col`` must be a non-null integer or decimal column.
    """
    sorted_df = _sort_into_partitions(df, order_by)
    summary = sorted_df.groupBy("_run").agg(
        F.count("*").alias("size"), F.sum(amount_col).alias("total")
    )
    total_type = summary.schema["total"].dataType.simpleString()
    partition_stats = summary.collect()
    sizes = {partition_id: size for partition_id, size, _ in partition_stats}
    totals = {partition_id: total for partition_id, _, total in partition_stats}
    running_window = (
        Window.partitionBy("_run")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = sorted_df.withColumns(
        {
            "position": _partition_offset(sizes, "bigint") + col("_place"),
            "running_total": _partition_offset(totals, total_type)
            + F.sum(amount_col).over(running_window),
        }
    )
    return OrderedRows(
        with_totals.drop("_run", "_place"), sum(sizes.values()), sum(totals.values())
    )


def rank_in_group(
    df: DataFrame, group_col: str, order_by: SortOrder, hot_keys: Sequence
) -> DataFrame:
    """Add a 1-based ``group_rank`` and ``group_size``. Groups in ``hot_keys`` are sorted in parallel."""

    def rank_with_window(subset_df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(group_col).orderBy(*order_by)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return subset_df.withColumns(
            {
                "group_rank": row_number().over(ordered_window).cast("bigint"),
                "group_size": F.count("*").over(full_window),
            }
        )

    def rank_with_global_sort(subset_df: DataFrame) -> DataFrame:
        numbered = add_row_numbers(subset_df, [group_col, *order_by]).rows
        group_starts = numbered.groupBy(group_col).agg(
            F.min("position").alias("_start"), F.count("*").alias("group_size")
        )
        # Safe to broadcast: ``group_starts`` has one row per hot key.
        return (
            numbered.join(broadcast(group_starts), group_col)
            .withColumn("group_rank", col("position") - col("_start") + 1)
            .drop("position", "_start")
        )

    return apply_with_skew_handling(
        df, group_col, hot_keys, rank_with_window, rank_with_global_sort
    )


def _sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    local_position = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    return materialize(
        df.orderBy(*order_by).withColumns(
            {"_run": spark_partition_id(), "_place": local_position}
        )
    )


def _partition_offset(
    partition_totals: Mapping[int, int | Decimal], data_type: str
) -> Column:
    """Return, for each row, the sum of the totals of all preceding partitions."""
    ordered_totals = (
        partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))
    )
    offsets = ",".join(str(offset) for offset in accumulate(ordered_totals, initial=0))
    return split(lit(offsets), ",").cast(f"array<{data_type}>")[col("_run")]
