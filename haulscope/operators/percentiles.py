"""Exact percentiles computed from a histogram, so that no task has to hold a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    weight: str | None = None,
    band_width: int | None = None,
) -> DataFrame:
    """Return ``count``, ``total``, ``lowest``, ``highest`` and the named percentiles per group.

    Percentile p is interpolated linearly at zero-based position ``p * (count - 1)`` and returned
    as an exact decimal.

    Args:
        value_col: A non-null integer or decimal column.
        weight: An optional column of frequency weights.
        band_width: If omitted, one task sorts each group's distinct values, which suits
            low-cardinality values such as days. If set, values are first counted in buckets of this
            width, and only the buckets that contain a percentile are expanded.
    """
    frequency = F.sum(weight) if weight else count("*")
    histogram = df.groupBy(*group_cols, col(value_col).alias("_value")).agg(
        frequency.alias("_count")
    )
    if band_width is None:
        cumulative = _add_cumulative_counts(
            _to_histogram_bins(histogram), group_cols, "_value"
        )
    else:
        cumulative = _locate_percentile_buckets(
            histogram, group_cols, list(percentiles.values()), band_width
        )
    return cumulative.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in ("count", "total", "lowest", "highest")),
        *(
            F.sum(col("_value") * _interpolation_weight(p)).alias(name)
            for name, p in percentiles.items()
        ),
    )


def _to_histogram_bins(histogram: DataFrame) -> DataFrame:
    value = col("_value")
    total = value * col("_count").cast("decimal(18,0)")
    return histogram.withColumns({"_total": total, "_lowest": value, "_highest": value})


def _add_cumulative_counts(
    bins: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add group-level aggregates to each bin, and ``_before``, the row count of all lower bins."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "_before": F.sum("_count").over(running_window) - col("_count"),
            "count": F.sum("_count").over(full_window),
            "total": F.sum("_total").over(full_window),
            "lowest": F.min("_lowest").over(full_window),
            "highest": F.max("_highest").over(full_window),
        }
    )


def _locate_percentile_buckets(
    histogram: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[float],
    band_width: int,
) -> DataFrame:
    bucketed = histogram.withColumn(
        "_band", floor(col("_value").cast("double") / band_width)
    )
    bucket_keys = [*group_cols, "_band"]
    buckets = (
        _to_histogram_bins(bucketed)
        .groupBy(*bucket_keys)
        .agg(
            F.sum("_count").alias("_count"),
            F.sum("_total").alias("_total"),
            F.min("_lowest").alias("_lowest"),
            F.max("_highest").alias("_highest"),
        )
    )
    target_buckets = _add_cumulative_counts(buckets, group_cols, "_band").filter(
        reduce(or_, (_interpolation_weight(p) > 0 for p in percentiles))
    )
    join_condition = [
        col(f"step.{name}").eqNullSafe(col(f"band.{name}")) for name in bucket_keys
    ]
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.alias("step")
        .join(target_buckets.alias("band"), join_condition)
        .select("step.*", "_before", "count", "total", "lowest", "highest")
        .withColumn(
            "_before",
            col("_before") + F.sum("_count").over(running_window) - col("_count"),
        )
    )


def _interpolation_weight(percentile: float) -> Column:
    """Return a bin's weight in a percentile: its rows' overlap with ``[position, position + 1)``."""
    position = (col("count") - 1).cast("decimal(15,0)") * Decimal(str(percentile))
    start = col("_before")
    end = col("_before") + col("_count")
    overlap = least(end, position + 1) - greatest(start, position)
    return greatest(overlap, lit(0)).cast("decimal(7,6)")
