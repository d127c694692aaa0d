"""Explode an integer range into one row per value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from haulscope.session import get_shuffle_partitions

RANGE_CHUNK_SIZE = 10_000


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every bigint from ``start`` to ``end`` inclusive, as ``output_col``.

    Empty ranges produce no rows. Short ranges are exploded without a shuffle. Long ranges are first
    split into chunks and repartitioned, so that no single task or array grows too large.
    """
    df = df.withColumns({"_first": start.cast("bigint"), "_last": end.cast("bigint")})
    start, end = col("_first"), col("_last")
    is_long = end >= start + RANGE_CHUNK_SIZE
    chunks = (
        df.filter(is_long)
        .withColumn("_first", explode(sequence(start, end, lit(RANGE_CHUNK_SIZE))))
        .withColumn("_last", least(end, start + (RANGE_CHUNK_SIZE - 1)))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns)
    )
    return (
        df.filter((end >= start) & ~is_long)
        .unionByName(chunks)
        .withColumn(output_col, explode(sequence(start, end)))
        .drop("_first", "_last")
    )
