"""Detect hot keys and process their rows with a separate, skew-safe plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from haulscope.operators.summaries import grand_total
from haulscope.session import is_broadcastable, get_shuffle_partitions, stored_bytes

HOT_KEY_ROWS_CONF = "spark.haulscope.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` whose rows exceed half of an average shuffle partition.

    This caps the number of hot keys at twice the partition count. Broadcastable tables have no hot
    keys, and a hot key must exceed ``spark.haulscope.hotKeyRows`` rows. Row counts are estimated
    from a sample of the key column; they only affect the choice of plan, never the result.
    """
    if is_broadcastable(df):
        return []
    spark, keys_df = df.sparkSession, df.select(key)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    cache_key = _SampleCacheKey(keys_df, keys_df.semanticHash(), stored_bytes(keys_df))
    return list(_sample_hot_keys(cache_key, min_rows, get_shuffle_partitions(spark)))


@dataclass(frozen=True)
class _SampleCacheKey:
    """Cache key that lets all joins on the same column of the same files reuse one sample."""

    keys: DataFrame = field(compare=False)
    plan: int
    size: int


@lru_cache(maxsize=64)
def _sample_hot_keys(column: _SampleCacheKey, limit: int, partitions: int) -> tuple:
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / limit)
    key_counts = (
        column.keys.toDF("key").dropna().sample(fraction, seed=0).groupBy("key").count()
    )
    half_partition_rows = grand_total(key_counts, "count") / (2 * partitions)
    hot_keys_df = key_counts.filter(
        col("count") > greatest(half_partition_rows, lit(limit * fraction))
    )
    return tuple(sorted(row.key for row in hot_keys_df.collect()))


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    hot_keys: Sequence,
    ordinary: Callable[[DataFrame], DataFrame],
    spread: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``spread`` to the rows with a key in ``hot_keys`` and ``ordinary`` to the rest.

    Both transforms must produce the same result. ``ordinary`` may shuffle all rows of a key to one
    task, which is cheaper; ``spread`` must not. The key column must be non-null.
    """
    if not hot_keys:
        return ordinary(df)
    is_hot = col(key).isin(*hot_keys)
    return ordinary(df.filter(~is_hot)).unionByName(spread(df.filter(is_hot)))
