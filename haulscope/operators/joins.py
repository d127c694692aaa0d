"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from haulscope.operators.skew import find_hot_keys
from haulscope.session import is_broadcastable, get_shuffle_partitions, stored_bytes

# Broadcast threshold for tables that do not grow with the data, regardless of the session config.
SMALL_TABLE_BYTES = 8 * 1024 * 1024
MAX_SALTS = 1024


def attach(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique keys: inner, left, left_semi or left_anti.

    The table is broadcast if its source files are within the session's broadcast threshold.
    Otherwise a shuffle join is used, and hot keys are salted across many partitions.

    Args:
        rows: The left side. Its first non-key column, usually the row id, is hashed for the salt.
        on: The join key. For a composite key, only the first column is checked for hot values.
        like: A cheaper DataFrame with the same hot keys, to sample instead of ``rows``.
    """
    join_keys = [on] if isinstance(on, str) else on
    if is_broadcastable(table):
        joined = rows.join(broadcast(table), join_keys, how)
    elif hot_keys := find_hot_keys(rows if like is None else like, join_keys[0]):
        n_salts = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
        salts_per_key = when(col(join_keys[0]).isin(*hot_keys), n_salts).otherwise(1)
        salt_source_col = next(name for name in rows.columns if name not in join_keys)
        salted = rows.withColumn("_salt", pmod(F.hash(salt_source_col), salts_per_key))
        replicated = table.withColumn(
            "_salt", explode(sequence(lit(0), salts_per_key - 1))
        )
        joined = salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
    else:
        joined = rows.join(table, join_keys, how)
    return joined.select(*dict.fromkeys(rows.columns + joined.columns))


def add_match_flag(
    rows: DataFrame, other_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other_df``.

    ``other_df`` is deduplicated by key before the shuffle, so its hot keys do not skew the join.
    """
    distinct_keys = other_df.select(join_key).distinct().withColumn(flag_col, lit(True))
    return rows.join(distinct_keys, join_key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def anti_join(rows: DataFrame, other_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose key is not in ``other_df``; safe when ``other_df`` has hot keys."""
    return rows.join(other_df.select(join_key).distinct(), join_key, "left_anti")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's files are small; otherwise leave the choice to Spark."""
    return broadcast(table) if stored_bytes(table) <= SMALL_TABLE_BYTES else table
