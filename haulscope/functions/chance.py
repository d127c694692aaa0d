"""Deterministic pseudo-random values, derived by hashing a row id instead of using an RNG.

Values are stable across task retries, partitioning and row order, and the same id gets the same
value in every table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def ticket(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the row id. Distinct bigint ids never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), row_id)


def uniform(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(ticket(row_id, seed, salt), 11) / float(2**53)


def uniform_int(
    row_id: Column | str, seed: int, salt: str, low: int, high: int
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return pmod(ticket(row_id, seed, salt), lit(high - low + 1)) + low
