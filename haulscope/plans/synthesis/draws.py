"""Random columns for synthetic data. Values derive from the row id, so task retries are deterministic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, date_add, lit, when

from haulscope.functions.chance import uniform, uniform_int
from haulscope.operators.expand import expand_range
from haulscope.operators.joins import attach
from haulscope.operators.ordering import OrderedRows


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate seeded random columns for one table. Different salts give independent values."""

    row_id: str
    seed: int

    def between(self, salt: str, low: Column | float, high: Column | float) -> Column:
        return low + (high - low) * uniform(
            self.row_id, self.seed, f"{self.row_id} {salt}"
        )

    def whole(self, salt: str, low: Column | int, high: Column | int) -> Column:
        return uniform_int(self.row_id, self.seed, f"{self.row_id} {salt}", low, high)

    def happens(self, salt: str, probability: float) -> Column:
        return self.between(salt, 0, 1) < probability

    def one_of(self, salt: str, weights: Mapping[str, float]) -> Column:
        sample = self.between(salt, 0, sum(weights.values()))
        upper_bounds = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(when(sample <= bound, value) for value, bound in upper_bounds)
        )

    def days_after(
        self, salt: str, date_col: str, low: Column | int, high: Column | int
    ) -> Column:
        return date_add(date_col, self.whole(salt, low, high).cast("int"))


def join_by_position(
    df: DataFrame, lookup_df: DataFrame, position: Column
) -> DataFrame:
    """Join each row to the ``lookup_df`` row whose row number equals ``position``."""
    return attach(df.withColumn("position", position), lookup_df, "position").drop(
        "position"
    )


def multiply_divide(value: Column, numerator: int, denominator: int) -> Column:
    """Return ``value * numerator / denominator`` rounded down, using decimals to avoid bigint overflow."""
    return call_function(
        "div", value.cast("decimal(19,0)") * numerator, lit(denominator)
    )


def allocate_ids_by_weight(
    weighted_rows: OrderedRows, n_ids: int, id_col: str
) -> DataFrame:
    """Allocate ids 1 to ``n_ids`` to the rows in order, in proportion to their ``weight``."""
    lower = col("running_total") - col("weight")
    upper = col("running_total")
    id_offset, last_id = (
        multiply_divide(bound, n_ids, weighted_rows.total) for bound in (lower, upper)
    )
    allocated_df = expand_range(weighted_rows.rows, id_offset + 1, last_id, id_col)
    return allocated_df.drop("position", "running_total", "weight")
