"""Generate a copy of the orders with configurable data skew, for testing jobs and models."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, greatest, lit, log2

from haulscope.functions.chance import DEFAULT_SEED, ticket, uniform
from haulscope.functions.power_law import zipf_quantile
from haulscope.functions.text import map_values
from haulscope.operators.expand import expand_range
from haulscope.operators.ordering import add_row_numbers, running_total
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.files import StoragePath
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

# Per customer type: its share of all orders, and the Zipf exponent for its customer weights.
ORDER_SHARES = {"B2B": 0.7, "B2C": 0.3}
ZIPF_EXPONENTS = {"B2B": 1.5, "B2C": 1.2}


def redraw_order_skew(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    shares: Mapping[str, float] = ORDER_SHARES,
    exponents: Mapping[str, float] = ZIPF_EXPONENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a copy of ``customer_orders`` with the orders randomly reassigned to customers.

    Each customer type gets its share of the orders, rounded down, and the last type gets the rest.
    Each customer's ``weight`` is sampled from the Zipf distribution for its type. A customer gets
    one order plus a share of the remainder proportional to that weight. If a type has fewer orders
    than customers, each gets at most one. Orders allocated to a type with no customers are left
    unchanged. Returns each customer's weight and order count.
    """
    output = Output(spark, output_dir)
    if (
        isinstance(source, str)
        and StoragePath(spark, source).uri == StoragePath(spark, output.path).uri
    ):
        raise ValueError(
            "The test copy would hide the real orders; choose another output folder"
        )
    if min(shares.values(), default=-1) < 0 or not math.isclose(
        sum(shares.values()), 1
    ):
        raise ValueError("The shares must not be negative, and must add up to 1")
    if any(exponents.get(name, 0) <= 1 for name in shares):
        raise ValueError("Each type with a share needs an exponent above 1")

    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    shuffled_orders = add_row_numbers(orders, [ticket("order_id", seed, "deal")])
    weighted_df = _with_weights(
        customers, {name: float(exponents[name]) for name in shares}, seed
    )
    expected_df = weighted_df.withColumn(
        "due",
        _expected_order_count(
            weighted_df, _allocate_order_counts(shares, shuffled_orders.count)
        ),
    )

    # The running total of expected counts splits the shuffled orders into contiguous ranges.
    # Rounding the boundaries preserves every total and keeps each customer's error below one order.
    cumulative_df = running_total(
        expected_df, ["customer_type", ticket("customer_id", seed, "line")], "due"
    ).rows
    offset = F.round(col("running_total") - col("due")).cast("bigint")
    last_position = F.round("running_total").cast("bigint")
    allocated_df = expand_range(
        cumulative_df.drop("position"), offset + 1, last_position, "position"
    )
    assignments_df = allocated_df.select("position", col("customer_id").alias("owner"))
    reassigned_df = shuffled_orders.rows.join(
        assignments_df, "position", "left"
    ).withColumn("customer_id", coalesce("owner", "customer_id"))
    output.publish("customer_orders", reassigned_df.select(*orders.columns))
    return cumulative_df.select(
        *weighted_df.columns, (last_position - offset).alias("order_count")
    )


def _with_weights(
    customers: DataFrame, exponents: Mapping[str, float], seed: int
) -> DataFrame:
    exponent = col("exponent")
    weight = zipf_quantile(exponent, 1 - uniform("customer_id", seed, "weight"))
    return materialize(
        customers.withColumn("exponent", map_values(col("customer_type"), exponents))
        .filter(exponent.isNotNull())
        .select("customer_id", "customer_type", weight.alias("weight"))
    )


def _allocate_order_counts(
    shares: Mapping[str, float], n_orders: int
) -> dict[str, int]:
    cumulative_shares = accumulate(Fraction(str(share)) for share in shares.values())
    ends = [min(math.floor(share * n_orders), n_orders) for share in cumulative_shares][
        :-1
    ] + [n_orders]
    return {name: end - start for name, start, end in zip(shares, [0, *ends], ends)}


def _expected_order_count(
    weighted_df: DataFrame, orders_by_type: Mapping[str, int]
) -> Column:
    """Return each customer's expected order count, before rounding.

    Weights span hundreds of bits in magnitude, and floating-point sums depend on row order. To stay
    deterministic, they are summed as exact integers grouped by binary exponent, which takes fewer
    than a thousand distinct values.
    """
    shift = greatest(floor(log2("weight")) - 60, lit(0))
    mantissa = (col("weight") / F.pow(2.0, shift)).cast("bigint").cast("decimal(28,0)")
    customer_counts = Counter()
    weight_totals = Counter()
    partial_sums_df = weighted_df.groupBy("customer_type", shift).agg(
        count("*"), F.sum(mantissa)
    )
    for name, exponent, n_customers, mantissa_sum in partial_sums_df.collect():
        customer_counts[name] += n_customers
        weight_totals[name] += int(mantissa_sum) << exponent

    base_counts = {
        name: min(n_orders / (customer_counts[name] or 1), 1.0)
        for name, n_orders in orders_by_type.items()
    }
    orders_per_weight = {
        name: max(n - customer_counts[name], 0) / (weight_totals[name] or 1)
        for name, n in orders_by_type.items()
    }
    customer_type = col("customer_type")
    expected_count = map_values(customer_type, base_counts) + map_values(
        customer_type, orders_per_weight
    ) * col("weight")
    return expected_count.cast("decimal(26,12)")
