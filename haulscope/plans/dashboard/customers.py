"""Customer order volume and revenue panels.

Orders are pre-aggregated per customer before the join to the customers table, so an account with a
large share of all orders does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from haulscope.functions.dates import month_start
from haulscope.functions.numbers import AMOUNT_TYPE, round_to_double, rounded_ratio
from haulscope.operators.percentiles import describe
from haulscope.sources.catalog import Source, read_table, read_tables

TOP_CUSTOMERS = 20
ORDER_PERCENTILES = {
    "p50_orders": 0.5,
    "p75_orders": 0.75,
    "p90_orders": 0.9,
    "p95_orders": 0.95,
    "p99_orders": 0.99,
}


def order_volume_by_customer_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer count, order count and revenue for business and consumer accounts."""
    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    return volume_by_type(customers, orders_per_customer(orders))


def top_customers_by_orders(
    spark: SparkSession, source: Source, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the customers with the most orders, with their total spend."""
    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    return top_customers(customers, orders_per_customer(orders), top)


def orders_per_customer_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of order count percentiles across customers with at least one order."""
    orders = read_table(spark, source, "customer_orders")
    return order_count_percentiles(orders_per_customer(orders))


def order_volume_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, distinct active customers and revenue per month and customer type."""
    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    return (
        orders.groupBy("customer_id", month_start("order_date"))
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
        .join(customers, "customer_id")
        .groupBy("month", "customer_type")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("active_customers"),
            F.sum("amount").cast(AMOUNT_TYPE).alias("monthly_revenue"),
        )
        .orderBy("month", "customer_type")
    )


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer into ``order_count``, total ``amount`` and ``priced``.

    ``priced`` is the number of orders with a non-null amount.
    """
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("total_amount").alias("amount"),
        count("total_amount").alias("priced"),
    )


def volume_by_type(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    return (
        customers.join(per_customer, "customer_id", "left")
        .groupBy("customer_type")
        .agg(
            count("*").alias("customer_count"),
            zeroifnull(F.sum("order_count")).alias("total_orders"),
            rounded_ratio(F.sum("amount"), F.sum("priced"), 2).alias("avg_order_value"),
            F.sum("amount").cast(AMOUNT_TYPE).alias("total_revenue"),
        )
        .orderBy(desc("total_orders"), "customer_type")
    )


def top_customers(
    customers: DataFrame, per_customer: DataFrame, top: int = TOP_CUSTOMERS
) -> DataFrame:
    return (
        customers.join(per_customer, "customer_id")
        .orderBy(desc("order_count"), "customer_id")
        .limit(top)
        .select(
            "customer_id",
            "customer_name",
            "customer_type",
            "order_count",
            col("amount").cast(AMOUNT_TYPE).alias("total_spent"),
            rounded_ratio(col("amount"), col("priced"), 2).alias("avg_order_value"),
        )
    )


def order_count_percentiles(per_customer: DataFrame) -> DataFrame:
    # n orders yield fewer than sqrt(2n) distinct counts, so the histogram needs no bucketing.
    order_stats = describe(per_customer, [], "order_count", ORDER_PERCENTILES)
    return order_stats.select(
        *(round_to_double(col(name), 1).alias(name) for name in ORDER_PERCENTILES),
        col("highest").alias("max_orders"),
        rounded_ratio(col("total"), col("count"), 1).alias("avg_orders"),
    )
