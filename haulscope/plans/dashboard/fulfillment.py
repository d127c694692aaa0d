"""Fulfillment panels: lead time from order to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulscope.functions.dates import days_between, month_start
from haulscope.functions.logistics import actual_date, is_delivered
from haulscope.functions.numbers import round_to_double, rounded_ratio
from haulscope.operators.joins import attach
from haulscope.operators.percentiles import describe
from haulscope.sources.catalog import Source, read_table, read_tables


def fulfillment_time_by_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Return statistics of days from order to delivery, by order priority and customer type."""
    return waits_by_priority(count_waits(spark, source, "customer_type"))


def fulfillment_trend_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean days from order to delivery, by order month and priority."""
    return waits_by_month(count_waits(spark, source, "month"))


def count_waits(spark: SparkSession, source: Source, *details: str) -> DataFrame:
    """Count order-shipment ``links`` by ``order_priority`` and lead time in ``days``.

    ``details`` lists extra grouping columns: ``month``, ``customer_type`` or both.
    ``customer_type`` is null for orders with no matching customer.
    """
    orders, order_shipments, shipments = read_tables(
        spark, source, "customer_orders", "order_shipments", "shipments"
    )
    deliveries = shipments.filter(is_delivered()).select(
        "shipment_id", actual_date().alias("arrival")
    )
    orders_with_priority = orders.filter(col("order_priority").isNotNull())
    if "customer_type" in details:
        customers = read_table(spark, source, "customers")
        orders_with_priority = attach(
            orders_with_priority, customers, "customer_id", "left"
        )
    return (
        attach(
            attach(order_shipments, deliveries, "shipment_id"),
            orders_with_priority,
            "order_id",
            like=order_shipments,
        )
        .withColumn("month", month_start("order_date"))
        .withColumn("days", days_between("order_date", "arrival"))
        .filter(col("days") >= 0)
        .groupBy("order_priority", *details, "days")
        .agg(count("*").alias("links"))
    )


def waits_by_priority(waits: DataFrame) -> DataFrame:
    group_cols = ["order_priority", "customer_type"]
    matched_df = waits.filter(col("customer_type").isNotNull())
    return (
        describe(
            matched_df, group_cols, "days", {"median": 0.5, "p95": 0.95}, weight="links"
        )
        .select(
            *group_cols,
            col("count").alias("order_count"),
            rounded_ratio(col("total"), col("count"), 1).alias("avg_fulfillment_days"),
            round_to_double(col("median"), 1).alias("median_days"),
            round_to_double(col("p95"), 1).alias("p95_days"),
            col("lowest").alias("min_days"),
            col("highest").alias("max_days"),
        )
        .orderBy(*group_cols)
    )


def waits_by_month(waits: DataFrame) -> DataFrame:
    mean_days = rounded_ratio(F.sum(col("days") * col("links")), F.sum("links"), 1)
    return (
        waits.groupBy("month", "order_priority")
        .agg(
            F.sum("links").alias("order_count"), mean_days.alias("avg_fulfillment_days")
        )
        .orderBy("month", "order_priority")
    )
