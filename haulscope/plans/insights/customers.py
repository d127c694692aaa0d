"""Customer retention and order concentration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between

from haulscope.functions.dates import month_start
from haulscope.functions.numbers import clamp, ratio
from haulscope.plans.dashboard.customers import orders_per_customer
from haulscope.sources.catalog import Source, read_tables

TOP_CUSTOMER_FRACTIONS = {"top_1_percent_share": 0.01, "top_20_percent_share": 0.2}


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention by customer type and first-order cohort."""
    orders, customers = read_tables(spark, source, "customer_orders", "customers")
    # In both windows, each partition holds at most one row per calendar month.
    customer_window = Window.partitionBy("customer_id")
    cohort_keys = ["customer_type", "cohort_month"]
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        orders.select("customer_id", month_start("order_date"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(customer_window))
        .join(customers, "customer_id")
        .groupBy(*cohort_keys, months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(*cohort_keys)),
        )
        .withColumn("retention", ratio(col("active_customers"), col("cohort_size")))
    )


def order_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure order concentration by customer type, among customers with at least one order.

    Returns the Gini coefficient (0 if all customers have the same order count) and the share of
    orders placed by the top 1% and 20%. All metrics use the histogram of orders per customer, which
    has fewer than sqrt(2n) rows for n orders, so individual customers are never sorted.
    """
    orders, customers = read_tables(spark, source, "customer_orders", "customers")
    order_count = col("order_count")
    bin_size = col("size")
    num_above = col("busier")
    type_window = Window.partitionBy("customer_type")
    histogram = (
        orders_per_customer(orders)
        .join(customers, "customer_id")
        .groupBy("customer_type", order_count)
        .agg(count("*").alias("size"))
        .withColumn(
            "busier",
            F.sum(bin_size).over(type_window.orderBy(order_count.desc())) - bin_size,
        )
        .withColumn("everyone", F.sum(bin_size).over(type_window))
    )
    num_customers = col("everyone")
    total_orders = F.sum(order_count * bin_size)
    gini_weight = (num_customers - 2 * num_above - bin_size) / num_customers
    return histogram.groupBy("customer_type").agg(
        F.sum(bin_size).alias("ordering_customers"),
        total_orders.alias("order_count"),
        (F.sum(order_count * bin_size * gini_weight) / total_orders).alias("gini"),
        *(
            (
                F.sum(
                    order_count
                    * clamp(num_customers * fraction - num_above, 0, bin_size)
                )
                / total_orders
            ).alias(name)
            for name, fraction in TOP_CUSTOMER_FRACTIONS.items()
        ),
    )
