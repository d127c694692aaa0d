"""Approximate aggregates from fixed-size sketches, which keep shuffles small at any table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from haulscope.functions.dates import month_start
from haulscope.operators.joins import attach
from haulscope.session import get_shuffle_partitions
from haulscope.sources.catalog import Source, read_table, read_tables
from haulscope.sources.published import Output

# 2^15 HyperLogLog registers give a standard error of 0.6% for distinct counts.
HLL_LG_CONFIG_K = 15

# The rank error of a percentile is at most 1/2000 of the group size.
PERCENTILE_ACCURACY = 2000
COST_PERCENTILES = {"p50_cost": 0.5, "p95_cost": 0.95, "p99_cost": 0.99}

# Tracking this many products bounds each count's error at 0.025% of all line items. A 0.15%
# threshold therefore includes every product with at least 0.2% of line items and none below 0.1%.
MAX_TRACKED_PRODUCTS = 20_000
FREQUENT_ITEM_THRESHOLD = 0.0015


def approx_active_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active customers per customer type, by month, by year and for all time.

    Publishes one HyperLogLog sketch per month and type as ``customer_sketches``, then merges them
    for each period. :func:`active_customers_by_period` can reuse them without rescanning orders.
    """
    orders, customers = read_tables(spark, source, "customer_orders", "customers")
    monthly_sketches = (
        attach(orders, customers, "customer_id")
        .groupBy("customer_type", month_start("order_date"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    published_df = Output(spark, output_dir).publish(
        "customer_sketches", monthly_sketches
    )
    return active_customers_by_period(published_df)


def active_customers_by_period(sketches: DataFrame) -> DataFrame:
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("customer_type", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )


def approx_cost_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p95 and p99 freight cost for each carrier and month."""
    cost = col("shipment_cost")
    percentiles = percentile_approx(
        cost, list(COST_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, source, "shipments")
        .filter(col("carrier").isNotNull() & cost.isNotNull())
        .groupBy("carrier", month_start("shipment_date"))
        .agg(
            count("*").alias("shipment_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(COST_PERCENTILES)
            ),
        )
    )


def approx_frequent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent product ids in the shipment items, with estimated line counts.

    Builds one frequent-items sketch per group of input partitions and sums their estimates, so no
    single task has to merge all the sketches.
    """
    top_k_expr = (
        f"approx_top_k(product_id, {MAX_TRACKED_PRODUCTS}, {MAX_TRACKED_PRODUCTS})"
    )
    items = read_table(spark, source, "shipment_items")
    return (
        items.groupBy(pmod(spark_partition_id(), lit(get_shuffle_partitions(spark))))
        .agg(expr(top_k_expr).alias("top"))
        .select(inline("top"))
        .groupBy(col("item").alias("product_id"))
        .agg(F.sum("count").alias("estimated_lines"))
        .withColumn("total_lines", items.agg(count("*")).scalar())
        .filter(col("estimated_lines") >= col("total_lines") * FREQUENT_ITEM_THRESHOLD)
    )
