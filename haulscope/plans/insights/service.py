"""Service-level metrics: perfect order rate, carrier performance and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    rank,
    trunc,
    when,
)

from haulscope.functions.dates import month_start, text_date
from haulscope.functions.logistics import (
    actual_date,
    is_claimable,
    is_damaged,
    is_delivered,
    is_failure,
    is_true,
)
from haulscope.functions.numbers import ratio
from haulscope.operators.expand import expand_range
from haulscope.operators.joins import attach, add_match_flag
from haulscope.sources.catalog import Source, read_tables


def perfect_order_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly share of orders delivered in full, by the requested date and undamaged.

    Only includes orders with at least one known shipment and a valid requested date on or after
    the order date.
    """
    orders, order_shipments, shipments, items = read_tables(
        spark,
        source,
        "customer_orders",
        "order_shipments",
        "shipments",
        "shipment_items",
    )
    claimable_items = items.filter(is_claimable())
    shipment_outcomes = add_match_flag(
        shipments, claimable_items, "shipment_id", "spoiled"
    ).select(
        "shipment_id",
        is_true(is_delivered()).alias("delivered"),
        actual_date().alias("arrival"),
        "spoiled",
    )
    order_outcomes = (
        attach(order_shipments, shipment_outcomes, "shipment_id")
        .groupBy("order_id")
        .agg(
            bool_and("delivered").alias("delivered"),
            bool_and(col("arrival").isNotNull()).alias("dated"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            bool_or("spoiled").alias("spoiled"),
        )
    )
    is_on_time = (
        col("delivered")
        & col("dated")
        & (col("first_arrival") >= col("order_date"))
        & (col("last_arrival") <= col("requested"))
    )
    return (
        orders.withColumn("requested", text_date("requested_delivery_date"))
        .filter(col("requested") >= col("order_date"))
        .join(order_outcomes, "order_id")
        .groupBy(month_start("order_date"))
        .agg(
            count("*").alias("order_count"),
            count_if("delivered").alias("delivered_orders"),
            count_if(is_on_time).alias("on_time_orders"),
            count_if(is_on_time & ~col("spoiled")).alias("perfect_orders"),
        )
        .withColumn("perfect_share", ratio(col("perfect_orders"), col("order_count")))
    )


def carrier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank carriers by quarterly on-time rate, with failure rate, damage rate and cost per kg."""
    shipments, events, items = read_tables(
        spark, source, "shipments", "delivery_events", "shipment_items"
    )
    item_stats = items.groupBy("shipment_id").agg(
        count("*").alias("lines"), count_if(is_damaged()).alias("damaged_lines")
    )
    arrival = col("arrival")
    cost = col("shipment_cost")
    weight = col("total_weight")
    is_on_time = when(
        is_delivered() & (arrival >= col("shipment_date")),
        arrival <= col("estimated_delivery"),
    )
    is_priced = (cost > 0) & (weight > 0)
    cost_per_kg = ratio(F.sum(when(is_priced, cost)), F.sum(when(is_priced, weight)))
    carrier_shipments = (
        shipments.filter(col("carrier").isNotNull())
        .withColumn("arrival", actual_date())
        .withColumn("on_time", is_on_time)
    )
    rank_window = Window.partitionBy("quarter").orderBy(
        desc_nulls_last("on_time_share")
    )
    return (
        add_match_flag(
            carrier_shipments, events.filter(is_failure()), "shipment_id", "failed"
        )
        .join(item_stats, "shipment_id", "left")
        .groupBy(trunc("shipment_date", "quarter").alias("quarter"), "carrier")
        .agg(
            count("*").alias("shipment_count"),
            ratio(count_if("on_time"), count("on_time")).alias("on_time_share"),
            ratio(count_if("failed"), count("*")).alias("failed_share"),
            ratio(F.sum("damaged_lines"), F.sum("lines")).alias("damaged_share"),
            cost_per_kg.alias("cost_per_kg"),
        )
        .withColumn(
            "on_time_rank",
            when(col("on_time_share").isNotNull(), rank().over(rank_window)),
        )
    )


def expand_claim_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return one claim row per damaged or missing unit, with its catalogue cost."""
    items, products = read_tables(spark, source, "shipment_items", "products")
    claimable_items = attach(
        items.filter(is_claimable()), products, "product_id", "left"
    ).select("shipment_item_id", "shipment_id", "product_id", "quantity", "unit_cost")
    return expand_range(claimable_items, lit(1), col("quantity"), "unit_no").select(
        "shipment_item_id",
        col("unit_no").cast("int"),
        "shipment_id",
        "product_id",
        "unit_cost",
    )
