"""Demand allocation across dates, warehouses and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    month,
    sequence,
    weekday,
    year,
    zeroifnull,
)

from haulscope.functions.numbers import ratio
from haulscope.functions.text import map_values
from haulscope.operators.ordering import add_row_numbers
from haulscope.operators.summaries import grand_total
from haulscope.sources.catalog import Source, read_table, read_tables
from haulscope.sources.scratch import materialize

# Order volume multipliers by weekday (Monday first), by month (January first) and year over year.
WEEKDAY_FACTORS = [1.0, 1.0, 1.0, 1.0, 1.0, 0.6, 0.4]
MONTH_FACTORS = [0.8, 0.8, 0.8, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.5, 1.75, 2.0]
YEARLY_GROWTH = 1.15

# Planned share of total throughput for each warehouse type.
WAREHOUSE_TYPE_SHARES = {"hub": 0.6, "regional": 0.3, "micro-fulfillment": 0.1}

SLOTS_PER_CUSTOMER = 10


def seasonal_weight(date: Column, end_date: Column) -> Column:
    """Return a date's relative volume, with growth relative to ``end_date`` to avoid overflow."""
    return (
        lit(WEEKDAY_FACTORS)[weekday(date)]
        * lit(MONTH_FACTORS)[month(date) - 1]
        * F.pow(YEARLY_GROWTH, year(date) - year(end_date))
    )


def compute_throughput_weights(warehouses: DataFrame) -> DataFrame:
    """Return each warehouse's weight as ``claim``: its type's share, prorated by floor area."""
    type_areas = warehouses.groupBy("warehouse_type").agg(
        F.sum("capacity_sqft").alias("type_area")
    )
    type_share = map_values(col("warehouse_type"), WAREHOUSE_TYPE_SHARES, 0.0)
    area_share = zeroifnull(ratio(col("capacity_sqft"), col("type_area")))
    weight = (type_share * area_share).alias("claim")
    return warehouses.join(type_areas, "warehouse_type").select("warehouse_id", weight)


def seasonal_order_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate total orders to dates by weekday, month and growth, alongside the actual counts."""
    daily_orders = materialize(
        read_table(spark, source, "customer_orders")
        .groupBy(col("order_date").alias("plan_date"))
        .agg(count("*").alias("actual_orders"))
    )
    plan_date = col("plan_date")
    calendar = (
        daily_orders.agg(
            F.min(plan_date).alias("first_day"),
            F.max(plan_date).alias("last_day"),
            F.sum("actual_orders").alias("all_orders"),
        )
        .withColumn("plan_date", explode(sequence("first_day", "last_day")))
        .withColumn("raw_weight", seasonal_weight(plan_date, col("last_day")))
    )
    weight = col("raw_weight") / grand_total(calendar, "raw_weight")
    return calendar.join(daily_orders, "plan_date", "left").select(
        plan_date,
        weight.alias("weight"),
        (weight * col("all_orders")).alias("planned_orders"),
        zeroifnull("actual_orders").alias("actual_orders"),
    )


def warehouse_throughput_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each warehouse's planned and actual share of outbound shipments.

    Each type's planned share is split among its warehouses in proportion to floor area.
    """
    warehouses, shipments = read_tables(spark, source, "warehouses", "shipments")
    outbound_counts = shipments.groupBy(
        col("origin_warehouse_id").alias("warehouse_id")
    ).count()
    throughput = materialize(
        compute_throughput_weights(warehouses)
        .join(outbound_counts, "warehouse_id", "left")
        .select("warehouse_id", "claim", zeroifnull("count").alias("shipment_count"))
    )
    return throughput.select(
        "warehouse_id",
        ratio(col("claim"), grand_total(throughput, "claim")).alias("planned_share"),
        "shipment_count",
        ratio(col("shipment_count"), grand_total(throughput, "shipment_count")).alias(
            "actual_share"
        ),
    )


def apportion_order_slots(
    spark: SparkSession, source: Source, slots_per_customer: int = SLOTS_PER_CUSTOMER
) -> DataFrame:
    """Apportion an exact total of order slots among customers by historical demand.

    Every customer gets one slot. The rest are allocated in proportion to order count using the
    largest-remainder method, with ties broken by lowest customer id.
    """
    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    demand = materialize(
        customers.join(
            orders.groupBy("customer_id").count(), "customer_id", "left"
        ).select("customer_id", zeroifnull("count").alias("order_count"))
    )
    customer_count, total_orders = demand.agg(count("*"), F.sum("order_count")).first()
    if not total_orders:
        return demand.withColumn("slots", lit(slots_per_customer).cast("bigint"))

    slots_to_allocate = (slots_per_customer - 1) * customer_count
    numerator = col("order_count").cast("decimal(19,0)") * slots_to_allocate
    quotas = demand.withColumns(
        {
            "whole": call_function("div", numerator, lit(total_orders)),
            "remainder": numerator % total_orders,
        }
    )
    remaining_slots = slots_to_allocate - quotas.agg(F.sum("whole")).first()[0]
    ranked = add_row_numbers(quotas, [desc("remainder"), "customer_id"]).rows
    slots = 1 + col("whole") + (col("position") <= remaining_slots).cast("int")
    return ranked.select("customer_id", "order_count", slots.alias("slots"))
