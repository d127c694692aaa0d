"""Denormalised shipment fact table for dashboard drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from haulscope.functions.dates import month_start
from haulscope.functions.logistics import is_delay, is_failure, is_true
from haulscope.functions.numbers import amount_or_zero
from haulscope.plans.items import join_products
from haulscope.plans.routes import with_route
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output


def shipment_fact_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ``shipment_facts``: one row per shipment with route, item, order and tracking data.

    Each detail table is pre-aggregated by shipment, so all joins are one-to-one on the same key.
    """
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    items, products = read_tables(spark, source, "shipment_items", "products")
    order_shipments, events = read_tables(
        spark, source, "order_shipments", "delivery_events"
    )
    item_stats = (
        join_products(items, products)
        .groupBy("shipment_id")
        .agg(
            count("*").alias("item_lines"),
            F.sum("quantity").alias("units"),
            count_if("is_orphan").alias("orphan_lines"),
            F.sum(col("quantity") * col("unit_cost")).alias("goods_value"),
        )
    )
    order_counts = order_shipments.groupBy("shipment_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    event_stats = events.groupBy("shipment_id").agg(
        count("*").alias("event_count"),
        bool_or(is_delay()).alias("was_delayed"),
        bool_or(is_failure()).alias("had_failure"),
    )
    facts = (
        with_route(shipments, warehouses, "left")
        .join(item_stats, "shipment_id", "left")
        .join(order_counts, "shipment_id", "left")
        .join(event_stats, "shipment_id", "left")
        .select(
            "shipment_id",
            month_start("shipment_date"),
            "route_type",
            "item_lines",
            "units",
            "orphan_lines",
            amount_or_zero(col("goods_value")).alias("goods_value"),
            "order_count",
            "event_count",
            is_true(col("was_delayed")).alias("was_delayed"),
            is_true(col("had_failure")).alias("had_failure"),
        )
        .fillna(
            0, ["item_lines", "units", "orphan_lines", "order_count", "event_count"]
        )
    )
    return Output(spark, output_dir).publish("shipment_facts", facts)
