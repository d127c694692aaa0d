"""Match orders to shipments subject to date and capacity constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from haulscope.functions.dates import days_between
from haulscope.operators.matching import match_first_come
from haulscope.sources.catalog import Source, read_tables


def match_orders_to_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Match each shipped or delivered order to its warehouse's first departure with free capacity.

    Orders are processed by date and id, regardless of their existing links, and never match a
    shipment that departs before the order date. A shipment's capacity is the number of orders
    currently linked to it, or one if it has none. The ``outcome`` is ``matched``, ``no_shipment``,
    or ``no_warehouse`` if the order's warehouse is null.
    """
    orders, shipments, links = read_tables(
        spark, source, "customer_orders", "shipments", "order_shipments"
    )
    requests = orders.filter(
        col("order_status").isin("delivered", "shipped")
    ).selectExpr(
        "order_id AS request_id",
        "fulfillment_warehouse_id AS group",
        "order_date AS day",
    )
    order_counts = (
        links.select("shipment_id", "order_id")
        .distinct()
        .groupBy("shipment_id")
        .count()
    )
    departures = shipments.join(order_counts, "shipment_id", "left").selectExpr(
        "shipment_id AS offer_id",
        "origin_warehouse_id AS group",
        "shipment_date AS day",
        "coalesce(count, 1) AS capacity",
    )
    has_warehouse = col("group").isNotNull()
    outcome = (
        when(~has_warehouse, "no_warehouse")
        .when(col("offer_id").isNull(), "no_shipment")
        .otherwise("matched")
    )
    return (
        match_first_come(requests.filter(has_warehouse), departures)
        .unionByName(requests.filter(~has_warehouse), allowMissingColumns=True)
        .select(
            col("request_id").alias("order_id"),
            col("day").alias("order_date"),
            col("offer_id").alias("shipment_id"),
            col("offer_day").alias("shipment_date"),
            days_between("day", "offer_day").alias("wait_days"),
            outcome.alias("outcome"),
        )
    )
