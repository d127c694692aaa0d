"""Consistency checks across order status, linked shipments and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from haulscope.operators.joins import attach
from haulscope.sources.catalog import Source, read_tables


def order_fulfillment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and failed check, with the number of shipments involved.

    Flags shipped or delivered orders with no shipment, processing or cancelled orders with one, and
    delivered orders with undelivered shipments. Regardless of status, also flags orders shipped
    before the order date or packed outside the range between the order and shipment dates. Links to
    unknown shipments are ignored.
    """
    orders, links, shipments = read_tables(
        spark, source, "customer_orders", "order_shipments", "shipments"
    )
    pairs = links.groupBy("order_id", "shipment_id").agg(
        F.min("fulfillment_date").alias("first_packed"),
        F.max("fulfillment_date").alias("last_packed"),
    )
    pairs = attach(pairs, shipments, "shipment_id", like=links)
    pairs = attach(
        pairs, orders.select("order_id", "order_date"), "order_id", like=links
    )
    date_cols = ["order_date", "shipment_date"]
    packed_too_early = col("first_packed") < least(*date_cols)
    packed_too_late = col("last_packed") > greatest(*date_cols)
    shipment_counts = pairs.groupBy("order_id").agg(
        count("*").alias("linked"),
        count_if(col("shipment_status").isin("in_transit", "failed", "returned")).alias(
            "open"
        ),
        count_if(col("shipment_date") < col("order_date")).alias("early"),
        count_if(packed_too_early | packed_too_late).alias("mispacked"),
    )

    def get_violation_count(count_col: str, *statuses: str) -> Column:
        matches_status = col("order_status").isin(*statuses) if statuses else lit(True)
        return when(matches_status & (col(count_col) > 0), col(count_col))

    has_shipped = col("order_status").isin("delivered", "shipped")
    checks = {
        "no_shipment": when(has_shipped & col("linked").isNull(), 0),
        "unexpected_shipment": get_violation_count("linked", "processing", "cancelled"),
        "undelivered_shipment": get_violation_count("open", "delivered"),
        "shipped_before_order": get_violation_count("early"),
        "packed_out_of_range": get_violation_count("mispacked"),
    }
    detail_cols = ["order_date", "order_status", "total_amount"]
    return (
        orders.join(shipment_counts, "order_id", "left")
        .withColumns(checks)
        .unpivot(["order_id", *detail_cols], list(checks), "problem", "shipment_count")
        .filter("shipment_count IS NOT NULL")
        .select("order_id", "problem", "shipment_count", *detail_cols)
    )
