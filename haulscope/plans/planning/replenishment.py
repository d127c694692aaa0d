"""Inventory replenishment: products to reorder and their days of cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, lit, zeroifnull

from haulscope.functions.dates import text_time
from haulscope.functions.numbers import ratio
from haulscope.operators.joins import attach
from haulscope.operators.latest import last_per_key
from haulscope.operators.pruning import build_id_range_filter
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.scratch import materialize

DEMAND_WINDOW_DAYS = 90


def reorder_list(
    spark: SparkSession, source: Source, demand_days: int = DEMAND_WINDOW_DAYS
) -> DataFrame:
    """List products whose latest stock count at a warehouse is below the reorder level.

    Days of cover is the stock on hand divided by the average daily units shipped from that
    warehouse over the last ``demand_days`` days of data.
    """
    inventory, shipments, items = read_tables(
        spark, source, "inventory", "shipments", "shipment_items"
    )
    key_cols = ["warehouse_id", "product_id"]
    quantity = col("quantity_on_hand")
    stock_counts = inventory.filter(quantity.isNotNull()).select(
        *key_cols,
        quantity,
        "reorder_level",
        text_time("last_updated").alias("time"),
        "inventory_id",
    )
    latest_counts = last_per_key(stock_counts, key_cols, ["time", "inventory_id"])
    low_stock = latest_counts.filter(quantity < col("reorder_level"))

    start_date = shipments.agg(
        date_sub(F.max("shipment_date"), demand_days - 1)
    ).scalar()
    recent_shipments = shipments.filter(col("shipment_date") >= start_date)
    recent_shipments = materialize(
        recent_shipments.select("shipment_id", "origin_warehouse_id")
    )
    # Recent shipments are few and mostly have high ids, so the range filter prunes most item files.
    line_items = items.filter(
        (col("quantity") > 0) & build_id_range_filter(recent_shipments, "shipment_id")
    )
    demand = (
        attach(line_items, recent_shipments, "shipment_id")
        .groupBy(col("origin_warehouse_id").alias("warehouse_id"), "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    available_units = greatest(quantity, lit(0)).cast("bigint")
    return low_stock.join(demand, key_cols, "left").select(
        *key_cols,
        quantity,
        "reorder_level",
        zeroifnull("units").alias("recent_units"),
        ratio(available_units * demand_days, col("units")).alias("days_of_cover"),
    )
