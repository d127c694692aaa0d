"""Running inventory balances from stock counts and subsequent inbound and outbound movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from haulscope.functions.dates import text_time
from haulscope.functions.logistics import actual_date, is_delivered
from haulscope.operators.joins import attach
from haulscope.operators.latest import last_per_key
from haulscope.sources.catalog import Source, read_tables

INVENTORY_KEY = ["warehouse_id", "product_id"]
UNIT_COLUMNS = ["units_in", "units_out"]


def stock_movement_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the running balance per warehouse and product, starting at its latest stock count.

    Returns a row for the count date and for each later date with a movement. Counts without a
    quantity or a parseable timestamp are ignored. Outbound units are booked on the shipment date
    regardless of status; inbound units only on delivery. Movements are aggregated by day before
    sorting, so even a skewed key has at most one row per date in its window partition.
    """
    inventory, shipments, items = read_tables(
        spark, source, "inventory", "shipments", "shipment_items"
    )
    stock_counts = inventory.select(
        *INVENTORY_KEY,
        "inventory_id",
        "quantity_on_hand",
        text_time("last_updated").alias("counted_at"),
    ).dropna()
    opening_balances = last_per_key(
        stock_counts, INVENTORY_KEY, ["counted_at", "inventory_id"]
    ).select(
        *INVENTORY_KEY,
        col("counted_at").cast("date").alias("ledger_date"),
        "quantity_on_hand",
    )
    daily_totals = (
        _get_stock_movements(shipments, items)
        .unionByName(opening_balances, allowMissingColumns=True)
        .groupBy(*INVENTORY_KEY, "ledger_date")
        .agg(*(F.sum(name).alias(name) for name in [*UNIT_COLUMNS, "quantity_on_hand"]))
    )

    window = Window.partitionBy(*INVENTORY_KEY).orderBy("ledger_date")
    on_hand = col("quantity_on_hand")
    movement_cols = {
        name: zeroifnull(when(on_hand.isNull(), col(name))) for name in UNIT_COLUMNS
    }
    balance = F.sum(zeroifnull(on_hand) + col("units_in") - col("units_out")).over(
        window
    )
    return (
        daily_totals.withColumn("is_open", count(on_hand).over(window) > 0)
        .filter("is_open")
        .withColumns(movement_cols)
        .select(*INVENTORY_KEY, "ledger_date", *movement_cols, balance.alias("balance"))
        .withColumn("is_stockout", col("balance") <= 0)
    )


def _get_stock_movements(shipments: DataFrame, items: DataFrame) -> DataFrame:
    arrival = when(
        is_delivered() & (actual_date() >= col("shipment_date")), actual_date()
    )
    shipments_with_arrival = shipments.withColumn("arrival", arrival)
    unpivot_expr = """
        stack(2, origin_warehouse_id, shipment_date, 0, quantity,
                 dest_warehouse_id, arrival, quantity, 0)
        AS (warehouse_id, ledger_date, units_in, units_out)
    """
    line_items = attach(
        items.filter("quantity > 0"), shipments_with_arrival, "shipment_id"
    )
    return line_items.selectExpr("product_id", unpivot_expr).dropna()
