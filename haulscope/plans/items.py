"""Helpers for joining shipment items to the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulscope.operators.joins import attach


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Left join items to products, flagging unmatched items with ``is_orphan``."""
    catalogue = products.withColumn("is_orphan", lit(False))
    return attach(items, catalogue, "product_id", "left").fillna({"is_orphan": True})


def compute_item_weights(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute ``item_weight`` per shipment as the sum of quantity times catalogue unit weight."""
    return (
        attach(items, products, "product_id", how)
        .groupBy("shipment_id")
        .agg(F.sum(col("quantity") * col("weight_kg")).alias("item_weight"))
    )
