"""Inventory panels: warehouse utilization, inventory turnover and stockout rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    floor,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from haulscope.functions.numbers import (
    amount_or_zero,
    percent,
    ratio,
    rounded_mean,
    rounded_ratio,
)
from haulscope.operators.joins import attach, broadcast_if_small
from haulscope.sources.catalog import Source, read_tables

# Thresholds for flagging a warehouse as over- or under-utilized, in kilograms per square foot.
OVER_UTILIZED_THRESHOLD = Decimal("0.5")
UNDER_UTILIZED_THRESHOLD = Decimal("0.05")


def warehouse_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the units and weight stored in each warehouse, flagged by weight per square foot.

    A warehouse with no inventory rows reports zeros. One whose quantities are all null is excluded,
    because its inventory is unknown rather than zero.
    """
    warehouses, inventory, products = read_tables(
        spark, source, "warehouses", "inventory", "products"
    )
    units = F.sum("quantity_on_hand").alias("units")
    units_by_product = inventory.groupBy("warehouse_id", "product_id").agg(units)
    warehouse_totals = (
        units_by_product.join(products, "product_id", "left")
        .groupBy("warehouse_id")
        .agg(
            count("units").alias("products"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("weight_kg")).alias("weight"),
        )
    )
    weight = amount_or_zero(col("weight"))
    area = col("capacity_sqft")

    def compare_density(threshold: Decimal) -> Column:
        """Return a value with the sign of ``weight / area - threshold``, or 0 if the area is 0."""
        return (weight - area * threshold) * signum(area)

    return (
        warehouses.join(warehouse_totals, "warehouse_id", "left")
        .filter(~col("products").eqNullSafe(0))
        .select(
            "warehouse_id",
            "warehouse_name",
            "warehouse_type",
            "country",
            "capacity_sqft",
            zeroifnull("products").alias("unique_products"),
            zeroifnull("units").alias("total_units"),
            weight.alias("total_weight_kg"),
            rounded_ratio(weight, area, 4).alias("weight_per_sqft"),
            when(compare_density(OVER_UTILIZED_THRESHOLD) > 0, "Over-utilized")
            .when(compare_density(UNDER_UTILIZED_THRESHOLD) < 0, "Under-utilized")
            .otherwise("Normal")
            .alias("utilization_flag"),
        )
        .orderBy("warehouse_type", desc_nulls_first("weight_per_sqft"), "warehouse_id")
    )


def utilization_by_warehouse_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean floor area, units and weight by warehouse type, excluding unmatched products."""
    warehouses, inventory, products = read_tables(
        spark, source, "warehouses", "inventory", "products"
    )
    quantity = col("quantity_on_hand")
    warehouse_totals = (
        attach(inventory, products, "product_id")
        .groupBy("warehouse_id")
        .agg(
            F.sum(quantity).alias("units"),
            F.sum(quantity * col("weight_kg")).alias("weight"),
        )
    )
    return (
        warehouses.join(warehouse_totals, "warehouse_id", "left")
        .groupBy("warehouse_type")
        .agg(
            count("*").alias("warehouse_count"),
            rounded_mean("capacity_sqft", 0).cast("bigint").alias("avg_capacity_sqft"),
            rounded_mean(zeroifnull("units"), 0)
            .cast("bigint")
            .alias("avg_units_stored"),
            rounded_mean(zeroifnull("weight"), 2).alias("avg_weight_stored"),
        )
        .orderBy("warehouse_type")
    )


def inventory_turnover_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ratio of units shipped to mean inventory for each product category."""
    products, items, inventory = read_tables(
        spark, source, "products", "shipment_items", "inventory"
    )
    shipped_by_product = items.groupBy("product_id").agg(
        F.sum("quantity").alias("shipped")
    )
    total_units = F.sum("quantity_on_hand")
    record_count = count("quantity_on_hand")
    mean_stock = try_divide(total_units.cast("decimal(20,0)"), record_count).cast(
        "decimal(28,18)"
    )
    stock_by_product = inventory.groupBy("product_id").agg(mean_stock.alias("stock"))
    total_stock = F.sum("stock")
    return (
        products.join(shipped_by_product, "product_id", "left")
        .join(stock_by_product, "product_id", "left")
        .groupBy("product_category")
        .agg(
            count("*").alias("product_count"),
            _rounded_ratio_of_means(total_stock, count("stock"), 1).alias(
                "avg_inventory"
            ),
            rounded_mean("shipped", 1).alias("avg_shipped"),
            _rounded_ratio_of_means(F.sum("shipped"), total_stock, 2).alias(
                "turnover_ratio"
            ),
        )
        .orderBy(desc_nulls_last("turnover_ratio"), "product_category")
    )


def _rounded_ratio_of_means(
    numerator: Column, denominator: Column, places: int
) -> Column:
    """Like ``rounded_ratio``, for sums of means (such as 1/3) accurate to only 18 decimal places.

    Half-up rounding is decided by cross-multiplying and comparing at six decimal places, so
    precision error in the trailing digits cannot mask an exact tie or a zero.
    """
    scale_factor = 10**places
    quotient = ratio(numerator, when(F.round(denominator, 9) != 0, denominator))
    scaled_floor = floor(F.abs(quotient) * scale_factor)
    round_up_threshold = F.abs(denominator) * (
        scaled_floor.cast("decimal(19,0)") * 2 + 1
    )
    scaled_numerator = F.abs(numerator) * Decimal(2 * scale_factor)
    rounds_up = scaled_numerator.cast("decimal(38,6)") >= round_up_threshold.cast(
        "decimal(38,6)"
    )
    return (
        (scaled_floor + rounds_up.cast("int"))
        * signum(quotient).cast("int")
        / scale_factor
    )


def stockout_rate_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rate of zero or negative inventory by product category and warehouse type."""
    inventory, products, warehouses = read_tables(
        spark, source, "inventory", "products", "warehouses"
    )
    quantity = col("quantity_on_hand")
    return (
        attach(inventory.filter(quantity.isNotNull()), products, "product_id")
        .join(broadcast_if_small(warehouses), "warehouse_id")
        .groupBy("product_category", "warehouse_type")
        .agg(
            count("*").alias("inventory_records"),
            count_if(quantity <= 0).alias("stockout_count"),
            count_if(quantity < 0).alias("negative_inventory"),
        )
        .withColumn(
            "stockout_pct", percent(col("stockout_count"), col("inventory_records"))
        )
        .orderBy(desc("stockout_pct"), "product_category", "warehouse_type")
    )
