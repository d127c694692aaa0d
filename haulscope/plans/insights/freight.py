"""Freight billing audit, cost allocation and spend rollups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping,
    signum,
    when,
    year,
)

from haulscope.functions.logistics import is_true
from haulscope.functions.numbers import (
    AMOUNT_TYPE,
    amount_or_zero,
    to_cents,
    exceeds_tolerance,
    ratio,
)
from haulscope.functions.text import map_values
from haulscope.operators.joins import attach
from haulscope.operators.ordering import rank_in_group
from haulscope.operators.skew import find_hot_keys
from haulscope.plans.routes import (
    is_cross_border,
    is_route_known,
    with_origin,
    with_route,
)
from haulscope.sources.catalog import Source, read_tables

# Freight tariff: a base rate, with multipliers for premium carriers and cross-border routes.
RATE_PER_KG = Decimal("2.50")
CARRIER_FACTORS = {
    "Quillhaul": Decimal("1.20"),
    "Brontavex": Decimal("1.20"),
    "Zephmarq": Decimal("1.15"),
}
CROSS_BORDER_FACTOR = Decimal("1.8")

# Tolerances in percent: billed cost vs. tariff, and the other two cost columns vs. billed cost.
TARIFF_TOLERANCE = 10
TOTAL_COST_TOLERANCE = 5
COST_AMOUNT_TOLERANCE = 2


def tariff_per_kg() -> Column:
    """Return the per-kilogram rate for a shipment's carrier and route."""

    def get_carrier_rate(route_factor: Decimal) -> Column:
        base_rate = RATE_PER_KG * route_factor
        premium_rates = {
            carrier: base_rate * factor for carrier, factor in CARRIER_FACTORS.items()
        }
        return map_values(col("carrier"), premium_rates, base_rate)

    return when(is_cross_border(), get_carrier_rate(CROSS_BORDER_FACTOR)).otherwise(
        get_carrier_rate(Decimal(1))
    )


def freight_cost_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments whose billed cost deviates from the tariff or either other cost column."""
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    billed_cost = col("shipment_cost")
    weight = col("total_weight")
    tariff_cost = (weight * tariff_per_kg()).cast("decimal(12,2)")

    def is_cost_mismatch(col_name: str, tolerance: int) -> Column:
        return is_true(exceeds_tolerance(col(col_name), billed_cost, tolerance))

    auditable = shipments.filter(
        col("carrier").isNotNull() & billed_cost.isNotNull() & (weight > 0)
    )
    return (
        with_route(auditable, warehouses, "left")
        .filter(is_route_known())
        .select(
            "shipment_id",
            billed_cost,
            tariff_cost.alias("tariff_cost"),
            exceeds_tolerance(billed_cost, tariff_cost, TARIFF_TOLERANCE).alias(
                "off_tariff"
            ),
            is_cost_mismatch("total_cost", TOTAL_COST_TOLERANCE).alias(
                "total_cost_off"
            ),
            is_cost_mismatch("cost_amount", COST_AMOUNT_TOLERANCE).alias(
                "cost_amount_off"
            ),
        )
        .filter("off_tariff OR total_cost_off OR cost_amount_off")
    )


def freight_cost_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each shipment's cost to its orders and return the total per order.

    Costs are split evenly in whole cents. The remainder goes to the lowest order IDs, so the
    allocations sum exactly to the shipment cost.
    """
    shipments, order_shipments, orders = read_tables(
        spark, source, "shipments", "order_shipments", "customer_orders"
    )
    costs = shipments.filter(col("shipment_cost").isNotNull()).select(
        "shipment_id", to_cents("shipment_cost").alias("cents")
    )
    pairs = order_shipments.select("shipment_id", "order_id").distinct()
    pairs = attach(pairs, orders, "order_id", "left_semi", like=order_shipments)
    pairs = attach(pairs, costs, "shipment_id", like=order_shipments)
    abs_cents = F.abs("cents")
    num_orders = col("group_size")
    extra_cent = (col("group_rank") <= abs_cents % num_orders).cast("int")
    allocated_cents = (
        call_function("div", abs_cents, num_orders) + extra_cent
    ) * signum("cents").cast("int")
    return (
        rank_in_group(
            pairs,
            "shipment_id",
            ["order_id"],
            find_hot_keys(order_shipments, "shipment_id"),
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("shipment_count"),
            count_if(num_orders > 1).alias("shared_count"),
            (F.sum(allocated_cents) * Decimal("0.01"))
            .cast(AMOUNT_TYPE)
            .alias("freight_cost"),
        )
    )


def freight_spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly freight spend by origin warehouse, country, region and whole network."""
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    origin_totals = shipments.groupBy(
        year("shipment_date").alias("ship_year"), "origin_warehouse_id"
    ).agg(count("*").alias("shipments"), F.sum("shipment_cost").alias("cost"))
    levels = ["ship_year", "region", "country", "warehouse_id"]
    enriched_totals = with_origin(origin_totals, warehouses).withColumnsRenamed(
        {f"origin_{level}": level for level in levels[1:]}
    )
    scope = (
        when(grouping("region") == 1, "all")
        .when(grouping("country") == 1, "region")
        .when(grouping("warehouse_id") == 1, "country")
        .otherwise("warehouse")
    )
    year_spend = F.max(when(col("scope") == "all", col("spend")))
    return (
        enriched_totals.groupingSets(
            [levels[:depth] for depth in range(1, len(levels) + 1)], *levels
        )
        .agg(
            scope.alias("scope"),
            F.sum("shipments").alias("shipment_count"),
            amount_or_zero(F.sum("cost")).alias("spend"),
        )
        .select("ship_year", "scope", *levels[1:], "shipment_count", "spend")
        .withColumn(
            "share_of_year",
            ratio(col("spend"), year_spend.over(Window.partitionBy("ship_year"))),
        )
    )
