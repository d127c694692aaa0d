"""Freight cost panels, by carrier and by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulscope.functions.dates import month_start
from haulscope.functions.numbers import (
    AMOUNT_TYPE,
    round_to_double,
    rounded_mean,
    rounded_ratio,
)
from haulscope.operators.percentiles import describe
from haulscope.plans.routes import with_route
from haulscope.sources.catalog import Source, read_table, read_tables

# Each bucket holds at most 10,000 distinct amounts; the column's range spans 2 million buckets.
COST_BUCKET_WIDTH = 100


def cost_by_carrier_route(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean freight cost by carrier and route type.

    Also reports the mean absolute difference of ``shipment_cost`` from the other two cost columns.
    """
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    cost = col("shipment_cost")
    billed_shipments = shipments.filter(col("carrier").isNotNull() & cost.isNotNull())
    return (
        with_route(billed_shipments, warehouses)
        .groupBy("carrier", "route_type")
        .agg(
            count("*").alias("shipment_count"),
            rounded_mean(cost, 2).alias("avg_shipment_cost"),
            rounded_mean("total_cost", 2).alias("avg_total_cost"),
            rounded_mean("cost_amount", 2).alias("avg_cost_amount"),
            rounded_mean(F.abs(cost - col("total_cost")), 2).alias(
                "avg_diff_cost_vs_total"
            ),
            rounded_mean(F.abs(cost - col("cost_amount")), 2).alias(
                "avg_diff_cost_vs_amount"
            ),
        )
        .orderBy("carrier", "route_type")
    )


def cost_trend_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, exact median and total freight cost per shipment month."""
    return monthly_cost(read_table(spark, source, "shipments")).orderBy("month")


def monthly_cost(shipments: DataFrame) -> DataFrame:
    billed_shipments = shipments.filter(col("shipment_cost").isNotNull()).select(
        month_start("shipment_date"), "shipment_cost"
    )
    cost_stats = describe(
        billed_shipments,
        ["month"],
        "shipment_cost",
        {"median": 0.5},
        band_width=COST_BUCKET_WIDTH,
    )
    return cost_stats.select(
        "month",
        col("count").alias("shipment_count"),
        rounded_ratio(col("total"), col("count"), 2).alias("avg_cost"),
        round_to_double(col("median"), 2).alias("median_cost"),
        col("total").cast(AMOUNT_TYPE).alias("total_cost_sum"),
    )
