"""Per-shipment defect flags and monthly defect rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from haulscope.functions.dates import month_start
from haulscope.functions.logistics import actual_date
from haulscope.functions.numbers import ratio
from haulscope.operators.joins import attach, add_match_flag
from haulscope.sources.catalog import Source, read_tables

SHIPMENT_DEFECTS = [
    "null_carrier",
    "missing_events",
    "impossible_date",
    "has_orphan_item",
]


def quality_trend_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly rate of each shipment defect, to show when a check started failing."""
    tables = read_tables(
        spark, source, "shipments", "shipment_items", "products", "delivery_events"
    )
    return (
        with_defect_flags(*tables)
        .groupBy(month_start("shipment_date"))
        .agg(count("*").alias("shipment_count"), *defect_rate_aggregates())
        .orderBy("month")
    )


def with_defect_flags(
    shipments: DataFrame, items: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Add a boolean column to the shipments for each of ``SHIPMENT_DEFECTS``."""
    orphan_items = attach(items, products, "product_id", "left_anti")
    flagged_shipments = add_match_flag(
        shipments, orphan_items, "shipment_id", "has_orphan_item"
    )
    return add_match_flag(
        flagged_shipments, events, "shipment_id", "scanned"
    ).withColumns(
        {
            "null_carrier": col("carrier").isNull(),
            "missing_events": ~col("scanned"),
            "impossible_date": actual_date() < col("shipment_date"),
        }
    )


def defect_rate_aggregates() -> list[Column]:
    """Return aggregate expressions for the fraction of rows with each defect flag set."""
    return [ratio(count_if(name), count("*")).alias(name) for name in SHIPMENT_DEFECTS]
