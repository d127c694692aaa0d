"""Data quality dashboard panels comparing each known defect rate with its expected rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from haulscope.functions.numbers import percent
from haulscope.functions.text import map_values
from haulscope.plans.quality import measures
from haulscope.plans.quality.measures import Metric, take_measures
from haulscope.sources.catalog import Source


@dataclass(frozen=True)
class QualityIssue:
    """A single-row panel. ``columns`` names its total count, bad count and percentage columns."""

    title: str
    target: str
    measure: Metric
    columns: tuple[str, str, str]

    def panel(self, readings: DataFrame) -> DataFrame:
        bad_count = col("bad_count")
        total_count = col("total_count")
        return (
            readings.filter(col("measure") == self.measure.name)
            .select(
                lit(self.title),
                total_count,
                bad_count,
                percent(bad_count, total_count),
                lit(self.target),
            )
            .toDF("issue", *self.columns, "target")
        )

    def report(self, spark: SparkSession, source: Source) -> DataFrame:
        return self.panel(take_measures(spark, source, self.measure))


# Titles, target rates and column names displayed on the dashboard.
ORPHAN_PRODUCTS = QualityIssue(
    "Orphaned Product IDs in shipment_items",
    "8-10%",
    measures.ORPHAN_ITEMS,
    ("total_items", "orphaned_count", "orphaned_pct"),
)
WEIGHT_MISMATCHES = QualityIssue(
    "Weight Mismatches in shipments",
    "10%",
    measures.weight_mismatch_metric(15, only_positive=False),
    ("total_checked", "mismatch_count", "mismatch_pct"),
)
IMPOSSIBLE_DATES = QualityIssue(
    "Impossible Delivery Dates",
    "5%",
    measures.early_date_metric(
        "shipments", "actual_delivery", "shipment_date", count_empty=True
    ),
    ("total_with_actual", "impossible_count", "impossible_pct"),
)
MISSING_EVENTS = QualityIssue(
    "Shipments Missing Delivery Events",
    "15%",
    measures.UNTRACKED_SHIPMENTS,
    ("total_shipments", "missing_count", "missing_pct"),
)
PAST_REQUESTED_DATES = QualityIssue(
    "Past Requested Delivery Date",
    "5%",
    measures.early_date_metric(
        "customer_orders", "requested_delivery_date", "order_date", count_empty=True
    ),
    ("total_orders_checked", "past_date_count", "past_date_pct"),
)
NEGATIVE_INVENTORY = QualityIssue(
    "Negative Inventory",
    "~3%",
    measures.NEGATIVE_STOCK,
    ("total_records", "negative_count", "negative_pct"),
)
DUPLICATE_SKUS = QualityIssue(
    "Duplicate SKUs",
    "2%",
    measures.DUPLICATE_SKU_PRODUCTS,
    ("total_products", "duplicate_sku_count", "duplicate_pct"),
)
NULL_METRICS = tuple(
    measures.null_rate_metric(*column) for column in measures.CRITICAL_COLUMNS
)
NULL_TARGET = "3-5%"

# Overview rows as (short title, issue, target midpoint), and the tolerance in percentage points.
OVERVIEW_ISSUES = (
    ("Orphaned Product IDs", ORPHAN_PRODUCTS, 9),
    ("Impossible Delivery Dates", IMPOSSIBLE_DATES, 5),
    ("Shipments Missing Events", MISSING_EVENTS, 15),
    ("Past Requested Delivery Date", PAST_REQUESTED_DATES, 5),
    ("Negative Inventory", NEGATIVE_INVENTORY, 3),
    ("Duplicate SKUs", DUPLICATE_SKUS, 2),
)
OVERVIEW_TOLERANCE = 3


def quality_orphan_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of shipment items whose product is missing from ``products``."""
    return ORPHAN_PRODUCTS.report(spark, source)


def quality_weight_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of shipments whose weight is over 15% off their total item weight."""
    return WEIGHT_MISMATCHES.report(spark, source)


def quality_impossible_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of shipments with a delivery date before their shipment date."""
    return IMPOSSIBLE_DATES.report(spark, source)


def quality_missing_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of shipments with no delivery events."""
    return MISSING_EVENTS.report(spark, source)


def quality_past_requested_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of orders with a requested delivery date before their order date."""
    return PAST_REQUESTED_DATES.report(spark, source)


def quality_negative_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of inventory records with a negative quantity."""
    return NEGATIVE_INVENTORY.report(spark, source)


def quality_duplicate_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of products that duplicate another product's SKU."""
    return DUPLICATE_SKUS.report(spark, source)


def quality_null_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null rate of each of the six critical columns."""
    return null_rates_panel(take_measures(spark, source, *NULL_METRICS))


def quality_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize six defect rates: PASS within three percentage points of target, else REVIEW."""
    metrics = [issue.measure for _, issue, _ in OVERVIEW_ISSUES]
    return overview_panel(take_measures(spark, source, *metrics))


def null_rates_panel(readings: DataFrame) -> DataFrame:
    return readings.filter(col("measure").isin(*(m.name for m in NULL_METRICS))).select(
        concat(lit("Nulls in "), "measure").alias("field"),
        col("total_count").alias("total"),
        col("bad_count").alias("null_count"),
        percent(col("bad_count"), col("total_count")).alias("null_pct"),
        lit(NULL_TARGET).alias("target"),
    )


def overview_panel(readings: DataFrame) -> DataFrame:
    metric_name = col("measure")
    titles = {issue.measure.name: title for title, issue, _ in OVERVIEW_ISSUES}
    targets = {issue.measure.name: issue.target for _, issue, _ in OVERVIEW_ISSUES}
    midpoints = {issue.measure.name: midpoint for _, issue, midpoint in OVERVIEW_ISSUES}
    is_within_tolerance = (
        F.abs(col("actual_pct") - map_values(metric_name, midpoints))
        <= OVERVIEW_TOLERANCE
    )
    return (
        readings.filter(metric_name.isin(*titles))
        .withColumn("actual_pct", percent(col("bad_count"), col("total_count")))
        .select(
            map_values(metric_name, titles).alias("issue"),
            "actual_pct",
            map_values(metric_name, targets).alias("target"),
            when(is_within_tolerance, "PASS").otherwise("REVIEW").alias("status"),
        )
        .orderBy("issue")
    )


_ISSUES = {
    "quality_orphan_products": ORPHAN_PRODUCTS,
    "quality_weight_mismatches": WEIGHT_MISMATCHES,
    "quality_impossible_dates": IMPOSSIBLE_DATES,
    "quality_missing_events": MISSING_EVENTS,
    "quality_past_requested_dates": PAST_REQUESTED_DATES,
    "quality_negative_inventory": NEGATIVE_INVENTORY,
    "quality_duplicate_skus": DUPLICATE_SKUS,
}

# Every quality panel can be built from a single computation of METRICS.
METRICS = (*(issue.measure for issue in _ISSUES.values()), *NULL_METRICS)
PANELS = {
    **{name: issue.panel for name, issue in _ISSUES.items()},
    "quality_null_rates": null_rates_panel,
    "quality_summary": overview_panel,
}
