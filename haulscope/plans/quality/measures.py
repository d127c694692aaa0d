"""Data quality metrics shared by the quality panels and the validation run.

A metric counts the invalid rows among those it checks. Metrics with the same input are computed in
a single aggregation, so any number of checks on a table need only one scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from haulscope.functions.dates import text_date
from haulscope.functions.numbers import exceeds_tolerance
from haulscope.operators.joins import add_match_flag
from haulscope.operators.summaries import union_all
from haulscope.plans.items import compute_item_weights
from haulscope.sources.catalog import Source, read_table, read_tables


@dataclass(frozen=True)
class Metric:
    """The definition of a defect rate.

    Attributes:
        rows: A table name, or a function that builds the DataFrame to aggregate.
        counts: Returns two aggregate expressions: the invalid row count and the checked row count.
        joins: Adds columns to the input. Must not add or drop rows, so that the scan can be shared
            with other metrics.
    """

    name: str
    rows: str | Callable[[SparkSession, Source], DataFrame]
    counts: Callable[[], tuple[Column, Column]]
    joins: Callable[[DataFrame, Source], DataFrame] | None = None


def take_measures(spark: SparkSession, source: Source, *measures: Metric) -> DataFrame:
    """Compute ``bad_count`` and ``total_count``, with one row per metric name in ``measure``."""
    metrics_by_input = defaultdict(list)
    for metric in {metric.name: metric for metric in measures}.values():
        metrics_by_input[metric.rows].append(metric)
    return union_all(
        _compute_metric_group(spark, source, group)
        for group in metrics_by_input.values()
    )


def _compute_metric_group(
    spark: SparkSession, source: Source, measures: list[Metric]
) -> DataFrame:
    base = measures[0].rows
    df = (
        read_table(spark, source, base)
        if isinstance(base, str)
        else base(spark, source)
    )
    for join in dict.fromkeys(metric.joins for metric in measures if metric.joins):
        df = join(df, source)

    def build_result(metric: Metric) -> Column:
        bad_count, total_count = map(zeroifnull, metric.counts())
        name = lit(metric.name).alias("measure")
        return struct(
            name, bad_count.alias("bad_count"), total_count.alias("total_count")
        )

    return df.agg(array(*map(build_result, measures)).alias("readings")).select(
        inline("readings")
    )


def _count_lines_per_product(spark: SparkSession, source: Source) -> DataFrame:
    items, products = read_tables(spark, source, "shipment_items", "products")
    known_products = products.select("product_id", lit(True).alias("catalogued"))
    line_counts = items.groupBy("product_id").agg(count("*").alias("lines"))
    return line_counts.join(known_products, "product_id", "left")


def _with_scanned_flag(shipments: DataFrame, source: Source) -> DataFrame:
    events = read_table(shipments.sparkSession, source, "delivery_events")
    return add_match_flag(shipments, events, "shipment_id", "scanned")


def _with_item_weight(shipments: DataFrame, source: Source) -> DataFrame:
    """Add ``item_weight`` and ``is_weighed`` (the shipment has a weight and a known product)."""
    items, products = read_tables(
        shipments.sparkSession, source, "shipment_items", "products"
    )
    weights = compute_item_weights(items, products).withColumn("has_items", lit(True))
    is_weighed = col("has_items") & col("total_weight").isNotNull()
    return shipments.join(weights, "shipment_id", "left").withColumn(
        "is_weighed", is_weighed
    )


def _count_products_per_sku(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "products")
        .groupBy("sku")
        .agg(count("*").alias("holders"))
    )


def null_rate_metric(table: str, column: str) -> Metric:
    """Build a metric for a column's null rate over all rows of a table."""
    return Metric(
        f"{table}.{column}", table, lambda: (count("*") - count(column), count("*"))
    )


def early_date_metric(
    table: str, date_col: str, min_date_col: str, *, count_empty: bool
) -> Metric:
    """Build a metric for date strings in ``date_col`` that are earlier than ``min_date_col``.

    The denominator is all non-null values if ``count_empty`` is set, otherwise only non-empty ones.
    """

    def build_counts() -> tuple[Column, Column]:
        checked_count = (
            count(date_col) if count_empty else count_if(col(date_col) != "")
        )
        return count_if(text_date(date_col) < col(min_date_col)), checked_count

    scope = "non-null" if count_empty else "non-empty"
    return Metric(
        f"{scope} {table}.{date_col} before {min_date_col}", table, build_counts
    )


def weight_mismatch_metric(tolerance_pct: int, *, only_positive: bool) -> Metric:
    """Build a metric for shipments whose weight is outside the tolerance of their item weight.

    Only shipments with a positive item weight can fail. With ``only_positive``, those with a zero
    or negative item weight are also excluded from the denominator.
    """

    def build_counts() -> tuple[Column, Column]:
        is_comparable = col("is_weighed") & (col("item_weight") > 0)
        is_mismatch = exceeds_tolerance(
            col("total_weight"), col("item_weight"), tolerance_pct
        )
        checked_count = (
            count_if(is_comparable) if only_positive else count_if("is_weighed")
        )
        return count_if(is_comparable & is_mismatch), checked_count

    scope = "positive" if only_positive else "any"
    return Metric(
        f"{scope} weight off by {tolerance_pct}%",
        "shipments",
        build_counts,
        _with_item_weight,
    )


ORPHAN_ITEMS = Metric(
    "orphan items",
    _count_lines_per_product,
    lambda: (F.sum(when(col("catalogued").isNull(), col("lines"))), F.sum("lines")),
)
UNTRACKED_SHIPMENTS = Metric(
    "untracked shipments",
    "shipments",
    lambda: (count_if(~col("scanned")), count("*")),
    _with_scanned_flag,
)
NEGATIVE_STOCK = Metric(
    "negative stock",
    "inventory",
    lambda: (count_if(col("quantity_on_hand") < 0), count("quantity_on_hand")),
)
# A SKU shared by three products counts as one duplicated SKU but two duplicate products.
DUPLICATED_SKUS = Metric(
    "repeated skus",
    _count_products_per_sku,
    lambda: (count_if(col("holders") > 1), count("*")),
)
DUPLICATE_SKU_PRODUCTS = Metric(
    "surplus products",
    _count_products_per_sku,
    lambda: (F.sum(col("holders") - 1), F.sum("holders")),
)

# The (table, column) pairs where nulls would distort the dashboard most.
CRITICAL_COLUMNS = (
    ("customer_orders", "order_priority"),
    ("customer_orders", "fulfillment_warehouse_id"),
    ("inventory", "quantity_on_hand"),
    ("inventory", "reorder_level"),
    ("shipments", "carrier"),
    ("shipments", "shipment_cost"),
)
