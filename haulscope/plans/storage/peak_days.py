"""Network performance on peak shipping days, read from only the relevant month partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from haulscope.functions.logistics import is_claimable, is_delay, is_failure
from haulscope.plans.storage.by_month import ensure_monthly_store, read_table_on_days
from haulscope.sources.catalog import Source
from haulscope.sources.scratch import materialize

NUM_PEAK_DAYS = 10


def review_peak_days(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    top: int = NUM_PEAK_DAYS,
) -> DataFrame:
    """Return volume and incident metrics for the ``top`` days by shipment count.

    Ties go to the earlier day. ``orders_placed`` counts the orders placed that day. All other
    metrics cover the shipments dispatched that day, regardless of event time: distinct linked order
    ids, total ``units`` and damaged or missing units (positive quantities only), and the number of
    shipments with any delivery event, a delay or a failure.

    The peak days are only known at runtime, so this relies on dynamic partition pruning. Apart from
    the shipments' ``day`` column, only months containing a peak day are read. A source that is not
    partitioned by month is first partitioned into ``output_dir``; use that directory as the source
    for later runs.
    """
    store = ensure_monthly_store(spark, source, output_dir)
    sort_order = [desc("shipment_count"), "day"]
    daily_counts = (
        store.table("shipments")
        .read()
        .groupBy("day")
        .agg(count("*").alias("shipment_count"))
    )
    peak_days = materialize(daily_counts.dropna().orderBy(*sort_order).limit(top))
    orders, links, items, events = (
        read_table_on_days(store.table(name), peak_days.select("day"))
        for name in (
            "customer_orders",
            "order_shipments",
            "shipment_items",
            "delivery_events",
        )
    )
    daily_metrics = [
        orders.groupBy("day").agg(count("*").alias("orders_placed")),
        links.groupBy("day").agg(count_distinct("order_id").alias("orders_carried")),
        _aggregate_daily_units(items),
        _aggregate_daily_incidents(events),
    ]
    report = reduce(
        lambda acc, df: acc.join(df, "day", "left"), daily_metrics, peak_days
    )
    return report.fillna(0).orderBy(*sort_order)


def _aggregate_daily_units(items: DataFrame) -> DataFrame:
    claimable_quantity = when(is_claimable(), col("quantity"))
    return (
        items.filter(col("quantity") > 0)
        .groupBy("day")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(claimable_quantity).alias("claimable_units"),
        )
    )


def _aggregate_daily_incidents(events: DataFrame) -> DataFrame:
    """Count tracked, delayed and failed shipments per day.

    Events are stored with their shipment's ``day``, so no join to shipments is needed.
    """

    def count_shipments_with(flag: str) -> Column:
        return count_if(flag).alias(f"{flag}_shipments")

    tracked_count = count("*").alias("tracked_shipments")
    return (
        events.groupBy("day", "shipment_id")
        .agg(
            bool_or(is_delay()).alias("delayed"), bool_or(is_failure()).alias("failed")
        )
        .groupBy("day")
        .agg(
            tracked_count,
            count_shipments_with("delayed"),
            count_shipments_with("failed"),
        )
    )
