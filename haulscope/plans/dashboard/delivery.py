"""Delivery panels: on-time rate, transit times, delays and failed deliveries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count, count_if, desc

from haulscope.functions.dates import days_between, month_start
from haulscope.functions.logistics import (
    actual_date,
    is_delay,
    is_delivered,
    is_failure,
)
from haulscope.functions.numbers import percent, round_to_double, rounded_ratio
from haulscope.operators.joins import attach
from haulscope.operators.percentiles import describe
from haulscope.operators.summaries import grand_total
from haulscope.plans.routes import with_route
from haulscope.sources.catalog import Source, read_table, read_tables

# Maps each incident type's shipment count column to the predicate matching its delivery events.
INCIDENT_CONDITIONS = {"delayed_shipments": is_delay, "failed_shipments": is_failure}


def get_completed_deliveries(shipments: DataFrame) -> DataFrame:
    """Return delivered shipments with a valid delivery date on or after the shipment date.

    Adds ``actual_days`` and ``promised_days``.
    """
    return (
        shipments.filter(is_delivered())
        .withColumns(
            {
                "actual_days": days_between("shipment_date", actual_date()),
                "promised_days": days_between("shipment_date", "estimated_delivery"),
            }
        )
        .filter(col("actual_days") >= 0)
    )


def get_promised_deliveries(shipments: DataFrame) -> DataFrame:
    """Return completed deliveries that have an estimated delivery date, adding ``is_late``."""
    return (
        get_completed_deliveries(shipments)
        .filter(col("estimated_delivery").isNotNull())
        .withColumn("is_late", col("actual_days") > col("promised_days"))
    )


def on_time_rate_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return on-time and late delivery counts and the on-time rate per shipment month.

    Deliveries whose date is unparseable or precedes the shipment date cannot be classified as on
    time or late, so they are excluded.
    """
    return (
        get_promised_deliveries(read_table(spark, source, "shipments"))
        .groupBy(month_start("shipment_date"))
        .agg(
            count("*").alias("total_delivered"),
            count_if(~col("is_late")).alias("on_time"),
            count_if("is_late").alias("late"),
        )
        .withColumn("on_time_pct", percent(col("on_time"), col("total_delivered")))
        .orderBy("month")
    )


def delivery_time_by_carrier_route(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean, median, min and max transit days by carrier, route type and region pair.

    Each shipment is weighted by its number of order links, so the metrics are at the order level.
    """
    shipments, warehouses, order_shipments = read_tables(
        spark, source, "shipments", "warehouses", "order_shipments"
    )
    deliveries = get_completed_deliveries(shipments).filter(col("carrier").isNotNull())
    link_counts = order_shipments.groupBy("shipment_id").agg(count("*").alias("links"))
    weighted_deliveries = with_route(
        deliveries.join(link_counts, "shipment_id"), warehouses
    )
    group_cols = ["carrier", "route_type", "origin_region", "dest_region"]
    return (
        describe(
            weighted_deliveries,
            group_cols,
            "actual_days",
            {"median": 0.5},
            weight="links",
        )
        .select(
            *group_cols,
            col("count").alias("shipment_count"),
            rounded_ratio(col("total"), col("count"), 1).alias("avg_delivery_days"),
            round_to_double(col("median"), 1).alias("median_delivery_days"),
            col("lowest").alias("min_days"),
            col("highest").alias("max_days"),
        )
        .orderBy(
            "carrier", "route_type", "avg_delivery_days", "origin_region", "dest_region"
        )
    )


def delay_reasons_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Count delay events by reason and route type, with each group's percentage of the total."""
    events, shipments, warehouses = read_tables(
        spark, source, "delivery_events", "shipments", "warehouses"
    )
    counts = (
        with_route(
            attach(events.filter(is_delay()), shipments, "shipment_id"), warehouses
        )
        .groupBy("delay_reason", "route_type")
        .agg(count("*").alias("event_count"))
    )
    pct = percent(col("event_count"), grand_total(counts, "event_count"))
    return counts.withColumn("pct_of_total", pct).orderBy(
        desc("event_count"), "delay_reason", "route_type"
    )


def failed_delivery_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed delivery attempts by reason, with each reason's percentage of the total."""
    events, shipments = read_tables(spark, source, "delivery_events", "shipments")
    counts = (
        attach(events.filter(is_failure()), shipments, "shipment_id", "left_semi")
        .groupBy("delay_reason")
        .agg(count("*").alias("failed_count"))
    )
    pct = percent(col("failed_count"), grand_total(counts, "failed_count"))
    return counts.withColumn("pct_of_failures", pct).orderBy(
        desc("failed_count"), asc_nulls_last("delay_reason")
    )


def delay_rate_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly percentage of shipments that were delayed at least once."""
    return delay_rate(monthly_incidents(spark, source, "delayed_shipments"))


def failed_delivery_rate_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly percentage of shipments with a failed attempt, even if delivered later."""
    return failure_rate(monthly_incidents(spark, source, "failed_shipments"))


def monthly_incidents(
    spark: SparkSession, source: Source, *incidents: str
) -> DataFrame:
    """Return ``total_shipments`` and the shipment count for each given incident type, per month.

    Events are first aggregated to one row per affected shipment, so the join does not fan out.
    """
    shipments, events = read_tables(spark, source, "shipments", "delivery_events")
    conditions = {name: INCIDENT_CONDITIONS[name]() for name in incidents}
    incident_flags = (
        events.filter(reduce(or_, conditions.values()))
        .groupBy("shipment_id")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in conditions.items())
        )
    )
    return (
        shipments.join(incident_flags, "shipment_id", "left")
        .groupBy(month_start("shipment_date"))
        .agg(
            count("*").alias("total_shipments"),
            *(count_if(n).alias(n) for n in incidents),
        )
    )


def delay_rate(incidents: DataFrame) -> DataFrame:
    return _compute_incident_rate(incidents, "delayed_shipments", "delay_pct")


def failure_rate(incidents: DataFrame) -> DataFrame:
    return _compute_incident_rate(incidents, "failed_shipments", "failed_pct")


def _compute_incident_rate(
    incidents: DataFrame, count_col: str, rate_col: str
) -> DataFrame:
    pct = percent(col(count_col), col("total_shipments"))
    return incidents.select(
        "month", "total_shipments", count_col, pct.alias(rate_col)
    ).orderBy("month")
