"""Standard delivery windows and expected tracking events for shipments."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    element_at,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from haulscope.functions.numbers import clamp
from haulscope.operators.joins import anti_join
from haulscope.plans.routes import is_cross_border, is_route_known, with_route
from haulscope.sources.catalog import Source, read_tables

# Baseline transit days and their route multipliers.
FASTEST_DAYS, SLOWEST_DAYS = 3, 5
RURAL_FACTOR = Decimal("1.3")
CROSS_BORDER_FACTOR = Decimal("2.0")
RURAL_CROSS_BORDER_FACTOR = Decimal("2.5")
RURAL_WAREHOUSE_TYPE = "regional"

# (min, max) duration in hours of each of the five tracking steps.
STEP_HOUR_RANGES = ((0, 4), (6, 48), (12, 72), (1, 24), (1, 24))
MIN_STEPS = 2
MIN_STEPS_FOR_LAST_MILE = 4


def standard_days(days: int) -> Column:
    """Scale transit days by the shipment's route multipliers, rounding half to even."""
    is_rural = col("origin_type") == RURAL_WAREHOUSE_TYPE
    return (
        when(
            is_rural & is_cross_border(),
            round(days * RURAL_FACTOR * RURAL_CROSS_BORDER_FACTOR),
        )
        .when(is_cross_border(), round(days * CROSS_BORDER_FACTOR))
        .when(is_rural, round(days * RURAL_FACTOR))
        .otherwise(days)
    )


def event_type_for_step(step: Column, num_steps: Column) -> Column:
    """Return the event type for a step in a shipment's tracking sequence."""
    return (
        when(step == 1, "picked")
        .when(
            (step == num_steps) & col("shipment_status").isin("failed", "returned"),
            "failed",
        )
        .when(step == num_steps, "delivered")
        .when(
            (step == num_steps - 1) & (num_steps >= MIN_STEPS_FOR_LAST_MILE),
            "out_for_delivery",
        )
        .otherwise("in_transit")
    )


def estimate_transit_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each shipment's standard delivery window and flag if the promised date is in it."""
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    earliest = date_add("shipment_date", standard_days(FASTEST_DAYS))
    latest = date_add("shipment_date", standard_days(SLOWEST_DAYS))
    return (
        with_route(shipments, warehouses, "left")
        .filter(is_route_known())
        .select(
            "shipment_id",
            earliest.alias("earliest_date"),
            latest.alias("latest_date"),
            col("estimated_delivery")
            .between(earliest, latest)
            .alias("promise_in_window"),
        )
    )


def expected_event_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Generate the expected tracking events and their time windows for each untracked shipment.

    A shipment gets one step per promised transit day, clamped to between two and five steps.
    """
    shipments, events = read_tables(spark, source, "shipments", "delivery_events")
    promised_days = datediff("estimated_delivery", "shipment_date")
    num_steps = clamp(promised_days, MIN_STEPS, len(STEP_HOUR_RANGES))
    step = col("step_no")

    def compute_event_time(hours_per_step: tuple[int, ...]) -> Column:
        hours = element_at(lit(list(accumulate(hours_per_step))), step)
        return col("shipment_date").cast("timestamp_ntz") + make_dt_interval(
            hours=hours
        )

    min_hours, max_hours = zip(*STEP_HOUR_RANGES)
    return (
        anti_join(shipments, events, "shipment_id")
        .withColumn("step_no", explode(sequence(lit(1), num_steps)))
        .select(
            "shipment_id",
            "step_no",
            event_type_for_step(step, num_steps).alias("event_type"),
            compute_event_time(min_hours).alias("earliest_time"),
            compute_event_time(max_hours).alias("latest_time"),
        )
    )
