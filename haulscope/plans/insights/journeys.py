"""Shipment tracking metrics: delay reasons, event transition times and in-transit backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from haulscope.functions.dates import seconds_between
from haulscope.functions.logistics import actual_date, event_time
from haulscope.functions.numbers import amount_or_zero, ratio
from haulscope.operators.ordering import add_row_numbers
from haulscope.operators.percentiles import describe
from haulscope.operators.skew import apply_with_skew_handling, find_hot_keys
from haulscope.sources.catalog import Source, read_table, read_tables

# A shipment with multiple delay reasons is attributed to the first match in this list.
REASON_PRECEDENCE = ["weather", "capacity", "customs", "address_issue"]

SECONDS_PER_HOUR = 3600
BUCKET_WIDTH_SECONDS = 6 * SECONDS_PER_HOUR


def primary_delay_reason_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and share of shipments by primary delay reason and month of year."""
    shipments, events = read_tables(spark, source, "shipments", "delivery_events")
    reasons = lit(REASON_PRECEDENCE)
    primary_reason_ranks = (
        events.filter(col("delay_reason").isin(REASON_PRECEDENCE))
        .groupBy("shipment_id")
        .agg(
            F.min(array_position(reasons, col("delay_reason")))
            .cast("int")
            .alias("rank")
        )
    )
    month_total = F.sum("shipment_count").over(Window.partitionBy("month_of_year"))
    return (
        shipments.join(primary_reason_ranks, "shipment_id", "left")
        .groupBy(
            month("shipment_date").alias("month_of_year"),
            coalesce(try_element_at(reasons, "rank"), lit("none")).alias(
                "primary_reason"
            ),
        )
        .agg(count("*").alias("shipment_count"))
        .withColumn("share", ratio(col("shipment_count"), month_total))
    )


def event_transition_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the hours between consecutive tracking events for each pair of event types.

    Transitions such as delivered to picked indicate out-of-order scans.
    """
    events = read_table(spark, source, "delivery_events")
    scans = events.select(
        "shipment_id", "event_type", event_time().alias("time"), "event_id"
    )
    transitions = apply_with_skew_handling(
        scans,
        "shipment_id",
        find_hot_keys(events, "shipment_id"),
        _pair_by_window,
        _pair_by_position,
    ).select(
        col("event_type").alias("from_type"),
        col("next.event_type").alias("to_type"),
        seconds_between("time", "next.time").alias("seconds"),
    )
    keys = ["from_type", "to_type"]
    percentiles = {"median_hours": 0.5, "p95_hours": 0.95}
    duration_stats = describe(
        transitions, keys, "seconds", percentiles, band_width=BUCKET_WIDTH_SECONDS
    )
    return duration_stats.select(
        *keys,
        col("count").alias("transition_count"),
        ratio(col("total"), col("count") * SECONDS_PER_HOUR).alias("avg_hours"),
        *(ratio(col(name), lit(SECONDS_PER_HOUR)).alias(name) for name in percentiles),
    )


def _deduplicate_timed_scans(scans: DataFrame) -> DataFrame:
    """Drop scans without a timestamp and deduplicate the rest, keeping the lowest event ID."""
    grouped_scans = scans.filter(col("time").isNotNull()).groupBy(
        "shipment_id", "event_type", "time"
    )
    return grouped_scans.agg(F.min("event_id").alias("event_id"))


def _pair_by_window(scans: DataFrame) -> DataFrame:
    shipment_window = Window.partitionBy("shipment_id").orderBy("time", "event_id")
    return (
        _deduplicate_timed_scans(scans.repartition("shipment_id"))
        .withColumn("next", lead(struct("event_type", "time")).over(shipment_window))
        .filter(col("next").isNotNull())
    )


def _pair_by_position(scans: DataFrame) -> DataFrame:
    numbered_scans = add_row_numbers(
        _deduplicate_timed_scans(scans), ["shipment_id", "time", "event_id"]
    ).rows
    next_scans = numbered_scans.select(
        "shipment_id",
        (col("position") - 1).alias("position"),
        struct("event_type", "time").alias("next"),
    )
    return numbered_scans.join(next_scans, ["shipment_id", "position"]).drop("position")


def daily_in_transit_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the in-transit shipment count, overdue count and weight per origin and day.

    To avoid exploding shipments into one row per day, each emits a delta when it departs, becomes
    overdue and leaves transit. The deltas are aggregated by origin and day, then accumulated into
    running totals.
    """
    start = col("shipment_date")
    promised_date = col("estimated_delivery")
    end = col("end")
    weight = zeroifnull("total_weight")
    overdue_from = when(promised_date.isNull(), end).otherwise(
        least(greatest(start, date_add(promised_date, 1)), end)
    )

    def make_delta(day: Column, in_transit: int, overdue: int) -> Column:
        return struct(
            day.alias("day"),
            lit(in_transit).alias("under_way"),
            lit(overdue).alias("overdue"),
        )

    daily_deltas = (
        read_table(spark, source, "shipments")
        .withColumn("arrival", actual_date())
        .withColumn(
            "end",
            when(col("arrival") >= start, col("arrival")).otherwise(promised_date),
        )
        .select(
            "origin_warehouse_id",
            "total_weight",
            inline(
                when(
                    end > start,
                    array(
                        make_delta(start, 1, 0),
                        make_delta(overdue_from, 0, 1),
                        make_delta(end, -1, -1),
                    ),
                )
            ),
        )
        .groupBy("origin_warehouse_id", "day")
        .agg(
            F.sum("under_way").alias("under_way"),
            F.sum("overdue").alias("overdue"),
            F.sum(weight * col("under_way").cast("tinyint")).alias("weight"),
        )
    )
    origin_window = Window.partitionBy("origin_warehouse_id").orderBy("day")
    running_totals = daily_deltas.select(
        "origin_warehouse_id",
        "day",
        date_sub(lead("day").over(origin_window), 1).alias("until"),
        F.sum("under_way").over(origin_window).alias("shipment_count"),
        F.sum("overdue").over(origin_window).alias("overdue_count"),
        amount_or_zero(F.sum("weight").over(origin_window)).alias("weight_kg"),
    )
    return running_totals.filter(col("shipment_count") > 0).select(
        "origin_warehouse_id",
        explode(sequence("day", "until")).alias("transit_date"),
        "shipment_count",
        "overdue_count",
        "weight_kg",
    )
