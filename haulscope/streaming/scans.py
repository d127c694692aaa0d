"""Streaming jobs over tracking scans. Output tables are partitioned by shipment ID block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haulscope.functions.dates import time_bucket, seconds_between
from haulscope.functions.logistics import event_time, is_delay, is_true
from haulscope.operators.joins import attach
from haulscope.session import get_shuffle_partitions
from haulscope.sources.catalog import Source
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize
from haulscope.streaming.blocks import TouchedBlocks
from haulscope.streaming.runner import StreamJob

SCAN_COLUMNS = [
    "shipment_id",
    "event_type",
    "event_timestamp",
    "location",
    "delay_reason",
]
MAX_TRANSIT_SECONDS = 720 * 3600
PICKUPS_PER_GROUP = 32


def stream_dedupe_scans(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each scan to ``distinct_scans`` once, dropping duplicates with new event IDs.

    Map-side aggregation merges duplicates before the shuffle, so repeated scans cause no skew.
    """

    def append_distinct_scans(events: DataFrame, output: Output) -> None:
        blocks = TouchedBlocks(
            output.table("distinct_scans"), events.select("shipment_id")
        )
        scans = events.groupBy(*SCAN_COLUMNS).agg(F.min("event_id").alias("event_id"))
        existing_scans = blocks.read(scans.schema).select(
            struct(*SCAN_COLUMNS).alias("seen")
        )
        blocks.append(
            scans.join(
                existing_scans, struct(*SCAN_COLUMNS) == col("seen"), "left_anti"
            )
        )

    job = StreamJob(spark, "dedupe_scans", output_dir, every)
    events = job.read(source, "delivery_events").select(*SCAN_COLUMNS, "event_id")
    job.for_each_batch(events, append_distinct_scans)
    return job.result("distinct_scans", events.schema)


def stream_shipment_tracking(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each shipment's latest event, location and delay flag in ``shipment_tracking``."""

    def update_tracking(events: DataFrame, output: Output) -> None:
        blocks = TouchedBlocks(
            output.table("shipment_tracking"), events.select("shipment_id")
        )
        last_scan_cols = {
            "last_event_time": event_time(),
            "last_event_id": col("event_id"),
            "last_event_type": col("event_type"),
            "last_location": col("location"),
        }
        metric_cols = {
            "event_count": lit(1).cast("bigint"),
            "was_delayed": is_true(is_delay()),
        }
        scans = events.withColumns(last_scan_cols | metric_cols).select(
            "shipment_id", *last_scan_cols, *metric_cols
        )
        tracking_df = (
            scans.unionByName(blocks.read(scans.schema))
            .groupBy("shipment_id")
            .agg(
                F.max(struct(*last_scan_cols)).alias("scan"),
                F.sum("event_count").alias("event_count"),
                bool_or("was_delayed").alias("was_delayed"),
            )
        )
        blocks.replace(tracking_df.select("shipment_id", "scan.*", *metric_cols))

    job = StreamJob(spark, "shipment_tracking", output_dir, every)
    job.for_each_batch(job.read(source, "delivery_events"), update_tracking)
    return job.result(
        "shipment_tracking",
        "shipment_id long, last_event_type string, last_event_time timestamp_ntz, "
        "last_location string, event_count long, was_delayed boolean",
    )


def stream_pickup_to_delivery(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each pickup to the shipment's deliveries in the next 30 days, in any arrival order.

    Matched pairs are appended to ``pickup_to_delivery``. Pickup and delivery scans are appended to
    ``journey_ends`` as join state for later batches.
    """
    job = StreamJob(spark, "pickup_to_delivery", output_dir, every)
    endpoint_scans = (
        job.read(source, "delivery_events")
        .select("event_id", "shipment_id", "event_type", event_time().alias("time"))
        .filter(col("event_type").isin("picked", "delivered") & col("time").isNotNull())
    )
    job.for_each_batch(endpoint_scans, _pair_scans_in_batch)
    return job.result(
        "pickup_to_delivery",
        "picked_event_id long, delivered_event_id long, shipment_id long, transit_seconds long",
    )


def find_new_transits(scans: DataFrame) -> DataFrame:
    """Return the pickup-delivery pairs in which at least one scan has ``is_new`` set.

    Scans are joined on shipment and 30-day period. For keys with many pickups, the pickups are
    salted and the deliveries replicated for each salt value, spreading the join across tasks.
    """

    def select_scans(event_type: str) -> DataFrame:
        return scans.filter(col("event_type") == event_type).select(
            col("event_id").alias(f"{event_type}_event_id"),
            "shipment_id",
            time_bucket("time", MAX_TRANSIT_SECONDS).alias("period"),
            col("time").alias(event_type),
            "is_new",
        )

    period_keys = ["shipment_id", "period"]
    num_partitions = get_shuffle_partitions(scans.sparkSession)
    required_salts = least(
        ceil(count("*") / PICKUPS_PER_GROUP), lit(4 * num_partitions)
    )
    hot_keys = (
        select_scans("picked")
        .groupBy(*period_keys)
        .agg(required_salts.alias("groups"))
        .filter("groups > 1")
    )
    hot_keys = materialize(hot_keys)
    num_salts = coalesce("groups", lit(1))

    # From here on, ``is_new`` refers to the delivery: an old pickup matches only new deliveries.
    delivery_flags = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    pickups = (
        attach(select_scans("picked"), hot_keys, period_keys, "left")
        .withColumn("group", pmod(xxhash64("picked_event_id"), num_salts))
        .withColumn("is_new", explode(delivery_flags))
    )
    periods = explode(array("period", col("period") - 1))
    deliveries = attach(
        select_scans("delivered").withColumn("period", periods),
        hot_keys,
        period_keys,
        "left",
    )
    deliveries = deliveries.withColumn(
        "group", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [*period_keys, "group", "is_new"]
    return (
        (
            pickups
            if hot_keys.isEmpty()
            else pickups.repartition(num_partitions, *join_keys)
        )
        .join(deliveries.hint("merge"), join_keys)
        .withColumn("transit_seconds", seconds_between("picked", "delivered"))
        .filter(col("transit_seconds").between(0, MAX_TRANSIT_SECONDS))
        .select(
            "picked_event_id", "delivered_event_id", "shipment_id", "transit_seconds"
        )
    )


def _pair_scans_in_batch(ends: DataFrame, output: Output) -> None:
    ends = materialize(ends)
    shipment_ids = ends.select("shipment_id").distinct()
    state_blocks = TouchedBlocks(output.table("journey_ends"), shipment_ids)
    existing_scans = attach(
        state_blocks.read(ends.schema), shipment_ids, "shipment_id", "left_semi"
    )
    scans = ends.withColumn("is_new", lit(True)).union(
        existing_scans.withColumn("is_new", lit(False))
    )
    TouchedBlocks(output.table("pickup_to_delivery"), shipment_ids).append(
        find_new_transits(scans)
    )
    state_blocks.append(ends)
