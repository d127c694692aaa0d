"""Alerts for in-progress shipments with no scans for more than a week.

Scans are aggregated to the first and last scan time per shipment and week. A gap of more than a
week cannot fall within a single week, so no stall is missed, and state is limited to one row per
shipment and week regardless of scan volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lead, lit, make_dt_interval

from haulscope.functions.dates import time_bucket
from haulscope.functions.logistics import is_terminal_event, event_time
from haulscope.sources.catalog import Source
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize
from haulscope.streaming.blocks import TouchedBlocks
from haulscope.streaming.runner import StreamJob

STALL_THRESHOLD_SECONDS = 168 * 3600


def stream_stalled_shipments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record in ``stall_alerts`` each scan gap of over a week before a shipment's terminal event.

    An open gap has a null ``resumed_at`` and is measured against the latest scan across all
    shipments. An alert is retracted when a late-arriving scan falls within its gap or shows that
    the shipment had already ended.
    """
    job = StreamJob(spark, "stalled_shipments", output_dir, every)
    job.for_each_batch(job.read(source, "delivery_events"), _update_alerts)
    return job.result(
        "stall_alerts",
        "shipment_id long, silent_since timestamp_ntz, resumed_at timestamp_ntz",
    )


def _update_alerts(events: DataFrame, output: Output) -> None:
    """Re-evaluate the shipments in this batch and the open gaps still below the stall threshold.

    These pending gaps all began within the last week, so their table does not grow with history.
    """
    history_table, alerts_table, pending_table = map(
        output.table, ["scan_weeks", "stall_alerts", "short_silences"]
    )
    scans = events.withColumn("first_scan", event_time()).withColumns(
        {"last_scan": col("first_scan"), "ends": is_terminal_event()}
    )
    new_spans = materialize(
        _merge_spans_by_week(scans).filter(col("last_scan").isNotNull())
    )
    (batch_max_time,) = new_spans.agg(F.max("last_scan").cast("string")).first()
    if batch_max_time is None:
        return
    max_event_time = max(
        batch_max_time, alerts_table.notes.get("clock", batch_max_time)
    )

    shipment_ids = new_spans.select("shipment_id")
    history_blocks = TouchedBlocks(history_table, shipment_ids)
    history_blocks.replace(
        _merge_spans_by_week(history_blocks.read(new_spans.schema).union(new_spans))
    )
    gaps = _find_scan_gaps(
        history_blocks.read(new_spans.schema).join(
            shipment_ids, "shipment_id", "left_semi"
        )
    )
    if pending_table.exists():
        gaps = gaps.union(
            pending_table.read().join(shipment_ids, "shipment_id", "left_anti")
        )
    is_stalled = col("silent_since") < _stall_cutoff(
        coalesce("resumed_at", _timestamp_literal(max_event_time))
    )
    gaps = materialize(gaps.filter(is_stalled | col("resumed_at").isNull()))

    pending_table.replace(gaps.filter(~is_stalled))
    alerts = gaps.filter(is_stalled)
    alert_blocks = TouchedBlocks(
        alerts_table, shipment_ids.union(alerts.select("shipment_id"))
    )
    alert_blocks.upsert(alerts, shipment_ids, clock=max_event_time)


def _merge_spans_by_week(spans: DataFrame) -> DataFrame:
    week = time_bucket("first_scan", STALL_THRESHOLD_SECONDS).alias("week")
    merged_df = spans.groupBy("shipment_id", week).agg(
        F.min("first_scan").alias("first_scan"),
        F.max("last_scan").alias("last_scan"),
        bool_or("ends").alias("ends"),
    )
    return merged_df.drop("week")


def _find_scan_gaps(spans: DataFrame) -> DataFrame:
    """Return the gap after each span until a shipment ends. Open gaps have null ``resumed_at``."""
    shipment_window = Window.partitionBy("shipment_id").orderBy("first_scan")
    gaps = spans.select(
        "shipment_id",
        col("last_scan").alias("silent_since"),
        lead("first_scan").over(shipment_window).alias("resumed_at"),
        F.max("ends").over(shipment_window).alias("has_ended"),
    )
    return gaps.filter(~col("has_ended")).drop("has_ended")


def _stall_cutoff(reference_time: Column) -> Column:
    return reference_time - make_dt_interval(secs=lit(STALL_THRESHOLD_SECONDS))


def _timestamp_literal(timestamp: str) -> Column:
    return lit(timestamp).cast("timestamp_ntz")
