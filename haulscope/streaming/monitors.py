"""Running counts over streams joined to the stored tables.

Joins run inside ``foreachBatch`` rather than on the stream, so hot keys can be salted and the
stored shipments can be pruned to the batch's ID ranges. Each batch's counts are merged into a small
table of totals, which is the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from haulscope.functions.logistics import event_time, is_delay, is_failure
from haulscope.functions.numbers import percent
from haulscope.operators.joins import attach
from haulscope.operators.pruning import build_id_range_filter
from haulscope.plans.items import join_products
from haulscope.plans.quality.validation import ORPHAN_CHECK
from haulscope.plans.routes import with_origin
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output, Table
from haulscope.streaming.runner import StreamJob


def stream_daily_delays(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count scans, delays and failures by event date and origin region in ``daily_delays``."""
    job = StreamJob(spark, "daily_delays", output_dir, every)

    def update_delay_counts(events: DataFrame, output: Output) -> None:
        shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
        origins = with_origin(
            shipments.filter(build_id_range_filter(events, "shipment_id")), warehouses
        )
        scans = events.select(
            "event_id",
            "shipment_id",
            event_time().cast("date").alias("event_date"),
            is_delay().alias("is_delay"),
            is_failure().alias("is_failure"),
        )
        region = coalesce("origin_region", lit("Unknown")).alias("origin_region")
        counts = (
            attach(scans, origins, "shipment_id", "left")
            .groupBy("event_date", region)
            .agg(
                count("*").alias("event_count"),
                count_if("is_delay").alias("delay_count"),
                count_if("is_failure").alias("failed_count"),
            )
            .filter(col("event_date").isNotNull())
        )
        table = output.table("daily_delays")
        table.replace(_merge_counts(table, counts, ["event_date", "origin_region"]))

    job.for_each_batch(job.read(source, "delivery_events"), update_delay_counts)
    return job.result(
        "daily_delays",
        "event_date date, origin_region string, event_count long, delay_count long, "
        "failed_count long",
    )


def stream_orphan_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the orphan-product check for each origin warehouse in ``orphan_monitor``.

    Line items with no matching shipment are grouped under a null origin.
    """
    job = StreamJob(spark, "orphan_monitor", output_dir, every)

    def update_orphan_counts(items: DataFrame, output: Output) -> None:
        shipments, products = read_tables(spark, source, "shipments", "products")
        counts = (
            join_products(items, products)
            .groupBy("shipment_id")
            .agg(
                count("*").alias("total_items"),
                count_if("is_orphan").alias("orphaned_count"),
            )
            .join(
                shipments.filter(build_id_range_filter(items, "shipment_id")),
                "shipment_id",
                "left",
            )
            .select("origin_warehouse_id", "total_items", "orphaned_count")
        )
        table = output.table("orphan_monitor")
        table.replace(
            _merge_counts(table, counts, ["origin_warehouse_id"])
            .withColumn(
                "orphaned_pct", percent(col("orphaned_count"), col("total_items"))
            )
            .withColumn(
                "passed", col("orphaned_pct").between(ORPHAN_CHECK.lo, ORPHAN_CHECK.hi)
            )
        )

    job.for_each_batch(job.read(source, "shipment_items"), update_orphan_counts)
    return job.result(
        "orphan_monitor",
        "origin_warehouse_id long, total_items long, orphaned_count long, orphaned_pct double, "
        "passed boolean",
    )


def _merge_counts(table: Table, counts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the table's totals plus ``counts``, summing every non-key column per group."""
    if table.exists():
        counts = counts.unionByName(table.read().select(*counts.columns))
    sums = [
        F.sum(name).alias(name) for name in counts.columns if name not in group_keys
    ]
    return counts.groupBy(*group_keys).agg(*sums)
