"""Backfill and clean the shipments table using data from related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull

from haulscope.functions.logistics import actual_date, is_terminal_event, event_time
from haulscope.functions.text import canonicalize
from haulscope.operators.latest import last_per_key
from haulscope.plans.items import compute_item_weights
from haulscope.plans.routes import is_route_known, with_route
from haulscope.schema import SHIPMENTS, SHIPMENT_STATUSES
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.layouts import open_table_with_layout
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

CLEAN_COLUMNS = (
    "shipment_id",
    "origin_warehouse_id",
    "dest_warehouse_id",
    "shipment_date",
    "carrier",
    "estimated_delivery",
    "actual_date",
    "status",
    "total_weight",
    "freight_cost",
)


def backfill_shipment_weights(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ``shipments`` with weights recomputed from items, and return the old and new weights.

    Items without a product weight count as zero. The weight is null if the shipment has no items
    or the total overflows the column type.
    """
    shipments, items, products = read_tables(
        spark, source, "shipments", "shipment_items", "products"
    )
    weight = zeroifnull("item_weight").try_cast(SHIPMENTS.field("total_weight").type)
    weights = compute_item_weights(items, products, "left").withColumn(
        "total_weight", weight
    )
    original_df = shipments.withColumnRenamed("total_weight", "old_weight")
    backfilled_df = materialize(
        original_df.join(weights.drop("item_weight"), "shipment_id", "left")
    )
    open_table_with_layout(Output(spark, output_dir), "shipments").replace(
        backfilled_df.select(*SHIPMENTS.columns)
    )
    return backfilled_df.select("shipment_id", "old_weight", "total_weight")


def merge_tracking_status(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Close open shipments whose latest event is delivered or failed, and return the updates.

    Publishes the full ``shipments`` table. A delivered event also sets ``actual_delivery`` to the
    event date.
    """
    shipments, events = read_tables(spark, source, "shipments", "delivery_events")
    status = col("shipment_status")
    parsed_events = events.select(
        "shipment_id", "event_id", "event_type", event_time().alias("time")
    )
    terminal_events = last_per_key(
        parsed_events, ["shipment_id"], ["time", "event_id"]
    ).filter(col("time").isNotNull() & is_terminal_event())
    delivery_date = when(
        col("event_type") == "delivered", col("time").cast("date").cast("string")
    )
    updates = materialize(
        shipments.filter(status.isNull() | (status == "in_transit"))
        .join(terminal_events, "shipment_id")
        .select(
            "shipment_id",
            "event_id",
            status.alias("old_status"),
            col("event_type").alias("shipment_status"),
            coalesce(delivery_date, "actual_delivery").alias("actual_delivery"),
        )
    )

    update_cols = ["shipment_status", "actual_delivery"]
    new_values = updates.select("shipment_id", struct(*update_cols).alias("new"))
    merged_df = (
        shipments.join(new_values, "shipment_id", "left")
        .withColumns({name: coalesce(f"new.{name}", name) for name in update_cols})
        .drop("new")
    )
    open_table_with_layout(Output(spark, output_dir), "shipments").replace(merged_df)
    return updates


def clean_shipments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Normalize dates, statuses and costs, and quarantine rows with invalid warehouses or dates.

    Publishes ``clean_shipments`` and ``quarantined_shipments``, which keeps the original columns.
    Returns the shipments from both tables, with ``problem`` null for clean rows.
    """
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    delivery_date = col("actual_date")
    quarantine_reason = (
        when(~is_route_known(), "unknown_warehouse")
        .when(
            (col("actual_delivery") != "") & delivery_date.isNull(), "unreadable_date"
        )
        .when(delivery_date < col("shipment_date"), "impossible_date")
    )
    flagged_df = with_route(
        _normalize_columns(shipments), warehouses, "left"
    ).withColumn("problem", quarantine_reason)
    is_clean = col("problem").isNull()
    clean_df, quarantined_df = (
        Output(spark, output_dir)
        .publish_all(
            {
                "clean_shipments": flagged_df.filter(is_clean).select(*CLEAN_COLUMNS),
                "quarantined_shipments": flagged_df.filter(~is_clean).select(
                    *SHIPMENTS.columns, "problem"
                ),
            }
        )
        .values()
    )
    return clean_df.unionByName(
        _normalize_columns(quarantined_df), allowMissingColumns=True
    ).select("shipment_id", "actual_date", "status", "freight_cost", "problem")


def _normalize_columns(shipments: DataFrame) -> DataFrame:
    return shipments.withColumns(
        {
            "actual_date": actual_date(),
            "status": canonicalize("shipment_status", SHIPMENT_STATUSES),
            "freight_cost": coalesce("shipment_cost", "cost_amount", "total_cost"),
        }
    )
