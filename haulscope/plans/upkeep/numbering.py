"""Jobs that rely on global row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    date_add,
    datediff,
    lit,
)

from haulscope.operators.joins import anti_join
from haulscope.operators.ordering import add_row_numbers, rank_in_group
from haulscope.operators.skew import find_hot_keys
from haulscope.session import run_concurrently
from haulscope.sources.catalog import Source, read_table, read_tables
from haulscope.sources.layouts import open_table_with_layout
from haulscope.sources.published import Output


def renumber_events(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ``delivery_events`` with consecutive ids, ordered by shipment and event timestamp.

    Returns the old-to-new id mapping, with each event's step number within its shipment.
    """
    events = read_table(spark, source, "delivery_events")
    sort_cols = ["shipment_id", asc_nulls_last("event_timestamp"), "event_id"]
    numbered_df = add_row_numbers(events, sort_cols).rows.withColumnRenamed(
        "position", "new_event_id"
    )
    renumbered_df = numbered_df.withColumn("event_id", col("new_event_id")).drop(
        "new_event_id"
    )
    open_table_with_layout(Output(spark, output_dir), "delivery_events").replace(
        renumbered_df
    )
    id_mapping = numbered_df.select("event_id", "shipment_id", "new_event_id")
    ranked_df = rank_in_group(
        id_mapping,
        "shipment_id",
        ["new_event_id"],
        find_hot_keys(events, "shipment_id"),
    )
    return ranked_df.select(*id_mapping.columns, col("group_rank").alias("step_no"))


def link_orders_to_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a shipment for each shipped or delivered order that has none.

    Unlinked orders and unlinked shipments are each sorted by date, and the orders are distributed
    evenly across the shipments. The proposed fulfillment date is the midpoint of the two dates.
    """
    orders, shipments, links = read_tables(
        spark, source, "customer_orders", "shipments", "order_shipments"
    )
    shipped_orders = orders.filter(col("order_status").isin("delivered", "shipped"))
    unlinked_orders, unlinked_shipments = run_concurrently(
        spark,
        lambda df: add_row_numbers(df, df.columns),
        [
            anti_join(shipped_orders, links, "order_id").select(
                "order_date", "order_id"
            ),
            anti_join(shipments, links, "shipment_id").select(
                "shipment_date", "shipment_id"
            ),
        ],
    )
    # Cast to decimal because the product of two row counts can overflow a bigint.
    scaled_position = (col("position") - 1).cast("decimal(19,0)") * (
        unlinked_shipments.count - 1
    )
    shipment_position = (
        call_function("div", scaled_position, lit(max(1, unlinked_orders.count - 1)))
        + 1
    )
    days_to_midpoint = (datediff("shipment_date", "order_date") / 2).cast("int")
    return (
        unlinked_orders.rows.withColumn("position", shipment_position)
        .join(unlinked_shipments.rows, "position")
        .select(
            "order_id",
            "shipment_id",
            "order_date",
            "shipment_date",
            date_add("order_date", days_to_midpoint).alias("fulfillment_date"),
        )
    )
