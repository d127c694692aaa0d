"""Fact tables bucketed by shipment: shuffled once on write so that later joins avoid a shuffle.

The output directory can be used like any other source. Jobs that join or group shipments, order
links, items and delivery events by ``shipment_id`` then run bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, lit, struct, to_json

from haulscope.functions.logistics import event_time
from haulscope.operators.joins import attach
from haulscope.operators.ordering import rank_in_group
from haulscope.operators.skew import apply_with_skew_handling, find_hot_keys
from haulscope.operators.summaries import union_all
from haulscope.plans.storage.masters import publish_facts
from haulscope.schema import FACT_TABLES, SHIPMENT_DETAILS
from haulscope.session import run_concurrently, stored_bytes
from haulscope.sources.buckets import BucketSpec
from haulscope.sources.catalog import Source, read_table
from haulscope.sources.layouts import BucketedTable
from haulscope.sources.published import Manifest, Output, Table

BUCKET_KEY = "shipment_id"
BUCKETED_TABLES = ("shipments", *SHIPMENT_DETAILS)

BYTES_PER_BUCKET = 256 * 1024**2
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

FactTables = Mapping[str, DataFrame]


def store_and_trace_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Write the five fact tables as bucketed tables and build every order's timeline from them.

    Orders are bucketed by ``order_id`` and the other four tables by ``shipment_id``. By default
    the number of ``buckets`` scales with the size of the largest table. See :func:`trace_orders`.
    """
    facts = {name: read_table(spark, source, name) for name in FACT_TABLES}
    output = Output(spark, output_dir)
    num_buckets = buckets or _choose_bucket_count(facts)

    def stage_table(name: str) -> Manifest:
        bucket_spec = BucketSpec(
            BUCKET_KEY if name in BUCKETED_TABLES else "order_id", num_buckets
        )
        table = BucketedTable(output, name, bucket_spec)
        return table.draft(table.dealt(facts[name]))

    publish_facts(output, source, stage_table)
    return trace_orders(spark, output.path)


def trace_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's ordered, shipped and scanned milestones from the bucketed fact tables.

    Order links are deduplicated and unknown shipments are dropped. A shared shipment appears under
    each of its orders. ``step_no`` follows the recorded timestamps, with unparseable ones last,
    even if the resulting sequence is impossible.
    """
    orders = read_table(spark, source, "customer_orders")
    order_milestones = _select_milestones(
        orders, "ordered", col("order_date"), "order_status"
    )
    milestones = order_milestones.union(_read_journeys(spark, source))
    sort_order = [asc_nulls_last("happened_at"), BUCKET_KEY, "event_id"]
    hot_keys = find_hot_keys(milestones, "order_id")

    # Links may reference unknown orders. Drop those here, where rows are already partitioned by
    # order_id, to avoid an extra shuffle.
    def rank_unskewed(rows: DataFrame) -> DataFrame:
        is_known = bool_or(col("milestone") == "ordered").over(
            Window.partitionBy("order_id")
        )
        ranked = rank_in_group(rows, "order_id", sort_order, []).withColumn(
            "is_known", is_known
        )
        return ranked.filter("is_known").drop("is_known")

    def rank_skewed(rows: DataFrame) -> DataFrame:
        known_ids = [
            order.order_id
            for order in orders.filter(col("order_id").isin(hot_keys)).collect()
        ]
        return rank_in_group(
            rows.filter(col("order_id").isin(known_ids)),
            "order_id",
            sort_order,
            known_ids,
        )

    steps = apply_with_skew_handling(
        milestones, "order_id", hot_keys, rank_unskewed, rank_skewed
    )
    return steps.select(
        "order_id", col("group_rank").alias("step_no"), *milestones.columns[1:]
    )


def get_shipment_records(
    spark: SparkSession, source: Source, shipment_id: int
) -> FactTables:
    """Return a shipment's row, links, items and events by table name; each reads one bucket."""
    matches_shipment = col(BUCKET_KEY) == shipment_id
    return {
        name: read_table(spark, source, name).filter(matches_shipment)
        for name in BUCKETED_TABLES
    }


def look_up_shipment(
    spark: SparkSession, source: Source, *, shipment_id: int
) -> DataFrame:
    """Return all stored records for a shipment, one JSON record per row."""
    return union_all(
        df.select(lit(name).alias("table_name"), to_json(struct("*")).alias("record"))
        for name, df in get_shipment_records(spark, source, shipment_id).items()
    )


def _choose_bucket_count(facts: FactTables) -> int:
    """Choose a power of two, so Spark can still use bucketed joins across different-size stores."""
    sizes = [size for size in map(stored_bytes, facts.values()) if size < 2**62]
    required_buckets = 1 << (max(sizes, default=0) // BYTES_PER_BUCKET).bit_length()
    return min(max(required_buckets, MIN_BUCKETS), MAX_BUCKETS)


def _read_journeys(spark: SparkSession, store: str) -> DataFrame:
    """Return the milestones of shipments linked to orders.

    Each task reads a whole bucket, so a heavily skewed shipment would overload it. Hot shipments
    are excluded from the bucketed joins, read in parallel from the same files, and salted.
    """
    bucketed = {name: read_table(spark, store, name) for name in BUCKETED_TABLES}
    unbucketed = {
        name: Table(spark, f"{store}/{name}").read() for name in BUCKETED_TABLES
    }
    hot_key_lists = run_concurrently(
        spark,
        lambda name: find_hot_keys(unbucketed[name], BUCKET_KEY),
        SHIPMENT_DETAILS,
    )
    hot_keys_by_table = dict(zip(SHIPMENT_DETAILS, hot_key_lists))
    if not any(hot_key_lists):
        return _build_journeys(bucketed, _join, _join)

    def join_events_salted(
        linked_shipments: DataFrame, events: DataFrame, key: str
    ) -> DataFrame:
        """Join to events, salting the skewed side; either side may have many rows per shipment."""
        return apply_with_skew_handling(
            events,
            key,
            hot_keys_by_table["delivery_events"],
            ordinary=lambda unskewed_events: attach(
                linked_shipments, unskewed_events, key
            ),
            spread=lambda skewed_events: attach(skewed_events, linked_shipments, key),
        )

    is_hot = col(BUCKET_KEY).isin(*set().union(*hot_key_lists))
    unskewed = {name: df.filter(~is_hot) for name, df in bucketed.items()}
    skewed = {name: df.filter(is_hot) for name, df in unbucketed.items()}
    return _build_journeys(unskewed, _join, _join).union(
        _build_journeys(skewed, attach, join_events_salted)
    )


def _build_journeys(
    facts: FactTables, join_many_to_one: Callable, join_events: Callable
) -> DataFrame:
    links = facts["order_shipments"].select(BUCKET_KEY, "order_id").distinct()
    linked_shipments = join_many_to_one(links, facts["shipments"], BUCKET_KEY)
    units = (
        facts["shipment_items"]
        .groupBy(BUCKET_KEY)
        .agg(F.sum("quantity").alias("units"))
    )
    shipments_with_units = join_many_to_one(
        linked_shipments, units, BUCKET_KEY, "left"
    ).fillna({"units": 0})
    events = join_events(
        linked_shipments.select(BUCKET_KEY, "order_id"),
        facts["delivery_events"],
        BUCKET_KEY,
    )
    return _select_milestones(
        shipments_with_units, "shipped", col("shipment_date"), "carrier"
    ).union(_select_milestones(events, "scanned", event_time(), "event_type"))


def _join(
    rows: DataFrame, others: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return rows.join(others, key, how)


def _select_milestones(
    rows: DataFrame, milestone: str, timestamp: Column, detail_column: str
) -> DataFrame:
    def column_or_null(column: str) -> Column:
        return (
            col(column)
            if column in rows.columns
            else lit(None).cast("bigint").alias(column)
        )

    return rows.select(
        "order_id",
        lit(milestone).alias("milestone"),
        timestamp.cast("timestamp_ntz").alias("happened_at"),
        column_or_null(BUCKET_KEY),
        column_or_null("event_id"),
        col(detail_column).alias("detail"),
        column_or_null("units"),
    )
