"""Group records into connected components by their shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    to_json,
    when,
    zeroifnull,
)

from haulscope.functions.text import normalize_text
from haulscope.operators.components import (
    compute_anchors,
    connected_components,
    build_anchor_edges,
)
from haulscope.operators.joins import attach
from haulscope.sources.catalog import Source, read_table, read_tables
from haulscope.sources.scratch import materialize


def order_shipment_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders connected by split or shared shipments, since they must be settled together.

    Returns one row per linked order, with its group's minimum order id and the group's size.
    """
    links = read_table(spark, source, "order_shipments")
    anchors = materialize(compute_anchors(links, "order_id", "shipment_id"))
    components = connected_components(
        build_anchor_edges(links, anchors, "order_id", "shipment_id")
    )

    # Attribute each shipment to its anchor order only, to avoid double counting within a group.
    shipment_counts = materialize(
        links.select(col("order_id").alias("node"), lit(0).alias("tally"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy("node")
        .agg(F.sum("tally").alias("tally"))
    )
    return shipment_counts.join(
        _compute_component_stats(components, shipment_counts), "node", "left"
    ).select(
        col("node").alias("order_id"),
        coalesce("lowest", "node").alias("group_id"),
        coalesce("members", lit(1)).alias("group_orders"),
        coalesce("group_tally", "tally").alias("group_shipments"),
    )


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate customer accounts and count the orders in each cluster.

    Accounts match on email address, or on name, country and city. Matching is transitive.
    """
    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    email = array(normalize_text("email"))
    address = array("customer_name", "country", "city")
    email_key = when(col("email").contains("@"), to_json(email))
    address_key = when(col("city").isNotNull(), to_json(address))
    match_keys = customers.select(
        "customer_id", explode(array(email_key, address_key)).alias("identity")
    ).filter(col("identity").isNotNull())
    anchors = materialize(
        compute_anchors(match_keys, "customer_id", "identity").filter("shared")
    )
    components = connected_components(
        build_anchor_edges(match_keys, anchors, "customer_id", "identity")
    )
    order_counts = orders.groupBy("customer_id").count().toDF("node", "tally")
    return _compute_component_stats(components, order_counts).toDF(
        "customer_id", "cluster_id", "cluster_size", "cluster_orders"
    )


def _compute_component_stats(
    components: DataFrame, node_counts: DataFrame
) -> DataFrame:
    """Return each ``node`` with its component's ``lowest`` node, ``members`` and ``group_tally``."""
    stats = (
        components.join(node_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("lowest"),
            count("*").alias("members"),
            zeroifnull(F.sum("tally")).alias("group_tally"),
        )
    )
    return attach(components, materialize(stats), "component").drop("component")
