"""Shortest paths and reachability over the lanes between warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulscope.functions.logistics import actual_date, is_damaged
from haulscope.operators.joins import attach
from haulscope.operators.latest import first_per_key
from haulscope.operators.paths import find_earliest_arrivals, find_shortest_routes
from haulscope.operators.percentiles import describe
from haulscope.plans.dashboard.delivery import get_completed_deliveries
from haulscope.plans.routes import with_route
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.scratch import materialize


def fastest_warehouse_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fastest route between each pair of warehouses over lanes with completed deliveries.

    A lane's cost is its median delivery time. Compare ``route_days`` with ``direct_days`` for the
    time saved by a multi-leg route.
    """
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    transfers = (
        with_route(get_completed_deliveries(shipments), warehouses)
        .selectExpr(
            "origin_warehouse_id AS start", "dest_warehouse_id AS `end`", "actual_days"
        )
        .filter(col("start") != col("end"))
    )
    # The median of integer days is a multiple of 0.5, so sums of these doubles are exact.
    lanes = materialize(
        describe(transfers, ["start", "end"], "actual_days", {"cost": 0.5}).select(
            "start", "end", col("cost").cast("double")
        )
    )
    return (
        find_shortest_routes(lanes)
        .join(lanes.withColumnRenamed("cost", "direct_days"), ["start", "end"], "left")
        .toDF(
            "from_warehouse_id", "to_warehouse_id", "route_days", "legs", "direct_days"
        )
    )


def damaged_product_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Find the warehouses reachable from the origin of each product's first damaged shipment.

    Paths follow only shipments of that product that depart on or after the stock's arrival date.
    """
    items, shipments, products = read_tables(
        spark, source, "shipment_items", "shipments", "products"
    )
    legs = shipments.select(
        "shipment_id",
        col("origin_warehouse_id").alias("place"),
        col("shipment_date").alias("leaves"),
        col("dest_warehouse_id").alias("next_place"),
        actual_date().alias("arrives"),
    )
    items = items.withColumnRenamed("product_id", "subject")
    damaged_items = attach(
        items.filter(is_damaged()), legs, "shipment_id", like=items
    ).select("subject", "place", "leaves", "shipment_id")
    origins = materialize(
        first_per_key(damaged_items, ["subject"], ["leaves", "shipment_id"])
        .join(products, col("subject") == col("product_id"), "left_semi")
        .select("subject", "place", col("leaves").alias("since"))
    )
    traced_items = attach(items, origins, "subject", "left_semi")
    item_legs = attach(traced_items, legs, "shipment_id", like=items)
    edges = item_legs.filter(
        col("next_place").isNotNull() & (col("arrives") >= col("leaves"))
    )
    return (
        find_earliest_arrivals(origins, edges)
        .join(
            origins.withColumnRenamed("since", "first_damage"),
            ["subject", "place"],
            "left",
        )
        .select("subject", "place", "since", col("first_damage").isNotNull())
        .toDF("product_id", "warehouse_id", "exposed_from", "is_source")
    )
