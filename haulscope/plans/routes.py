"""Join origin and destination warehouse attributes to shipments or lane-level aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from haulscope.functions.logistics import is_true
from haulscope.operators.joins import broadcast_if_small


def with_origin(df: DataFrame, warehouses: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``origin_country``, ``origin_region`` and ``origin_type``."""
    return _join_warehouse(df, warehouses, "origin", how)


def with_route(df: DataFrame, warehouses: DataFrame, how: str = "inner") -> DataFrame:
    """Add the country, region and type of the origin and destination, plus ``route_type``.

    An inner join keeps only ``Domestic`` and ``Cross-Border`` routes between known warehouses. A
    left join also keeps ``Direct`` routes, which go straight to the customer, and ``Unknown`` ones.
    """
    joined_df = _join_warehouse(
        with_origin(df, warehouses, how), warehouses, "dest", how
    )
    route_type = (
        when(col("dest_warehouse_id").isNull(), "Direct")
        .when(col("origin_country") == col("dest_country"), "Domestic")
        .when(is_cross_border(), "Cross-Border")
        .otherwise("Unknown")
    )
    return joined_df.withColumn("route_type", route_type)


def is_cross_border() -> Column:
    """Return true only if the origin and destination countries are both non-null and differ."""
    return is_true(col("origin_country") != col("dest_country"))


def is_route_known() -> Column:
    """Return true if the origin is known and the destination is either known or not set."""
    is_dest_valid = col("dest_warehouse_id").isNull() | col("dest_country").isNotNull()
    return col("origin_country").isNotNull() & is_dest_valid


def _join_warehouse(
    df: DataFrame, warehouses: DataFrame, prefix: str, how: str
) -> DataFrame:
    warehouse_lookup = broadcast_if_small(warehouses).selectExpr(
        f"warehouse_id AS {prefix}_warehouse_id",
        f"country AS {prefix}_country",
        f"region AS {prefix}_region",
        f"warehouse_type AS {prefix}_type",
    )
    return df.join(warehouse_lookup, f"{prefix}_warehouse_id", how)
