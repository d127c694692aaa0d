"""Repair the product catalogue and the inventory that references it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    ln,
    min_by,
    struct,
    trim,
    when,
)

from haulscope.functions.text import ascii_upper
from haulscope.operators.joins import attach
from haulscope.sources.catalog import Source, read_table, read_tables
from haulscope.sources.layouts import replace_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize


def merge_duplicate_skus(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate products by SKU, keeping the oldest and remapping items and inventory to it.

    SKU matching ignores case and surrounding spaces. Publishes ``products``, ``shipment_items``
    and ``inventory``. Returns each merged product with its ``survivor_id`` and remapped row counts.
    """
    products, items, inventory = read_tables(
        spark, source, "products", "shipment_items", "inventory"
    )
    normalized_df = products.withColumn("clean_sku", ascii_upper(trim("sku")))
    sort_key = struct(col("created_at").isNull(), "created_at", "product_id")
    survivors_df = (
        normalized_df.groupBy("clean_sku")
        .agg(
            min_by("product_id", sort_key).alias("survivor_id"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    id_mapping_df = materialize(
        attach(normalized_df, materialize(survivors_df), "clean_sku")
        .filter(col("product_id") != col("survivor_id"))
        .select("product_id", "clean_sku", "survivor_id")
    )

    def remap_product_ids(df: DataFrame) -> DataFrame:
        return (
            attach(df, id_mapping_df, "product_id", "left")
            .withColumn("product_id", coalesce("survivor_id", "product_id"))
            .select(*df.columns)
        )

    # Write products last, so that a failure between the writes leaves no orphaned foreign keys.
    output = Output(spark, output_dir)
    replace_tables(
        output,
        {
            "shipment_items": remap_product_ids(items),
            "inventory": remap_product_ids(inventory),
        },
    )
    output.publish("products", products.join(id_mapping_df, "product_id", "left_anti"))

    report_df = id_mapping_df
    for count_col, df in {"item_rows": items, "inventory_rows": inventory}.items():
        reference_counts_df = df.groupBy("product_id").agg(count("*").alias(count_col))
        report_df = report_df.join(reference_counts_df, "product_id", "left").fillna(
            0, count_col
        )
    return report_df


def fill_product_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return products missing a weight, cost or fragile flag, with values imputed by category.

    Weights and costs vary multiplicatively, so they are imputed with the geometric mean. The
    fragile flag is imputed with the majority value.
    """
    products = read_table(spark, source, "products")
    attributes = ["weight_kg", "unit_cost", "fragile_flag"]
    category_defaults_df = products.groupBy("product_category").agg(
        struct(
            _geometric_mean("weight_kg").alias("weight_kg"),
            _geometric_mean("unit_cost").alias("unit_cost"),
            (avg(col("fragile_flag").cast("int")) > 0.5).alias("fragile_flag"),
        ).alias("typical")
    )
    incomplete_df = products.filter(
        " OR ".join(f"{name} IS NULL" for name in attributes)
    )
    return attach(incomplete_df, category_defaults_df, "product_category").select(
        "product_id",
        *(coalesce(name, f"typical.{name}").alias(name) for name in attributes),
    )


def _geometric_mean(column: str) -> Column:
    """Return the geometric mean of the positive values.

    The result is clamped to their range, since floating-point error could push it just outside.
    """
    positive_value = when(col(column) > 0, col(column).cast("double"))
    return least(
        greatest(exp(avg(ln(positive_value))), F.min(positive_value)),
        F.max(positive_value),
    )


def derive_stock_status() -> Column:
    quantity = col("quantity_on_hand")
    reorder_level = col("reorder_level")
    return (
        when(quantity <= 0, "out_of_stock")
        .when(quantity < reorder_level, "low_stock")
        .when(quantity >= reorder_level, "in_stock")
    )


def recompute_stock_status(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each inventory row's stock status from its quantity, and flag stale stored statuses."""
    derived_status = derive_stock_status()
    return read_table(spark, source, "inventory").select(
        "inventory_id",
        col("stock_status").alias("stored_status"),
        derived_status.alias("derived_status"),
        (
            derived_status.isNotNull() & ~derived_status.eqNullSafe(col("stock_status"))
        ).alias("is_stale"),
    )
