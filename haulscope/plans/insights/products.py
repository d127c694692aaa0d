"""Product ABC classification, market basket analysis and attribute profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, exp, lit, ln, stddev_pop, when

from haulscope.functions.numbers import amount_or_zero, ratio
from haulscope.operators.joins import attach
from haulscope.operators.ordering import running_total
from haulscope.operators.pairs import find_frequent_pairs
from haulscope.sources.catalog import Source, read_table, read_tables

# Upper bounds of classes A and B, as cumulative percentages of total shipped value.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

MIN_SHARED_SHIPMENTS = 5


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank and classify products by cumulative shipped value: A up to 80%, B up to 95%, then C."""
    products, items = read_tables(spark, source, "products", "shipment_items")
    shipped_items = items.filter(col("quantity") > 0)
    product_units = shipped_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    value = when(col("unit_cost") > 0, col("unit_cost") * col("units"))
    product_values = products.join(product_units, "product_id", "left").select(
        "product_id", amount_or_zero(value).alias("shipped_value")
    )
    ranked = running_total(
        product_values, [desc("shipped_value"), "product_id"], "shipped_value"
    )
    total = lit(ranked.total)
    preceding_value_x100 = (col("running_total") - col("shipped_value")) * 100
    return ranked.rows.select(
        "product_id",
        "shipped_value",
        col("position").alias("value_rank"),
        ratio(col("running_total"), total).alias("cumulative_share"),
        when(preceding_value_x100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_value_x100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def co_shipped_product_pairs(
    spark: SparkSession, source: Source, min_shipments: int = MIN_SHARED_SHIPMENTS
) -> DataFrame:
    """Find product pairs that frequently ship together, as candidates for adjacent storage.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    items, products = read_tables(spark, source, "shipment_items", "products")
    valid_items = attach(
        items.filter(col("quantity") > 0), products, "product_id", "left_semi"
    )
    basket_items = valid_items.selectExpr("shipment_id AS basket", "product_id AS item")
    pairs, num_baskets = find_frequent_pairs(basket_items, min_shipments)
    marginal_product = col("count_a").cast("double") * col("count_b")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "pair_count",
        "count_a",
        "count_b",
        (col("pair_count").cast("double") * num_baskets / marginal_product).alias(
            "lift"
        ),
    )


def category_attribute_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Fit log-normal distributions to weight and cost per category, and report their ranges.

    ``typical`` is the geometric mean and ``spread`` the geometric standard deviation. Half of a
    category's positive values should fall below ``typical``, and about two thirds within a factor
    of ``spread`` of it. This helps detect data entry errors in the catalogue.
    """
    value = col("value").cast("double")
    return (
        read_table(spark, source, "products")
        .unpivot("product_category", ["weight_kg", "unit_cost"], "attribute", "value")
        .filter(col("value") > 0)
        .groupBy("product_category", "attribute")
        .agg(
            count("*").alias("products"),
            exp(avg(ln(value))).alias("typical"),
            exp(stddev_pop(ln(value))).alias("spread"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
