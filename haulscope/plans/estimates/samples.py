"""Random samples of shipments, deterministic for a given input and seed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from haulscope.functions.chance import DEFAULT_SEED, uniform
from haulscope.functions.numbers import to_cents
from haulscope.operators.sampling import weighted_sample_with_replacement
from haulscope.plans.quality.trend import (
    SHIPMENT_DEFECTS,
    defect_rate_aggregates,
    with_defect_flags,
)
from haulscope.sources.catalog import Source, read_table, read_tables

SAMPLE_FRACTION = 0.1


def weighted_shipment_sample(
    spark: SparkSession,
    source: Source,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw an audit sample with replacement, with probability proportional to shipment cost."""
    billed_shipments = (
        read_table(spark, source, "shipments")
        .filter(col("shipment_cost") > 0)
        .select(
            "shipment_id", "shipment_cost", to_cents("shipment_cost").alias("cents")
        )
    )
    return weighted_sample_with_replacement(
        billed_shipments, "shipment_id", "cents", Fraction(str(fraction)), seed
    ).drop("cents")


def sampled_quality_rates(
    spark: SparkSession,
    source: Source,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate four defect rates from a sample of shipments, as a quick check before validation.

    For a given seed, sampling depends only on the shipment id, so shipments, items and events are
    each filtered on read, before any join.
    """
    shipments, items, products, events = read_tables(
        spark, source, "shipments", "shipment_items", "products", "delivery_events"
    )
    is_sampled = uniform("shipment_id", seed, "quality sample") < fraction
    sample_df = with_defect_flags(
        shipments.filter(is_sampled),
        items.filter(is_sampled),
        products,
        events.filter(is_sampled),
    )
    return (
        sample_df.agg(count("*").alias("sample_size"), *defect_rate_aggregates())
        .unpivot("sample_size", SHIPMENT_DEFECTS, "check_name", "estimated_share")
        .withColumn("total_shipments", shipments.agg(count("*")).scalar())
        .select("check_name", "total_shipments", "sample_size", "estimated_share")
    )
