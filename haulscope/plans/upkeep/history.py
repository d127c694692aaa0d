"""Shipment version history with validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from haulscope.operators.joins import attach
from haulscope.operators.latest import last_per_key
from haulscope.operators.ordering import rank_in_group
from haulscope.operators.skew import find_hot_keys
from haulscope.schema import SHIPMENTS
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize


def shipment_version_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ``shipment_history``: each shipment's stored row, then its corrections in time order.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
    unbounded. A shipment's corrections with equal timestamps are deduplicated to the highest id.
    """
    shipments, corrections = read_tables(
        spark, source, "shipments", "shipment_corrections"
    )
    deduplicated_df = last_per_key(
        corrections, ["shipment_id", "changed_at"], ["correction_id"]
    )
    hot_keys = find_hot_keys(corrections, "shipment_id")
    ranked_df = materialize(
        rank_in_group(deduplicated_df, "shipment_id", ["changed_at"], hot_keys)
    )

    # The stored row has rank 0. Joining on rank finds each next version without shuffling all of a
    # shipment's rows into one partition.
    base_versions = shipments.withColumns(
        {"group_rank": lit(0).cast("bigint"), "stored": lit(1)}
    )
    corrected_versions = attach(
        ranked_df, base_versions.select("shipment_id", "stored"), "shipment_id", "left"
    )
    next_versions = ranked_df.selectExpr(
        "shipment_id", "group_rank - 1 AS group_rank", "changed_at AS valid_to"
    )
    history = (
        base_versions.unionByName(corrected_versions, allowMissingColumns=True)
        .join(next_versions, ["shipment_id", "group_rank"], "left")
        .select(
            "shipment_id",
            (col("group_rank") + zeroifnull("stored")).alias("version_no"),
            "correction_id",
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            *SHIPMENTS.columns[1:],
        )
    )
    return Output(spark, output_dir).publish("shipment_history", history)
