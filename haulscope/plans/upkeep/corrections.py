"""Apply the shipment corrections feed, handling late, duplicate and out-of-order records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    last_day,
    lit,
    struct,
    when,
    xxhash64,
)

from haulscope.functions.dates import month_start
from haulscope.operators.latest import last_per_key
from haulscope.operators.summaries import union_all
from haulscope.plans.dashboard.cost import monthly_cost
from haulscope.schema import SHIPMENTS
from haulscope.sources.catalog import Source, read_table, read_tables
from haulscope.sources.integrity import validate_and_replace
from haulscope.sources.layouts import upsert_rows
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

# Sort columns for the versions of a shipment; the latest version sorts last.
VERSION_ORDER = ["changed_at", "correction_id"]
APPLIED_CORRECTIONS_TABLE = "applied_corrections"


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return last_per_key(corrections, ["shipment_id"], VERSION_ORDER)


def upsert_shipment_corrections(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest correction for each shipment and publish ``shipments``.

    Returns the merged rows with their ``outcome``: inserted, updated or unchanged. The latest
    correction for each shipment is stored in ``applied_corrections``, so a stale correction that
    arrives in a later feed has no effect.

    If a correction to be applied has a null required value or a string over its length limit,
    ``IntegrityError`` is raised and both tables are left unchanged.
    """
    feed = read_table(spark, source, "shipment_corrections")
    return apply_corrections(Output(spark, output_dir), source, feed)


def apply_corrections(output: Output, source: Source, feed: DataFrame) -> DataFrame:
    """Like :func:`upsert_shipment_corrections`, but take the feed separately from ``source``."""
    spark = output.spark
    shipments = read_table(spark, source, "shipments")
    folders = {output.path} if isinstance(source, Mapping) else {output.path, source}
    applied_tables = [
        Output(spark, folder).table(APPLIED_CORRECTIONS_TABLE) for folder in folders
    ]
    corrections = union_all(
        [feed, *(table.read() for table in applied_tables if table.exists())]
    )
    latest_df = get_latest_corrections(corrections)
    applied_df = validate_and_replace(
        output.table(APPLIED_CORRECTIONS_TABLE),
        latest_df,
        SHIPMENTS,
        has_unique_keys=True,
    )

    changed_df = materialize(_get_changed_rows(shipments, applied_df))
    upsert_rows(output, source, "shipments", changed_df.drop("outcome"))
    unchanged_df = shipments.join(changed_df, "shipment_id", "left_anti")
    return unchanged_df.withColumn("outcome", lit("unchanged")).unionByName(changed_df)


def _get_changed_rows(shipments: DataFrame, latest_df: DataFrame) -> DataFrame:
    row_struct = struct(*SHIPMENTS.columns)
    stored_row = col("stored")
    outcome = when(stored_row.isNull(), "inserted").when(
        row_struct != stored_row, "updated"
    )
    existing_df = shipments.select("shipment_id", row_struct.alias("stored"))
    return (
        latest_df.join(
            existing_df.join(latest_df, "shipment_id", "left_semi"),
            "shipment_id",
            "left",
        )
        .select(*SHIPMENTS.columns, outcome.alias("outcome"))
        .filter("outcome IS NOT NULL")
    )


def refresh_corrected_cost_months(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``monthly_cost``, recomputing only the months affected by corrections.

    The first run initializes the table from the uncorrected shipments. A month is affected if a
    corrected shipment falls in it or was moved out of it; such months are marked ``refreshed``. The
    table also stores a checksum of each month's shipments, and any month whose checksum has
    changed is recomputed as well.
    """
    columns = ["shipment_id", "shipment_date", "shipment_cost"]
    shipments, corrections = read_tables(
        spark, source, "shipments", "shipment_corrections"
    )
    table = Output(spark, output_dir).table("monthly_cost")
    checksums = _compute_monthly_checksums(shipments)
    if not table.exists():
        initial_stats = _compute_cost_stats(shipments).withColumn(
            "refreshed", lit(False)
        )
        table.replace(initial_stats, checksums=checksums)
    stored_stats = table.read()

    corrected_df = materialize(
        get_latest_corrections(corrections.select(*columns, *VERSION_ORDER))
    )
    superseded_df = shipments.join(corrected_df, "shipment_id", "left_semi")
    # Recompute previously refreshed months too: a newer correction may have moved a shipment out.
    months_df = (
        corrected_df.select("shipment_date")
        .union(superseded_df.select("shipment_date"))
        .select(month_start("shipment_date"), lit(True).alias("touched"))
        .union(stored_stats.filter("refreshed").select("month", lit(False)))
        .groupBy("month")
        .agg(bool_or("touched"))
    )
    # Safe to collect: one row per calendar month. Filtering on literals enables file skipping.
    stale_months = {
        month: False
        for month, _ in checksums.items() ^ table.notes["checksums"].items()
    }
    stale_months |= {
        month.isoformat(): affected for month, affected in months_df.collect()
    }
    if not stale_months:
        return stored_stats

    in_date_range = col("shipment_date").between(
        min(stale_months), last_day(lit(max(stale_months)))
    )
    current_df = (
        shipments.filter(
            in_date_range & month_start("shipment_date").isin(*stale_months)
        )
        .join(corrected_df, "shipment_id", "left_anti")
        .select(*columns)
        .union(corrected_df.select(*columns))
    )
    is_affected = col("month").isin(
        [month for month, affected in stale_months.items() if affected]
    )
    recomputed_stats = _compute_cost_stats(current_df).withColumn(
        "refreshed", is_affected
    )
    unchanged_stats = stored_stats.filter(~col("month").isin(*stale_months))
    return table.replace(
        unchanged_stats.unionByName(recomputed_stats), checksums=checksums
    )


def _compute_monthly_checksums(shipments: DataFrame) -> dict[str, int]:
    checksum = bit_xor(xxhash64("shipment_id", "shipment_cost"))
    return dict(
        shipments.groupBy(month_start("shipment_date").cast("string"))
        .agg(checksum)
        .collect()
    )


def _compute_cost_stats(shipments: DataFrame) -> DataFrame:
    costs = monthly_cost(shipments)
    return costs.select("month", "shipment_count", "total_cost_sum", "median_cost")
