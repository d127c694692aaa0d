"""Incrementally update the on-time rate as corrections revise, add and move shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from haulscope.functions.dates import month_start
from haulscope.functions.numbers import percent
from haulscope.plans.dashboard.delivery import get_promised_deliveries
from haulscope.plans.upkeep.corrections import VERSION_ORDER, get_latest_corrections
from haulscope.schema import SHIPMENT_CORRECTIONS
from haulscope.sources.catalog import Source, read_table
from haulscope.sources.integrity import (
    RowRuleValidator,
    broken_rules,
    build_violation_conditions,
)
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize
from haulscope.streaming.blocks import TouchedBlocks
from haulscope.streaming.runner import StreamJob

CURRENT = "current_shipments"
MONTHLY = "on_time_rate"
REFUSED = "refused_corrections"
COUNT_COLUMNS = ["total_delivered", "on_time"]


def stream_on_time_rate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert corrections into ``current_shipments`` and update the monthly ``on_time_rate``.

    Both tables are initialized from the stored shipments. Each batch then subtracts the counts of
    replaced versions and adds those of the new ones. Corrections older than the stored version are
    ignored. Those with a null required value or an overlong string are quarantined in
    ``refused_corrections`` without failing the stream.
    """
    job = StreamJob(spark, "on_time_rate", output_dir, every)
    shipments = read_table(spark, source, "shipments")
    null_version_cols = {
        n: lit(None).cast(SHIPMENT_CORRECTIONS.field(n).type) for n in VERSION_ORDER
    }
    current_table = job.output.table(CURRENT)
    monthly_table = job.output.table(MONTHLY)
    if not current_table.exists():
        initial_df = shipments.withColumns(null_version_cols).select(
            *SHIPMENT_CORRECTIONS.columns
        )
        TouchedBlocks(current_table, shipments.select("shipment_id")).replace(
            initial_df
        )
    if not monthly_table.exists():
        monthly_table.replace(
            _compute_monthly_rates(_compute_count_deltas(shipments, 1))
        )
    job.for_each_batch(job.read(source, "shipment_corrections"), _apply_corrections)
    return job.output.table(MONTHLY).read()


def _validate_corrections(batch: DataFrame, output: Output) -> DataFrame:
    validator = RowRuleValidator(batch, SHIPMENT_CORRECTIONS)
    corrections = materialize(validator.rows)
    if not validator.violations():
        return corrections
    validated_df = corrections.withColumn(
        "broken_rules", broken_rules(build_violation_conditions(SHIPMENT_CORRECTIONS))
    )
    is_valid = size("broken_rules") == 0
    output.table(REFUSED).append_partitions(validated_df.filter(~is_valid), lit(0))
    return validated_df.filter(is_valid).drop("broken_rules")


def _apply_corrections(batch: DataFrame, output: Output) -> None:
    corrections = _validate_corrections(batch, output)
    current_blocks = TouchedBlocks(
        output.table(CURRENT), corrections.select("shipment_id")
    )
    monthly_table = output.table(MONTHLY)
    row_struct = struct(*SHIPMENT_CORRECTIONS.columns)
    incoming_df = get_latest_corrections(corrections).select(
        "shipment_id", row_struct.alias("new")
    )
    existing_df = current_blocks.read(SHIPMENT_CORRECTIONS.struct)
    joined_df = incoming_df.join(
        existing_df.select("shipment_id", row_struct.alias("old")),
        "shipment_id",
        "left",
    )
    # Nulls sort first in a struct, so any correction is newer than an uncorrected or missing row.
    changes_df = materialize(
        joined_df.filter(_version_struct("new") > _version_struct("old"))
    )
    new_versions = changes_df.select("new.*")
    old_versions = changes_df.select("old.*")
    counts = (
        monthly_table.read()
        .select("month", *COUNT_COLUMNS)
        .union(_compute_count_deltas(new_versions, 1))
        .union(_compute_count_deltas(old_versions, -1))
    )
    current_blocks.upsert(new_versions, new_versions.select("shipment_id"))
    monthly_table.replace(_compute_monthly_rates(counts))


def _version_struct(struct_name: str) -> Column:
    return struct(*(f"{struct_name}.{name}" for name in VERSION_ORDER))


def _compute_count_deltas(shipments: DataFrame, sign: int) -> DataFrame:
    return get_promised_deliveries(shipments).select(
        month_start("shipment_date"),
        lit(sign).alias("total_delivered"),
        when(col("is_late"), 0).otherwise(sign).alias("on_time"),
    )


def _compute_monthly_rates(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .filter(col("total_delivered") > 0)
        .withColumn("on_time_pct", percent(col("on_time"), col("total_delivered")))
    )
