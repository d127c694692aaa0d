"""Validated writes of external rows: a batch is written in full or rejected on any violation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    exists,
    lit,
    size,
    zeroifnull,
)

from haulscope.functions.numbers import amount_or_zero
from haulscope.operators.joins import attach
from haulscope.operators.latest import last_per_key
from haulscope.operators.ordering import rank_in_group, running_total
from haulscope.operators.skew import find_hot_keys
from haulscope.schema import SHIPMENTS, SOURCE_TABLES
from haulscope.sources.catalog import Source, has_table, read_table, read_tables
from haulscope.sources.integrity import (
    MAX_LENGTH,
    REQUIRED,
    UNIQUE,
    validate_and_append,
    broken_rules,
    validate_and_replace,
    build_violation_conditions,
)
from haulscope.sources.layouts import MonthlyTable, open_table_with_layout, upsert_rows
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

WRITE_MODES = ("replace", "insert", "upsert")
QUARANTINE_TABLE = "refused_shipments"
VIOLATION_COUNT_COLUMNS = {
    "missing_required_rows": REQUIRED,
    "too_long_rows": MAX_LENGTH,
    "repeated_key_rows": UNIQUE,
}


def write_checked_table(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    *,
    table_name: str,
    mode: str = "upsert",
) -> DataFrame:
    """Write the source's rows to one of the nine source tables, enforcing its constraints.

    ``replace`` overwrites the table, ``insert`` appends the rows, and ``upsert`` merges them by
    primary key. If the result would contain a duplicate key, a null in a required column or a
    string over its length limit, ``IntegrityError`` is raised and the table is left unchanged.

    Bucketing or monthly partitioning is preserved. An insert into a published table writes only the
    new rows, and an upsert into a table partitioned by month rewrites only the affected partitions.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"The mode is one of {', '.join(WRITE_MODES)}, not {mode}")
    schema = SOURCE_TABLES[table_name]
    incoming_df = read_table(spark, source, table_name).to(schema.struct)
    table = open_table_with_layout(Output(spark, output_dir), table_name)
    if mode == "replace" or not has_table(spark, output_dir, table_name):
        validate_and_replace(table, incoming_df, schema)
    elif mode == "insert" and table.exists():
        validate_and_append(table, incoming_df, schema)
    elif isinstance(table, MonthlyTable):
        validated_df = validate_and_replace(
            Output(spark, None).table(table_name), incoming_df, schema
        )
        table.upsert(validated_df, schema.key)
    else:
        existing_df = read_table(spark, output_dir, table_name)
        if mode == "upsert":
            existing_df = existing_df.join(
                incoming_df.select(schema.key).distinct(), schema.key, "left_anti"
            )
        validate_and_replace(table, existing_df.unionByName(incoming_df), schema)
    return read_table(spark, output_dir, table_name)


def commit_checked_batches(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert each valid batch of ``staged_shipments`` into ``shipments``, in batch id order.

    A batch with a null required value, a string over its length limit or a duplicate shipment id is
    rejected in full. Its rows are quarantined in ``refused_shipments``, each with the rules it
    violates, until that batch id is resubmitted. The returned report lists each batch's violation
    and change counts, and the table's row count and total cost after that batch.

    A batch's validity depends only on its own rows, and a row's effect only on the previous accepted
    version of its shipment. All batches can therefore be processed together in a single table write.
    """
    shipments, staged = read_tables(spark, source, "shipments", "staged_shipments")
    flagged_df = _with_rule_violations(staged)
    batch_summary = materialize(_summarize_batch_validation(flagged_df))
    valid_batches = batch_summary.filter("accepted")
    accepted_df = materialize(attach(staged, valid_batches, "batch_id", "left_semi"))
    report = _with_change_counts(batch_summary, accepted_df, shipments)

    output = Output(spark, output_dir)
    quarantine = output.table(QUARANTINE_TABLE)
    rejected_df = attach(
        flagged_df, valid_batches, "batch_id", "left_anti", like=staged
    )
    if quarantine.exists():
        rejected_df = rejected_df.unionByName(
            attach(quarantine.read(), batch_summary, "batch_id", "left_anti")
        )
    quarantine.replace(rejected_df)

    latest_df = last_per_key(accepted_df, ["shipment_id"], ["batch_id"]).select(
        *SHIPMENTS.columns
    )
    upsert_rows(output, source, "shipments", latest_df)
    return output.publish("batch_report", report)


def _with_rule_violations(staged: DataFrame) -> DataFrame:
    key_cols = ["shipment_id", "batch_id"]
    duplicate_keys = materialize(
        staged.dropna(subset=key_cols).groupBy(*key_cols).count().filter("count > 1")
    )
    rules = build_violation_conditions(SHIPMENTS) | {
        f"{UNIQUE}:shipment_id": col("count").isNotNull()
    }
    joined_df = attach(staged, duplicate_keys, key_cols, "left")
    return joined_df.select(*staged.columns, broken_rules(rules).alias("broken_rules"))


def _summarize_batch_validation(flagged_df: DataFrame) -> DataFrame:
    def has_violation(rule_type: str) -> Column:
        return exists("broken_rules", lambda rule: rule.startswith(rule_type))

    return flagged_df.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        *(
            count_if(has_violation(rule_type)).alias(name)
            for name, rule_type in VIOLATION_COUNT_COLUMNS.items()
        ),
        bool_and(size("broken_rules") == 0).alias("accepted"),
    )


def _with_change_counts(
    batch_summary: DataFrame, accepted_df: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add each batch's insert and replace counts, and the table's running row count and cost.

    Each accepted row is compared with its previous version; the stored row is version 0.
    """
    cost = amount_or_zero(col("shipment_cost"))
    version_key = ["shipment_id", "group_rank"]
    costs = accepted_df.select("batch_id", "shipment_id", cost.alias("cost"))
    versions = rank_in_group(
        costs, "shipment_id", ["batch_id"], find_hot_keys(costs, "shipment_id")
    )
    previous_versions = (
        versions.select("shipment_id", col("group_rank") + 1, "cost")
        .union(shipments.select("shipment_id", lit(1), cost))
        .toDF(*version_key, "old_cost")
    )
    batch_changes = (
        versions.join(previous_versions, version_key, "left")
        .groupBy("batch_id")
        .agg(
            count_if(col("old_cost").isNull()).alias("rows_inserted"),
            count("old_cost").alias("rows_replaced"),
            F.sum(col("cost") - zeroifnull("old_cost")).alias("added_cost"),
        )
    )

    initial_row_count, initial_cost = shipments.agg(
        count("*"), F.sum("shipment_cost")
    ).first()
    report = materialize(
        batch_summary.join(batch_changes, "batch_id", "left").fillna(0)
    )
    for total_col, initial_value, delta_col in [
        ("table_rows", initial_row_count, "rows_inserted"),
        ("table_cost", initial_cost or Decimal(0), "added_cost"),
    ]:
        cumulative_df = running_total(report, ["batch_id"], delta_col).rows
        report = cumulative_df.select(
            *report.columns, (col("running_total") + initial_value).alias(total_col)
        )
    return report.withColumn("table_cost", amount_or_zero(col("table_cost"))).drop(
        "added_cost"
    )
