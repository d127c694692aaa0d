"""Audits of constraints that the schema declares but the storage format does not enforce."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    split,
    struct,
    when,
    zeroifnull,
)

from haulscope.functions.dates import text_date, text_time
from haulscope.functions.text import canonicalize
from haulscope.operators.summaries import union_all
from haulscope.plans.quality.measures import Metric, null_rate_metric, take_measures
from haulscope.schema import SOURCE_TABLES, Field, TableSchema
from haulscope.sources.catalog import Source, read_table


def allowed_values_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the disallowed values in each categorical column, with a suggested correction."""
    return union_all(
        _find_disallowed_values(
            read_table(spark, source, table.name), table.name, enum_fields
        )
        for table in SOURCE_TABLES.values()
        if (enum_fields := [field for field in table.fields if field.allowed])
    )


def _find_disallowed_values(
    df: DataFrame, table_name: str, enum_fields: list[Field]
) -> DataFrame:
    column_names = [field.name for field in enum_fields]
    invalid_values = [
        when(~col(f.name).isin(*f.allowed), col(f.name)) for f in enum_fields
    ]
    suggestions = [
        when(col("column_name") == field.name, canonicalize("bad_value", field.allowed))
        for field in enum_fields
    ]
    return (
        df.select(*invalid_values)
        .toDF(*column_names)
        .unpivot([], column_names, "column_name", "bad_value")
        .filter(col("bad_value").isNotNull())
        .groupBy(lit(table_name).alias("table_name"), "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
        .withColumn("suggested_value", coalesce(*suggestions))
    )


def text_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report parse counts and the value range of each date or timestamp stored as a string."""
    return union_all(
        _audit_date_parsing(read_table(spark, source, table.name), field)
        for table in SOURCE_TABLES.values()
        for field in table.fields
        if field.spells
    )


def _audit_date_parsing(df: DataFrame, field: Field) -> DataFrame:
    parse = text_date if field.spells == "date" else text_time
    raw, parsed = col(field.name), col("moment")
    return df.select(raw, parse(field.name).alias("moment")).agg(
        lit(field.name).alias("column_name"),
        count_if(raw.isNull()).alias("null_count"),
        count_if(raw == "").alias("empty_count"),
        count(parsed).alias("readable_count"),
        count_if((raw != "") & parsed.isNull()).alias("unreadable_count"),
        F.min(parsed).cast("timestamp_ntz").alias("earliest"),
        F.max(parsed).cast("timestamp_ntz").alias("latest"),
    )


def dangling_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphan rows and distinct orphan ids for each foreign key."""
    foreign_keys = defaultdict(list)
    for table in SOURCE_TABLES.values():
        for field in table.fields:
            if field.refers_to:
                foreign_keys[field.refers_to].append((table.name, field.name))
    return union_all(
        _audit_foreign_keys(spark, source, SOURCE_TABLES[parent], columns)
        for parent, columns in foreign_keys.items()
    )


def _audit_foreign_keys(
    spark: SparkSession,
    source: Source,
    parent: TableSchema,
    foreign_keys: list[tuple[str, str]],
) -> DataFrame:
    """Count orphans by grouping primary and foreign keys together, with one shuffle and no join."""
    key_cols = [(parent.name, parent.key), *foreign_keys]
    ids = union_all(
        read_table(spark, source, table).select(column, lit(index)).toDF("id", "side")
        for index, (table, column) in enumerate(key_cols)
    )
    id_counts = (
        ids.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            *(
                count_if(col("side") == n).alias(f"uses_{n}")
                for n in range(len(key_cols))
            )
        )
    )
    results = []
    for index, (table, column) in enumerate(foreign_keys, start=1):
        orphan_count = when(col("uses_0") == 0, col(f"uses_{index}"))
        results.append(
            struct(
                lit(f"{table}.{column}").alias("reference_name"),
                zeroifnull(F.sum(f"uses_{index}")).alias("checked_rows"),
                zeroifnull(F.sum(orphan_count)).alias("orphan_rows"),
                count_if(orphan_count > 0).alias("orphan_ids"),
            )
        )
    return id_counts.agg(array(*results).alias("findings")).select(inline("findings"))


def schema_constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violations of each primary key, not-null and maximum length constraint.

    A database would reject such rows, but Parquet files written by other tools can contain them.
    """
    metrics = []
    for table in SOURCE_TABLES.values():
        metrics.append(_unique_key_metric(table))
        metrics += [
            _required_field_metric(table, field)
            for field in table.fields
            if field.required
        ]
        metrics += [
            _max_length_metric(table, field) for field in table.fields if field.limit
        ]
    name_parts = split("measure", " ")
    return take_measures(spark, source, *metrics).select(
        name_parts[0].alias("table_name"),
        name_parts[1].alias("column_name"),
        name_parts[2].alias("rule"),
        col("total_count").alias("checked_rows"),
        col("bad_count").alias("violations"),
    )


def _unique_key_metric(table: TableSchema) -> Metric:
    def count_rows_per_key(spark: SparkSession, source: Source) -> DataFrame:
        keyed_df = read_table(spark, source, table.name).filter(
            col(table.key).isNotNull()
        )
        return keyed_df.groupBy(table.key).count()

    return Metric(
        f"{table.name} {table.key} unique",
        count_rows_per_key,
        lambda: (F.sum(col("count") - 1), F.sum("count")),
    )


def _required_field_metric(table: TableSchema, field: Field) -> Metric:
    counts = null_rate_metric(table.name, field.name).counts
    return Metric(f"{table.name} {field.name} required", table.name, counts)


def _max_length_metric(table: TableSchema, field: Field) -> Metric:
    return Metric(
        f"{table.name} {field.name} max_length",
        table.name,
        lambda: (count_if(length(field.name) > field.limit), count(field.name)),
    )
