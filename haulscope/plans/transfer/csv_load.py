"""Load CSV extracts into typed tables. Invalid lines are quarantined and never fail the load.

The source contains either the ``csv_lines`` table or raw CSV files. Products from a file without
``created_at`` default to ``load_time``; pass the same value to reproduce a load exactly.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from haulscope.operators.joins import attach
from haulscope.operators.summaries import (
    count_nulls,
    row_counts,
    aggregate_tables,
    count_string_chars,
    get_string_columns,
    with_total_row,
)
from haulscope.plans.quality.validation import validate_quality_checks
from haulscope.schema import SOURCE_TABLES, TableSchema
from haulscope.session import small_tasks
from haulscope.sources.catalog import Source, has_table, read_table
from haulscope.sources.csv_files import read_csv_folder
from haulscope.sources.csv_records import (
    LINE_ORDER,
    REJECT_COLUMNS,
    validate_lines,
    count_lines,
    parse_file_layouts,
    select_valid_rows,
    is_header,
    split_lines,
)
from haulscope.sources.csv_spans import MAX_RECORD_LINES
from haulscope.sources.layouts import replace_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize, materialize_packed

QUARANTINE_TABLE = "rejected_lines"
KEYS_PER_TASK = 1_000_000

_ROW_KEY = ["key", "table_name"]


def load_csv_full_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite all nine tables from their CSV files, and report line and row counts per table.

    A table with no files becomes empty. The job also publishes ``rejected_lines`` and
    ``load_summary``. Lines are counted in the input and rows in the written tables, so the
    summary reconciles the two.
    """
    output = Output(spark, output_dir)
    lines_df = read_extract_lines(spark, source)
    extract = validate_extract(lines_df, SOURCE_TABLES.values(), load_time)
    written_tables, quarantine_df = _publish_tables(extract, output)
    return output.publish(
        "load_summary", _build_load_summary(lines_df, written_tables, quarantine_df)
    )


def restore_tables_from_csv(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Overwrite all nine tables from a folder of CSV files that may have multiline quoted fields.

    Applies the same rules as the full refresh but also accepts fractional seconds, so any export
    can be reloaded. Rejected records are stored in full in ``rejected_lines``. The
    ``restore_summary`` report is computed from the written tables.

    A record truncated inside a quoted field is rejected once, and parsing resumes at the next
    well-formed record. A record longer than ``max_record_lines`` is treated as truncated there.
    """
    output = Output(spark, output_dir)
    records_df = read_csv_folder(spark, source, max_record_lines)
    extract = validate_extract(
        records_df, SOURCE_TABLES.values(), load_time, fractions=True
    )
    written_tables, quarantine_df = _publish_tables(extract, output)
    rejected_counts = dict(quarantine_df.groupBy("table_name").count().collect())

    def build_metrics(table_name: str, df: DataFrame) -> list[Column]:
        is_multiline = concat_ws("", *get_string_columns(df)).contains("\n")
        return [
            count("*").alias("rows_loaded"),
            lit(rejected_counts.get(table_name, 0))
            .cast("bigint")
            .alias("rows_rejected"),
            count_nulls(df),
            count_string_chars(df),
            count_if(is_multiline).alias("multiline_rows"),
        ]

    return output.publish(
        "restore_summary", aggregate_tables(written_tables, "table_name", build_metrics)
    )


def load_and_validate_extract(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load all tables from CSV, then run the data quality checks on the written tables."""
    output = Output(spark, output_dir)
    load_csv_full_refresh(spark, source, output.path, load_time)
    return validate_quality_checks(spark, output.path, output.path)


def load_csv_rejected_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Dry-run the load, publishing only ``rejected_lines`` with each line's rejection reason."""
    extract = validate_extract(
        read_extract_lines(spark, source), SOURCE_TABLES.values()
    )
    return Output(spark, output_dir).publish(QUARANTINE_TABLE, extract.rejected)


def load_inventory_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite only the ``inventory`` table from its CSV files, and return it."""
    return load_csv_table(spark, source, output_dir, table_name="inventory")


def load_products_csv(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite only the ``products`` table from its CSV files, and return it."""
    return load_csv_table(spark, source, output_dir, load_time, table_name="products")


def load_csv_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime | None = None,
    *,
    table_name: str,
) -> DataFrame:
    """Overwrite one table from its CSV files, quarantining rejects in ``<table>_rejected_lines``."""
    table = SOURCE_TABLES[table_name]
    extract = validate_extract(read_extract_lines(spark, source), [table], load_time)
    tables = {
        table_name: extract.rows_of(table),
        f"{table_name}_{QUARANTINE_TABLE}": extract.rejected,
    }
    return replace_tables(Output(spark, output_dir), tables)[table_name]


def read_extract_lines(spark: SparkSession, source: Source) -> DataFrame:
    if has_table(spark, source, "csv_lines"):
        return read_table(spark, source, "csv_lines")
    return read_csv_folder(spark, source)


class ValidatedExtract(NamedTuple):
    """The valid, deduplicated lines to load (``winners``) and the rejected lines."""

    winners: DataFrame
    rejected: DataFrame

    def rows_of(self, table: TableSchema) -> DataFrame:
        return select_valid_rows(self.winners, table).select(*table.columns)


def validate_extract(
    lines_df: DataFrame,
    tables: Collection[TableSchema],
    load_time: datetime | None = None,
    fractions: bool = False,
) -> ValidatedExtract:
    """Keep the first valid line per primary key, and reject every other line once with a reason.

    Lines are validated and materialized within their input partitions; only keys are shuffled to
    find duplicates. To build the rejected duplicates, only tables where different lines share a
    key are re-read, and only the lines with those keys are revalidated.
    """
    # Materialize first, or Spark may parse every line as a header before its line number is known.
    headers_df = materialize(lines_df.filter(is_header()).distinct())
    layouts_df = materialize(parse_file_layouts(headers_df, tables))
    is_invalid = col("reason").isNotNull()
    line_position = struct(*LINE_ORDER)
    observation = Observation()
    validated_df = materialize_packed(
        validate_lines(
            split_lines(lines_df, layouts_df, tables), tables, load_time, fractions
        )
        .select(
            # Tiebreaker for exact duplicates of the same line.
            monotonically_increasing_id().alias("serial"),
            "key",
            *LINE_ORDER,
            "reason",
            when(is_invalid, col("line_text")).alias("line_text"),
            when(~is_invalid, col("cells")).alias("cells"),
            "table_name",
        )
        .observe(observation, count("*").alias("lines")),
        partition_by="table_name",
    )
    valid_df = validated_df.filter(~is_invalid)
    invalid_df = validated_df.filter(is_invalid).select(*REJECT_COLUMNS)
    with small_tasks(
        lines_df.sparkSession, 1 + observation.get["lines"] // KEYS_PER_TASK
    ):
        duplicate_keys_df = materialize(
            valid_df.groupBy(*_ROW_KEY).count().filter("count > 1").drop("count")
        )
        if not (table_names := _collect_table_names(duplicate_keys_df)):
            return ValidatedExtract(valid_df, invalid_df.distinct())
        table_has_duplicates = col("table_name").isin(table_names)
        first_lines_df = materialize(
            _resolve_duplicate_keys(
                valid_df.filter(table_has_duplicates), duplicate_keys_df
            )
        )

    is_first = (line_position == col("won")) & (col("serial") == col("won_serial"))
    deduplicated_df = valid_df.filter(~table_has_duplicates).union(
        attach(valid_df.filter(table_has_duplicates), first_lines_df, _ROW_KEY, "left")
        .filter(col("won").isNull() | is_first)
        .select(valid_df.columns)
    )
    conflicting_keys_df = materialize(
        first_lines_df.filter("is_contested").select(*_ROW_KEY, "won")
    )
    table_names = _collect_table_names(conflicting_keys_df)
    if not (
        conflicting_tables := [table for table in tables if table.name in table_names]
    ):
        return ValidatedExtract(deduplicated_df, invalid_df.distinct())
    conflicting_lines_df = attach(
        split_lines(lines_df, layouts_df, conflicting_tables),
        conflicting_keys_df,
        _ROW_KEY,
    )
    rejected_duplicates_df = (
        validate_lines(
            conflicting_lines_df.filter(line_position > col("won")),
            conflicting_tables,
            load_time,
            fractions,
        )
        .fillna({"reason": "duplicate_key"})
        .select(*REJECT_COLUMNS)
    )
    return ValidatedExtract(
        deduplicated_df, invalid_df.union(rejected_duplicates_df).distinct()
    )


def _resolve_duplicate_keys(
    valid_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Return each duplicate key's first line position (``won``) and whether another line shares the key."""
    line_position = struct(*LINE_ORDER)
    sort_key = struct(line_position.alias("won"), col("serial").alias("won_serial"))
    return (
        attach(valid_df, duplicate_keys_df, _ROW_KEY, "left_semi")
        .groupBy(*_ROW_KEY)
        .agg(F.min(sort_key).alias("first"), F.max(line_position).alias("last"))
        .select(
            *_ROW_KEY,
            "first.*",
            (col("first.won") != col("last")).alias("is_contested"),
        )
    )


def _collect_table_names(df: DataFrame) -> list[str]:
    return df.agg(collect_set("table_name")).first()[0]


def _publish_tables(
    extract: ValidatedExtract, output: Output
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the nine tables and the quarantine table, and return them as written."""
    tables = {name: extract.rows_of(table) for name, table in SOURCE_TABLES.items()}
    written_tables = replace_tables(
        output, {QUARANTINE_TABLE: extract.rejected, **tables}
    )
    return written_tables, written_tables.pop(QUARANTINE_TABLE)


def _build_load_summary(
    lines_df: DataFrame, tables: dict[str, DataFrame], quarantine_df: DataFrame
) -> DataFrame:
    input_counts_df = count_lines(lines_df).filter(col("table_name").isin(*tables))
    loaded_counts_df = row_counts(tables).withColumnRenamed("row_count", "rows_loaded")
    rejected_counts_df = quarantine_df.groupBy("table_name").agg(
        count("*").alias("rows_rejected")
    )
    counts_df = (
        input_counts_df.unionByName(loaded_counts_df, allowMissingColumns=True)
        .unionByName(rejected_counts_df, allowMissingColumns=True)
        .fillna(0)
    )
    status = when(col("files") == 0, "skipped").otherwise("loaded")
    return with_total_row(counts_df, "table_name").withColumn("status", status)
