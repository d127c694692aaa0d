"""Export tables to CSV and check CSV files for completeness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from haulscope.functions.text import map_values
from haulscope.operators.summaries import (
    count_nulls,
    aggregate_tables,
    count_string_chars,
    with_total_row,
)
from haulscope.schema import EXPECTED_ROWS, SOURCE_TABLES
from haulscope.sources.catalog import Source, has_table, read_table, read_source_tables
from haulscope.sources.csv_files import read_physical_lines, read_csv_table
from haulscope.sources.csv_folders import CsvFolder
from haulscope.sources.csv_output import UNFINISHED, write_csv_tables
from haulscope.sources.csv_records import count_lines
from haulscope.sources.published import Output

# An export is complete if it has at least this percentage of its target rows.
COMPLETENESS_THRESHOLD_PERCENT = 95


def export_tables_csv(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    targets: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Write the nine tables as chunked CSV files, and validate each export by reading it back.

    Each table is written to ``csv/<table>`` in the output directory and overwritten on rerun.
    The results are published as ``export_summary`` and the total row count as ``export_total``.
    """
    output = Output(spark, output_dir)
    export_dir = f"{output.path}/csv"
    tables = read_source_tables(spark, source)
    write_csv_tables(spark, {f"{export_dir}/{name}": df for name, df in tables.items()})
    summary_df = output.publish(
        "export_summary", check_csv_export(spark, export_dir, targets)
    )
    output.publish(
        "export_total", summary_df.agg(F.sum("rows_exported").alias("rows_exported"))
    )
    return summary_df


def check_csv_export(
    spark: SparkSession, source: str, targets: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Return each exported table's metrics and status: OK, LOW (too few rows), UNFINISHED or MISSING."""
    targets = EXPECTED_ROWS | dict(targets)
    folder = CsvFolder(spark, source)
    exported_tables = {
        name: read_csv_table(folder, table) for name, table in SOURCE_TABLES.items()
    }

    def build_metrics(table_name: str, df: DataFrame) -> list[Column]:
        target_rows = lit(targets[table_name]).cast("bigint")
        file_count = lit(len(folder.files[table_name]))
        export_state = lit(folder.states.get(table_name))
        return [
            count("*").alias("rows_exported"),
            count_nulls(df),
            count_string_chars(df),
            target_rows.alias("target_rows"),
            _export_status(file_count, count("*"), target_rows, export_state).alias(
                "status"
            ),
        ]

    return aggregate_tables(exported_tables, "table_name", build_metrics)


def check_csv_files(
    spark: SparkSession, source: Source, targets: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Count each table's files and data lines before a load, and report OK, LOW or MISSING.

    The source contains either ``csv_lines`` or plain CSV files. Records are not parsed, so every
    line after a file's first counts as data. A table whose export was interrupted is UNFINISHED,
    regardless of its line count.
    """
    file_counts = dict.fromkeys(SOURCE_TABLES, 0)
    export_states = dict.fromkeys(SOURCE_TABLES, "")
    if has_table(spark, source, "csv_lines"):
        line_counts_df = count_lines(read_table(spark, source, "csv_lines"))
    else:
        folder = CsvFolder(spark, source)
        file_counts = {name: len(paths) for name, paths in folder.files.items()}
        export_states |= folder.states
        lines_per_file_df = (
            read_physical_lines(folder).groupBy("table_name", "path").count()
        )
        line_counts_df = lines_per_file_df.selectExpr(
            "table_name", "0L AS files", "count - 1 AS data_lines"
        )

    name = col("table_name")
    is_source_table = name.isin(*SOURCE_TABLES)
    target_rows = map_values(name, EXPECTED_ROWS | dict(targets))
    table_names_df = spark.range(1).select(
        explode(lit(list(SOURCE_TABLES))).alias("table_name")
    )
    counts_df = (
        line_counts_df.filter(is_source_table)
        .withColumn("target_rows", lit(0))
        .union(
            table_names_df.select(
                name, map_values(name, file_counts), lit(0), target_rows
            )
        )
    )
    metric_cols = map(col, ["files", "data_lines", "target_rows"])
    status = _export_status(*metric_cols, map_values(name, export_states))
    return with_total_row(counts_df, "table_name").withColumn(
        "status", when(is_source_table, status)
    )


def list_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """List each file in a folder with its load outcome: ``read``, ``not_text`` or ``no_table``."""
    folder = CsvFolder(spark, source)
    unreadable_paths = set(folder.unreadable)
    rows = [
        (path, name, "not_text" if path in unreadable_paths else "read")
        for name, paths in folder.files.items()
        for path in paths
    ]
    rows += [(path, None, "no_table") for path in folder.strays]
    return spark.createDataFrame(rows, "path string, table_name string, outcome string")


def _export_status(
    file_count: Column, row_count: Column, target_rows: Column, export_state: Column
) -> Column:
    return (
        when(export_state == UNFINISHED, "UNFINISHED")
        .when(file_count == 0, "MISSING")
        .when(row_count * 100 >= target_rows * COMPLETENESS_THRESHOLD_PERCENT, "OK")
        .otherwise("LOW")
    )
