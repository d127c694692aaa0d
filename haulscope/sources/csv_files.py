"""Read a folder of CSV files as numbered lines, or as the parsed rows of a well-formed export."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from haulscope.operators.joins import attach
from haulscope.operators.ordering import add_row_numbers
from haulscope.operators.summaries import create_empty_df, union_all
from haulscope.schema import CSV_LINES, TableSchema
from haulscope.sources.csv_folders import CsvFolder
from haulscope.sources.csv_output import CSV_WRITE_OPTIONS, PART_FILE_GLOB
from haulscope.sources.csv_spans import assemble_records
from haulscope.sources.scratch import materialize, materialize_packed


def read_csv_table(folder: CsvFolder, schema: TableSchema) -> DataFrame:
    """Read a table from well-formed CSV files whose columns are in schema order.

    In a folder written by an export, only the export's part files are read.
    """
    if not folder.files[schema.name]:
        return create_empty_df(folder.spark, schema.struct)
    # Unquoted empty fields are always null. Setting nullValue to a string that matches no data
    # stops Spark from reading "" as null too.
    options = {
        **CSV_WRITE_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    if schema.name in folder.states:
        options["pathGlobFilter"] = PART_FILE_GLOB
    reader = folder.spark.read.format("csv").schema(schema.struct).options(**options)
    return folder.read(schema.name, reader)


def read_physical_lines(folder: CsvFolder) -> DataFrame:
    """Read all tables' files as lines split on LF, each with its file ``path`` and position."""
    schema_ddl = (
        "serial long, table_name string, path string, block long, line_text string"
    )
    line_dfs = [
        lines.select(
            monotonically_increasing_id().alias("serial"),
            lit(name).alias("table_name"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line_text"),
        )
        for name, lines in folder.lines().items()
    ]
    return (
        union_all(line_dfs) if line_dfs else create_empty_df(folder.spark, schema_ddl)
    )


def read_csv_folder(
    spark: SparkSession, path: str, max_record_lines: int = 1
) -> DataFrame:
    """Read a folder's CSV files into the ``csv_lines`` schema. Lines may end with LF or CRLF.

    If ``max_record_lines`` is above 1, lines spanned by a quoted field are merged into one record.
    Raises an error if the folder has no tables, or contains a non-text file or an incomplete export.
    """
    folder = CsvFolder(spark, path)
    folder.require_whole()
    lines = _read_numbered_lines(folder)
    records = (
        assemble_records(lines, max_record_lines) if max_record_lines > 1 else lines
    )
    text = col("line_text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.withColumn("line_text", text_without_cr)


def _read_numbered_lines(folder: CsvFolder) -> DataFrame:
    """Read the lines, assigning file ids in path order and line numbers within each file.

    Large files are read in parallel blocks, so a line's number is its position in its block plus
    the line count of the preceding blocks. A non-splittable file, such as a gzip file, is one block:
    it is decompressed once, and all later steps process its materialized lines in parallel. An empty
    file gets a blank header line so that it still appears in the result.
    """
    lines = materialize_packed(read_physical_lines(folder))
    block_stats = materialize(
        lines.groupBy("table_name", "path", "block").agg(
            count("*").alias("lines"), F.max("serial").alias("last_serial")
        )
    )
    numbered_files = add_row_numbers(
        block_stats.select("table_name", "path").distinct(), ["path"]
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    block_offsets = block_stats.join(numbered_files.rows, "path").select(
        "path",
        "block",
        col("position").alias("file_id"),
        (last_line_no - col("last_serial")).alias("shift"),
    )
    numbered_lines = (
        attach(lines, materialize(block_offsets), ["path", "block"])
        .withColumn("line_no", col("serial") + col("shift"))
        .select(*CSV_LINES.columns)
    )
    if numbered_files.count == sum(map(len, folder.files.values())):
        return numbered_lines

    nonempty_file_counts = dict(
        numbered_files.rows.groupBy("table_name").count().collect()
    )
    next_id = numbered_files.count + 1
    for name, table_files in folder.files.items():
        first_id = next_id
        next_id = next_id + len(table_files) - nonempty_file_counts.get(name, 0)
        empty_file_ids = folder.spark.range(first_id, next_id, numPartitions=1)
        numbered_lines = numbered_lines.union(
            empty_file_ids.select("id", lit(1), lit(name), lit(""))
        )
    return numbered_lines
