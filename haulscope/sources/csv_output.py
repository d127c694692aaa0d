"""Export tables losslessly as folders of CSV files, avoiding a driver call per file.

Spark writes to a staging folder next to the target. Tasks then move the staged files to
deterministic names, so a rerun overwrites the previous export; leftover files from that export are
truncated to their header. Nothing in the target is deleted, and unrelated files are not modified.

The ``_EXPORT`` marker file contains ``finished`` only while the folder holds one complete export.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract,
    split_part,
    substring_index,
)
from pyspark.sql.types import TimestampNTZType

from haulscope.functions.text import map_values
from haulscope.operators.summaries import union_all
from haulscope.session import run_concurrently
from haulscope.sources.files import StoragePath, TemporaryFolder

CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
}
RECORDS_PER_FILE = 100_000

MARKER = "_EXPORT"
FINISHED = "finished"
UNFINISHED = "unfinished"
# Exported part files are numbered by task, then by their sequence number within the task.
PART_FILE_GLOB = f"part-{'[0-9]' * 7}{{,-{'[0-9]' * 5}}}.csv"

# Maps Hadoop URI schemes to Arrow ones, for the file systems that tasks can access through Arrow.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def write_csv_table(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers. Empty strings become ``""`` and nulls become empty fields."""
    write_csv_tables(rows.sparkSession, {folder: rows})


def write_csv_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Export each DataFrame to its folder. Existing files change only after all are staged."""
    with ExitStack() as cleanup_stack:
        exports = []
        for folder, rows in tables.items():
            exports.append(_Export(rows, folder))
            cleanup_stack.callback(exports[-1].drafts.remove)
        run_concurrently(spark, _Export.draft, exports)
        moves = _plan_file_moves(spark, exports)
        for export in exports:
            export.mark(UNFINISHED)
        if all(
            export.target.uri.partition(":")[0] in ARROW_SCHEMES for export in exports
        ):
            _move_in_tasks(moves)
        else:
            _move_from_driver(moves)
        for export in exports:
            export.mark(FINISHED)


def get_export_state(spark: SparkSession, folder: str) -> str | None:
    """Return ``finished`` or ``unfinished``, or None if the folder was not written by an export."""
    marker = StoragePath(spark, f"{folder}/{MARKER}")
    return marker.read_text() if marker.exists() else None


class _Export:
    def __init__(self, rows: DataFrame, folder: str):
        self.rows, self.spark = rows, rows.sparkSession
        self.target = StoragePath(self.spark, folder)
        self.drafts = TemporaryFolder(self.spark, f"{folder}/..")
        self.parts = self.drafts / "parts"
        # The staging folder's unique name, used to map a staged file's path back to its export.
        self.key = self.drafts.path.rpartition("/")[2]
        self.header = ",".join(rows.columns) + "\n"

    def draft(self) -> None:
        self.target.make_folder()
        if get_export_state(self.spark, self.target.path) is None:
            self.mark(UNFINISHED)
        # Cast timestamps to strings so that fractional seconds are written only when non-zero.
        timestamp_cols = [
            field.name
            for field in self.rows.schema
            if field.dataType == TimestampNTZType()
        ]
        output_df = self.rows.withColumns(
            {name: col(name).cast("string") for name in timestamp_cols}
        )
        # With committer v2 each task commits its own files; v1 leaves that work to the driver.
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        writer.options(
            **CSV_WRITE_OPTIONS,
            maxRecordsPerFile=RECORDS_PER_FILE,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(self.parts.path)

    def earlier_files(self) -> DataFrame:
        files_df = _list_files(self.spark, [self.target], PART_FILE_GLOB)
        return files_df.select(lit(self.key).alias("export"), "name")

    def mark(self, state: str) -> None:
        (self.drafts / MARKER).create_text(state)
        (self.drafts / MARKER).write_over(self.target / MARKER)


def _plan_file_moves(spark: SparkSession, exports: Sequence[_Export]) -> DataFrame:
    """Pair each new or existing target file (``name``) with its staged file (``draft``), if any.

    All exports share a single scan of the staged files and a single join with the existing files.
    """
    task_id, file_index = (
        regexp_extract("name", r"^part-([0-9]+)-.*c([0-9]+)\.csv$", group).cast("int")
        for group in (1, 2)
    )
    staged_df = _list_files(
        spark, [export.parts for export in exports], "part-*.csv"
    ).select(
        split_part("path", lit("/"), lit(-3)).alias("export"),
        format_string("part-%07d-%05d.csv", task_id, file_index).alias("name"),
        col("name").alias("draft"),
    )
    existing_df = union_all(run_concurrently(spark, _Export.earlier_files, exports))
    export_key = col("export")
    return staged_df.join(existing_df, ["export", "name"], "full").withColumns(
        {
            "drafts": map_values(
                export_key, {export.key: export.parts.uri for export in exports}
            ),
            "target": map_values(
                export_key, {export.key: export.target.uri for export in exports}
            ),
            "header": map_values(
                export_key, {export.key: export.header for export in exports}
            ),
        }
    )


def _list_files(
    spark: SparkSession, folders: Sequence[StoragePath], pattern: str
) -> DataFrame:
    """Return the ``path`` and ``name`` of each matching file, without opening any of them."""
    paths = [folder.path for folder in folders]
    files_df = spark.read.load(paths, "binaryFile", pathGlobFilter=pattern)
    return files_df.select("path", substring_index("path", "/", -1).alias("name"))


def _move_in_tasks(moves: DataFrame) -> None:
    # Nested functions are pickled by value, so executors do not need this library installed.
    def move_files(partition: Iterable[Row]) -> None:
        from pyarrow.fs import FileSystem

        @cache
        def resolve_uri(folder: str) -> tuple[FileSystem, str]:
            scheme, _, location = folder.partition(":")
            return FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{location}")

        for move in partition:
            fs, folder = resolve_uri(move.target)
            staged = f"{resolve_uri(move.drafts)[1]}/{move.draft}"
            target = f"{folder}/{move.name}"
            # Truncate the stale checksum that Hadoop keeps for local files; it ignores empty ones.
            if fs.get_file_info(checksum_path := f"{folder}/.{move.name}.crc").is_file:
                fs.open_output_stream(checksum_path).close()
            if move.draft is None:
                with fs.open_output_stream(target) as stream:
                    stream.write(move.header.encode())
            # A retried task may have moved some of its staged files already.
            elif (
                fs.get_file_info(staged).is_file or not fs.get_file_info(target).is_file
            ):
                fs.move(staged, target)

    num_partitions = moves.sparkSession.sparkContext.defaultParallelism
    moves.repartition(num_partitions, "target", "name").foreachPartition(move_files)


def _move_from_driver(moves: DataFrame) -> None:
    """Move the files from a driver thread pool, for file systems that only Hadoop can access."""
    spark = moves.sparkSession

    def move_file(move: Row) -> None:
        staged = StoragePath.from_uri(spark, move.drafts) / (move.draft or move.name)
        if move.draft is None:
            staged.create_text(move.header)
        staged.write_over(StoragePath.from_uri(spark, move.target) / move.name)

    run_concurrently(spark, move_file, moves.toLocalIterator())
