"""Discover the input files of each table by listing a CSV folder.

Files and folders are matched by table name, case-insensitively: ``shipments.csv``,
``Shipments.CSV``, ``shipments-02.csv.gz``, ``shipments/``. Matching folders are read recursively,
including every file whose name does not start with ``_`` or ``.``. Spark decompresses files based
on their extension.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from haulscope.schema import SOURCE_TABLES
from haulscope.session import get_input_files
from haulscope.sources.csv_output import UNFINISHED, get_export_state
from haulscope.sources.files import StoragePath

log = logging.getLogger(__name__)

# Maps each accepted file or folder name to its table.
TABLE_NAMES = {name: name for name in SOURCE_TABLES} | {"orders": "customer_orders"}
# Extensions that Spark can decompress, and archives and workbooks that it cannot read as text.
CODECS = "gz|gzip|bz2|deflate|lz4|snappy|zst|zstd"
CONTAINER_EXTENSIONS = "zip|xz|7z|rar|tar|tgz|xls|xlsx"

_ENTRY_NAME_PATTERN = re.compile(
    rf"({'|'.join(TABLE_NAMES)})([-_.][0-9]+)*(\.csv|\.txt)?(\.({CODECS}|{CONTAINER_EXTENSIONS}))*"
)
_BINARY_FILE_PATTERN = (
    rf"(?i)\.({CONTAINER_EXTENSIONS}|parquet|orc|avro)(\.({CODECS}))?$"
)
_PUBLISHED_FILE_PATTERN = r"/data-[0-9a-f]{32}/.*\.parquet$"


class CsvFolder:
    """A listing of a folder of CSV files. Skipped entries are logged as warnings.

    Attributes:
        files: The files of each of the nine tables, including empty and unreadable ones.
        unreadable: The subset of those files that are not text.
        strays: Entries whose name does not match any table.
        states: The export state (finished or unfinished) of each table written by an export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.strays: list[str] = []
        self._roots: dict[str, list[str]] = {}
        for name in sorted(StoragePath(spark, self.path).names_descending("[^_.]*")):
            if name_match := _ENTRY_NAME_PATTERN.fullmatch(name.lower()):
                self._roots.setdefault(TABLE_NAMES[name_match[1]], []).append(
                    f"{self.path}/{name}"
                )
            else:
                self.strays.append(f"{self.path}/{name}")

        self._lines = {
            name: self.read(name, spark.read.format("text").option("lineSep", "\n"))
            for name in self._roots
        }
        self.files = dict.fromkeys(SOURCE_TABLES, []) | {
            name: [
                file
                for file in get_input_files(lines_df)
                if not re.search(_PUBLISHED_FILE_PATTERN, file)
            ]
            for name, lines_df in self._lines.items()
        }
        all_files = (file for files in self.files.values() for file in files)
        self.unreadable = [
            file for file in all_files if re.search(_BINARY_FILE_PATTERN, file)
        ]
        states = {
            name: get_export_state(spark, f"{self.path}/{name}") for name in self._roots
        }
        self.states = {name: state for name, state in states.items() if state}
        for reason, paths in [
            ("named after no table", self.strays),
            ("not text", self.unreadable),
        ]:
            if paths:
                log.warning("Not read, because %s: %s", reason, ", ".join(paths))

    def read(self, table_name: str, reader: DataFrameReader) -> DataFrame:
        """Load a table's text files with ``reader``. The table must have an entry in the folder."""
        df = reader.load(self._roots[table_name], recursiveFileLookup=True)
        return df.filter(~col("_metadata.file_name").rlike(_BINARY_FILE_PATTERN))

    def lines(self) -> dict[str, DataFrame]:
        """Return the text lines, split on LF, of each table that has files."""
        return {
            name: lines_df for name, lines_df in self._lines.items() if self.files[name]
        }

    def require_whole(self) -> None:
        """Raise if the input is unreadable, unfinished or missing, to prevent a partial load."""
        if self.unreadable:
            raise ValueError(
                f"Unpack or convert these files first: {', '.join(self.unreadable)}"
            )
        if unfinished := [
            name for name, state in self.states.items() if state == UNFINISHED
        ]:
            raise ValueError(
                f"The export of {', '.join(unfinished)} to {self.path} is unfinished"
            )
        if not any(self.files.values()):
            raise FileNotFoundError(
                f"{self.path} holds neither csv_lines nor any table's CSV file"
            )
