"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from haulscope.operators.skew import HOT_KEY_ROWS_CONF
from haulscope.schema import ALL_TABLES, DATE, STRING, TIMESTAMP_NTZ, Field
from haulscope.sources.published import Table
from haulscope.streaming.blocks import IDS_PER_BLOCK_CONFIG_KEY

# Exercise large-table code paths on small data: shuffle joins, multiple partitions and hot keys.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_CONF: "25",
    IDS_PER_BLOCK_CONFIG_KEY: "100",
}


def get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from partial rows.

    Omitted keys are numbered from 1, and omitted required columns get placeholder values.
    """
    schema = ALL_TABLES[table_name]
    assert all(set(row) <= set(schema.columns) for row in rows)
    complete_rows = [
        {
            field.name: _get_field_value(field, {schema.key: row_number, **row})
            for field in schema.fields
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(complete_rows, to_arrow_schema(schema.struct))


def _get_field_value(field: Field, row: dict):
    placeholder = {
        STRING: "x",
        DATE: "2024-01-01",
        TIMESTAMP_NTZ: "2024-01-01 00:00:00",
    }.get(field.type, 1)
    value = row.get(field.name, placeholder if field.required else None)
    if value is not None and isinstance(field.type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and field.type != STRING:
        return (date if field.type == DATE else datetime).fromisoformat(value)
    return value


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the given rows to a source directory; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(ALL_TABLES)
    for name in ALL_TABLES:
        if not (folder / f"{name}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
            )
    return str(folder)


def add_table_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Atomically add one Parquet part file to a table directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"part-{part_number:03d}.parquet")


def read_source_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_csv_lines(file_id: int, table_name: str, *lines: str) -> list[dict]:
    """Build the ``csv_lines`` rows for a single file."""
    rows = (
        (file_id, line_no, table_name, line)
        for line_no, line in enumerate(lines, start=1)
    )
    return records("file_id line_no table_name line_text", *rows)


@contextmanager
def stopping_at(
    table: str, batch_id: int | None = None, committed: bool = False
) -> Iterator[None]:
    """Inject a failure just before the wrapped job commits ``table``, or just after if ``committed``."""
    original_commit = Table.commit

    def failing_commit(self: Table, manifest) -> None:
        should_fail = self.path.endswith(f"/{table}") and self._batch_id == batch_id
        if committed or not should_fail:
            original_commit(self, manifest)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(Table, "commit", failing_commit):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def to_tuples(rows: DataFrame | Iterable[dict], *columns: str) -> list[tuple]:
    row_dicts = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    return [tuple(row[name] for name in columns or row) for row in row_dicts]


def to_multiset(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    return Counter(to_tuples(rows, *columns))


def read_published(
    spark: SparkSession, folder: Path | str, table_name: str
) -> DataFrame:
    return Table(spark, f"{folder}/{table_name}").read()


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def get_query_plan(df: DataFrame) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


def get_largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(folder, f"{name}.parquet")
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def assert_same_as_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Row order is checked only if the query ends with ``ORDER BY`` (and an optional ``LIMIT``).
    """
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_tuples(actual.to_pylist())
    expected_rows = to_tuples(expected.to_pylist())
    if not re.search(r"^ORDER BY [^\n]*(\nLIMIT \d+)?\s*\Z", sql, re.MULTILINE):
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), []), (
        len(actual_rows),
        len(expected_rows),
        mismatches[:3],
    )


def _sort_key(row: tuple) -> list:
    non_float_parts = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [str(part) for part in non_float_parts]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return got == wanted
