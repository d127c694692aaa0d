"""Parse numbered CSV lines into typed rows, recording a reason for each rejected line.

Each file has its own header, so Spark's CSV reader, which maps columns by position, cannot be
used. Headers are parsed first, one row per file, and joined to the lines. The lines of all tables
are then validated in a single pass in their existing partitions, without collecting any file into
one task.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bool_or,
    btrim,
    col,
    count_distinct,
    expr,
    lit,
    replace,
    size,
    split,
    transform,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    TimestampNTZType,
)

from haulscope.functions.dates import DATE_PATTERN, TIMESTAMP_PATTERN
from haulscope.functions.text import ascii_lower, map_values, strict_cast
from haulscope.operators.joins import attach
from haulscope.schema import LOAD_TIME, STRING, TIMESTAMP_NTZ, Field, TableSchema

LINE_ORDER = ["file_id", "line_no"]
REJECT_COLUMNS = ["file_id", "line_no", "table_name", "line_text", "reason"]

# Accepted text format for each type. Tools that store integers as floats write 181 as 181.0.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]++(\.0)?",
    LongType: r"-?[0-9]++(\.0)?",
    DecimalType: r"-?[0-9]++(\.[0-9]++)?",
    BooleanType: "(?i:true|false)",
    DateType: DATE_PATTERN,
    TimestampNTZType: TIMESTAMP_PATTERN,
}

# Splits a line into raw fields, stopping at the first incorrectly quoted one. The regex matches one
# field and its trailing comma without backtracking, so long lines remain cheap to parse.
_FIELDS_SQL = r"""
    if(contains(line_text, '"'),
       regexp_extract_all(line_text || ',', r'\G("(?:[^"]++|"")*+"|[^",]*+),'),
       split(line_text, ','))
"""

# Reorders the fields to match the schema and unquotes them. Unquoted empty fields become null.
_CELLS_SQL = """
    transform(
        zip_with(layout, {rules}, (n, rule) -> if(n = 0, rule.if_absent, get(fields, n - 1))),
        field -> CASE
            WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
            WHEN field != '' THEN field
        END)
"""

_CELL_ERRORS_SQL = """
    zip_with(cells, {rules}, (text, rule) -> CASE
        WHEN text IS NULL THEN if(rule.required, 'missing_required', NULL)
        WHEN rule.longest < length(text) THEN 'too_long'
        WHEN CASE rule.type {is_malformed} END THEN 'bad_value'
    END)
"""

_REJECT_REASON_SQL = """
    CASE
        WHEN layout IS NULL THEN 'bad_header'
        WHEN size(fields) != array_max(layout) THEN 'bad_shape'
        WHEN array_join(fields, ',') != line_text THEN 'bad_shape'
        WHEN array_contains(faults, 'bad_value') THEN 'bad_value'
        WHEN array_contains(faults, 'too_long') THEN 'too_long'
        WHEN array_contains(faults, 'missing_required') THEN 'missing_required'
    END
"""


def is_header() -> Column:
    return col("line_no") == 1


def count_lines(lines_df: DataFrame) -> DataFrame:
    """Count the distinct ``files`` and ``data_lines`` for each ``table_name``.

    Line numbers are aggregated into bitmaps, so one bit per line is shuffled instead of one row.
    """
    line_bitmap = bitmap_construct_agg(bitmap_bit_position("line_no"))
    data_line_count = bitmap_count(line_bitmap) - bool_or(is_header()).cast("int")
    return (
        lines_df.groupBy("table_name", "file_id", bitmap_bucket_number("line_no"))
        .agg(data_line_count.alias("data_lines"))
        .groupBy("table_name")
        .agg(
            count_distinct("file_id").alias("files"),
            F.sum("data_lines").alias("data_lines"),
        )
    )


def parse_file_layouts(
    lines_df: DataFrame, schemas: Collection[TableSchema]
) -> DataFrame:
    """Return the ``table_name``, ``file_id`` and ``layout`` of each file with a valid header.

    ``layout`` holds the 1-based field position of each schema column, or 0 if the file lacks it.
    Name matching ignores surrounding spaces and quotes, ASCII case and underscores. A header with
    an unknown or duplicate column is invalid.
    """
    columns_by_table = {
        schema.name: ",".join(schema.columns).replace("_", "") for schema in schemas
    }
    schema_cols = split(map_values(col("table_name"), columns_by_table), ",")
    header_cols = transform(
        split("line_text", ","),
        lambda name: replace(ascii_lower(btrim(name, lit(' "'))), lit("_")),
    )
    layout = transform(
        schema_cols, lambda column: array_position("named", column).cast("int")
    )
    return (
        lines_df.filter(is_header() & col("table_name").isin(*columns_by_table))
        .withColumn("named", header_cols)
        .withColumn("layout", layout)
        .filter(size(array_remove("layout", 0)) == size("named"))
        .select("table_name", "file_id", "layout")
        .distinct()
    )


def split_lines(
    lines_df: DataFrame, layouts_df: DataFrame, schemas: Collection[TableSchema]
) -> DataFrame:
    """Return the given tables' data lines with ``layout``, ``fields`` and ``key`` columns added."""
    data_lines_df = lines_df.filter(
        col("table_name").isin(*(s.name for s in schemas)) & ~is_header()
    )
    key = expr(
        _castable_text_sql("""btrim(get(fields, layout[0] - 1), '"')""", LongType())
    )
    return (
        attach(data_lines_df, layouts_df, ["file_id", "table_name"], "left")
        .withColumn("fields", expr(_FIELDS_SQL))
        .withColumn("key", key.try_cast("bigint"))
    )


def validate_lines(
    split_df: DataFrame,
    schemas: Collection[TableSchema],
    load_time: datetime | None = None,
    allow_fractional_seconds: bool = False,
) -> DataFrame:
    """Validate split lines, returning each with its ``key``, ``cells`` and any reject ``reason``.

    The reason is the first that applies of ``bad_header``, ``bad_shape``, ``bad_value``,
    ``too_long`` and ``missing_required``; duplicate keys are not checked here. ``cells`` holds the
    string values in schema order. ``load_time`` defaults to the current time, truncated to seconds.
    With ``allow_fractional_seconds``, timestamps may have up to six fractional digits.
    """
    data_types = dict.fromkeys(
        field.type for schema in schemas for field in schema.fields
    )
    is_malformed = " ".join(
        f"WHEN '{data_type.simpleString()}' THEN {_safe_cast_sql('text', data_type, allow_fractional_seconds)} IS NULL"
        for data_type in data_types
        if data_type != STRING
    )
    rules = _column_rules_sql(schemas, load_time)
    return (
        split_df.withColumn("cells", expr(_CELLS_SQL.format(rules=rules)))
        .withColumn(
            "faults",
            expr(_CELL_ERRORS_SQL.format(rules=rules, is_malformed=is_malformed)),
        )
        .withColumn("reason", expr(_REJECT_REASON_SQL))
        .select(*REJECT_COLUMNS, "key", "cells")
    )


def select_valid_rows(validated_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return one table's valid lines, with ``cells`` expanded into typed columns."""
    typed_cols = [
        _cast_cell(i, field.type).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    valid_df = validated_df.filter(
        (col("table_name") == schema.name) & col("reason").isNull()
    )
    return valid_df.select(*REJECT_COLUMNS, "key", *typed_cols)


def _column_rules_sql(
    schemas: Collection[TableSchema], load_time: datetime | None
) -> str:
    """Build a SQL expression that looks up the per-column validation rules for a line's table."""
    load_time_sql = (
        f"'{load_time:%Y-%m-%d %H:%M:%S}'" if load_time else "left(string(now()), 19)"
    )

    def rule_sql(field: Field) -> str:
        default = {None: "NULL", LOAD_TIME: load_time_sql}.get(
            field.default, f"'{field.default}'"
        )
        return (
            f"named_struct('type', '{field.type.simpleString()}', 'required', {field.required}, "
            f"'longest', int({field.limit or 'NULL'}), 'if_absent', string({default}))"
        )

    entries = [
        f"'{schema.name}', array({', '.join(map(rule_sql, schema.fields))})"
        for schema in schemas
    ]
    return f"map({', '.join(entries)})[table_name]"


def _safe_cast_sql(
    text_sql: str, data_type: DataType, allow_fractional_seconds: bool
) -> str:
    """Build a SQL cast that returns null for malformed or out-of-range strings."""
    pattern = _TYPE_PATTERNS[type(data_type)]
    if allow_fractional_seconds and data_type == TIMESTAMP_NTZ:
        pattern += r"(\.[0-9]{1,6})?"
    return strict_cast(
        text_sql,
        pattern,
        data_type.simpleString(),
        _castable_text_sql(text_sql, data_type),
    )


def _cast_cell(index: int, data_type: DataType) -> Column:
    return expr(_castable_text_sql(f"cells[{index}]", data_type)).try_cast(data_type)


def _castable_text_sql(text_sql: str, data_type: DataType) -> str:
    return (
        f"substring_index({text_sql}, '.', 1)"
        if isinstance(data_type, IntegralType)
        else text_sql
    )
