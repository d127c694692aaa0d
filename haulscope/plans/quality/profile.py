"""Column profiling to find missing values, outliers and skew that the quality checks don't cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    rpad,
    spark_partition_id,
    struct,
    substring,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from haulscope.operators.summaries import union_all
from haulscope.session import small_tasks
from haulscope.sources.catalog import Source, read_source_tables
from haulscope.sources.scratch import materialize

# A task uses about 150 bytes of memory per distinct cell value.
CELLS_PER_TASK = 4_000_000

# Each value is stored in the slot for its data type, which preserves that type's ordering.
TYPE_SLOTS = {
    "whole": ("bigint", IntegralType),
    "amount": ("decimal(18,2)", DecimalType),
    "flag": ("boolean", BooleanType),
    "day": ("date", DateType),
    "time": ("timestamp_ntz", TimestampNTZType),
    "text": ("string", StringType),
}


def profile_source_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null count, distinct count, min, max and mode of each column in the nine tables.

    All statistics are exact. Values are compared in their native type (strings unparsed, by code
    point) and returned as strings. Ties for the mode resolve to the lowest value.
    """
    return profile_columns(read_source_tables(spark, source))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the tables, reading each column once and pre-aggregating by value before the shuffle.

    A skewed value therefore shuffles one row per task, and high-cardinality columns are spread
    across partitions. Parallelism on both sides of the shuffle scales with the cell count. A table
    whose input partitions are too large is repartitioned first.
    """
    spark = next(iter(tables.values())).sparkSession
    with small_tasks(spark):
        table_sizes = _count_cells(tables).collect()
    partitioned_tables = dict(tables)
    for name, cell_count, max_task_cells in table_sizes:
        if max_task_cells > CELLS_PER_TASK:
            all_columns = (f"`{column}`" for column in tables[name].columns)
            partitioned_tables[name] = tables[name].repartition(
                1 + cell_count // CELLS_PER_TASK, *all_columns
            )
    with small_tasks(
        spark, 1 + sum(size.cells for size in table_sizes) // CELLS_PER_TASK
    ):
        return materialize(_compute_profile(partitioned_tables))


def _count_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-empty table's total and maximum per-task cell counts. Reads no columns."""
    row_widths = union_all(
        df.select(
            lit(name).alias("table_name"),
            spark_partition_id().alias("task"),
            lit(len(df.columns)).alias("cells"),
        )
        for name, df in tables.items()
    )
    task_cell_counts = row_widths.groupBy("table_name", "task").agg(
        F.sum("cells").alias("cells")
    )
    return task_cell_counts.groupBy("table_name").agg(
        F.sum("cells").alias("cells"), F.max("cells")
    )


def _compute_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    table_columns: list[tuple[str, str]] = []
    unpivoted_dfs = []
    for table_name, df in tables.items():
        indexed_fields = enumerate(df.schema, start=len(table_columns))
        stack_args = ", ".join(
            f"{index}, {_slots(field)}" for index, field in indexed_fields
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (number, {', '.join(TYPE_SLOTS)})"
        unpivoted_dfs.append(df.selectExpr(stack_expr))
        table_columns += [(table_name, column) for column in df.columns]
    value_counts = union_all(unpivoted_dfs).groupBy("number", *TYPE_SLOTS).count()

    # Add a zero count per column so that columns of empty tables also appear in the result.
    zero_counts = value_counts.sparkSession.range(len(table_columns)).selectExpr(
        "int(id) AS number", "0L AS count"
    )
    count = col("count")
    value = struct(*TYPE_SLOTS)
    is_not_null = F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in TYPE_SLOTS))
    mode_sort_key = struct((-count).alias("rarity"), value.alias("value"))
    stats = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(~is_not_null, count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.min(when(is_not_null, value)).alias("lowest"),
            F.max(when(is_not_null, value)).alias("highest"),
            F.min(when(is_not_null, mode_sort_key)).alias("top"),
        )
    )
    table_names, column_names = (
        lit(list(names))[col("number")] for names in zip(*table_columns)
    )
    return stats.select(
        table_names.alias("table_name"),
        column_names.alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        _cast_to_string(col("lowest")).alias("min_value"),
        _cast_to_string(col("highest")).alias("max_value"),
        _cast_to_string(col("top.value")).alias("top_value"),
        zeroifnull(-col("top.rarity")).alias("top_count"),
    )


def _slots(field: StructField) -> str:
    """Build SQL expressions that cast the column into its type slot and set the others to NULL."""
    matching_slots = [
        slot
        for slot, (_, type_class) in TYPE_SLOTS.items()
        if isinstance(field.dataType, type_class)
    ]
    if not matching_slots or getattr(field.dataType, "scale", 0) > 2:
        raise TypeError(
            f"A column of type {field.dataType.simpleString()} cannot be profiled"
        )
    exprs = (
        f"`{field.name}`" if slot in matching_slots else "NULL" for slot in TYPE_SLOTS
    )
    return ", ".join(
        f"CAST({expr} AS {TYPE_SLOTS[slot][0]})"
        for expr, slot in zip(exprs, TYPE_SLOTS)
    )


def _cast_to_string(value: Column) -> Column:
    """Cast to string. Timestamps are padded, as formatting would apply the session time zone."""
    strings = {slot: value[slot].cast("string") for slot in TYPE_SLOTS}
    timestamp = strings["time"]
    seconds = substring_index(timestamp, ".", 1)
    fraction = rpad(substring(timestamp, length(seconds) + 2, 6), 6, "0")
    return coalesce(*(strings | {"time": concat(seconds, lit("."), fraction)}).values())
