"""Table-level aggregates: grand totals and summary reports with one row per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, zeroifnull
from pyspark.sql.types import StructType

from haulscope.functions.numbers import sum_columns

TOTAL = "TOTAL"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(lit(None).cast(struct).alias("row")).select("row.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over all rows as a scalar subquery, usable in any expression."""
    return df.agg(F.sum(column)).scalar()


def aggregate_tables(
    tables: Mapping[str, DataFrame],
    label_col: str,
    build_aggregates: Callable[[str, DataFrame], Sequence[Column]],
) -> DataFrame:
    """Return one row per table, even if empty, with its name in ``label_col`` and aggregates."""
    return union_all(
        df.agg(lit(name).alias(label_col), *build_aggregates(name, df))
        for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` per ``table_name``, scanning in one stage without reading any column."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))), lit(0)
    )
    unit_counts = [df.select(lit(name), lit(1)) for name, df in tables.items()]
    counts_df = reduce(DataFrame.union, unit_counts, zero_counts).toDF(
        "table_name", "tally"
    )
    return counts_df.groupBy("table_name").agg(F.sum("tally").alias("row_count"))


def count_nulls(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns."""
    non_null_count = sum_columns(count(name) for name in df.columns)
    return (count("*") * len(df.columns) - non_null_count).alias("null_values")


def get_string_columns(df: DataFrame) -> list[Column]:
    return [col(name) for name, data_type in df.dtypes if data_type == "string"]


def count_string_chars(df: DataFrame) -> Column:
    """Return an aggregate expression that counts characters across all string columns."""
    lengths = (zeroifnull(F.sum(length(column))) for column in get_string_columns(df))
    return sum_columns(lengths).cast("bigint").alias("text_chars")


def with_total_row(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Add a row labelled ``TOTAL`` that sums every column except ``label_col``."""
    sums = [F.sum(name).alias(name) for name in counts_df.columns if name != label_col]
    return counts_df.rollup(label_col).agg(*sums).fillna({label_col: TOTAL})
