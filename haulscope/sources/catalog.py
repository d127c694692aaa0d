"""Locate and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from haulscope.schema import ALL_TABLES, SOURCE_TABLES
from haulscope.sources.buckets import BucketSpec
from haulscope.sources.files import StoragePath
from haulscope.sources.published import Table, get_manifest_location

# A folder of tables, or a mapping of table name to DataFrame for data stored elsewhere.
Source = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with the columns declared in its schema.

    In a folder, a table published as ``<name>`` takes precedence over a plain Parquet file or
    folder ``<name>.parquet``. This lets the output of one job be the source of the next.
    """
    schema = ALL_TABLES[name]
    if isinstance(source, Mapping):
        return source[name].select(*schema.columns)
    if is_published(spark, source, name):
        return _read_published_table(Table(spark, f"{source}/{name}")).select(
            *schema.columns
        )
    return spark.read.schema(schema.struct).parquet(parquet_path(source, name))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def read_source_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read all nine source tables, keyed by name.

    Passing the result as a source pins later jobs to the same snapshot of files.
    """
    return {name: read_table(spark, source, name) for name in SOURCE_TABLES}


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    if isinstance(source, Mapping):
        return name in source
    return (
        is_published(spark, source, name)
        or StoragePath(spark, parquet_path(source, name)).exists()
    )


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    return get_manifest_location(spark, f"{folder}/{name}", 1).exists()


def parquet_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def _read_published_table(table: Table) -> DataFrame:
    if bucket_config := table.notes.get("buckets"):
        return BucketSpec(**bucket_config).read(
            table.spark, table.schema, *table.folders()
        )
    return table.read()
