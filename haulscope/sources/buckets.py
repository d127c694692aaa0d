"""Bucketed Spark tables, stored as plain folders that any later session can read.

Tables bucketed identically on a column can be joined and grouped on it without a shuffle, and an
equality filter prunes the scan to one bucket. Spark reads bucketing metadata only from its catalog,
so each folder is temporarily registered as an external table while it is written or opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from haulscope.sources.files import StoragePath


class BucketSpec(NamedTuple):
    """A layout that hashes rows into ``count`` buckets by ``column`` and sorts each file by it."""

    column: str
    count: int

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket. Each bucket goes to one task, unless it is split due to skew."""
        bucket_id = pmod(F.hash(self.column), self.count)
        return (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def write(self, repartitioned_df: DataFrame, path: str) -> None:
        spark = repartitioned_df.sparkSession
        writer = repartitioned_df.write.bucketBy(self.count, self.column).sortBy(
            self.column
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=_to_absolute_path(spark, path)
            )

    def read(self, spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
        """Read sibling folders as one table, using a glob because a table has only one location."""
        parents, _, folder_names = zip(*(folder.rpartition("/") for folder in folders))
        glob_pattern = (
            folder_names[0]
            if len(folder_names) == 1
            else f"{{{','.join(folder_names)}}}"
        )
        parent = (
            _to_absolute_path(spark, parents[0])
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS "
                f"LOCATION '{parent}/{glob_pattern}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table keeps its files, so query plans that read them remain valid.
    """
    table_name = f"haulscope_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make a path absolute, so the catalog does not resolve it against its warehouse directory."""
    return unquote(StoragePath(spark, path).uri)
