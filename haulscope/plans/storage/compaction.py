"""Compaction of the small files produced by inserts and streaming micro-batches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from haulscope.sources.layouts import MonthlyTable, open_table_with_layout, partition_of
from haulscope.sources.published import Output

MAX_FOLDERS = 16


def compact_table(
    spark: SparkSession, source: str, *, table_name: str, max_folders: int = MAX_FOLDERS
) -> DataFrame:
    """Compact the partitions of a published table that appends have fragmented into many folders.

    A partition is a month, a streaming table's id block, or an entire unpartitioned table (named
    with the empty string). Only partitions with more than ``max_folders`` folders are read,
    rewritten and reported. Rows and layout are unchanged. Tables allow a single writer at a time,
    so compact a streaming table between runs; the stream then resumes where it left off.
    """
    table = open_table_with_layout(Output(spark, source), table_name)
    folder_counts = Counter(map(partition_of, table.folders()))
    fragmented = {
        partition: count
        for partition, count in folder_counts.items()
        if count > max_folders
    }
    if "" in fragmented:
        table.replace(table.read(), **table.notes)
    elif fragmented and isinstance(table, MonthlyTable):
        table.compact(fragmented)
    elif fragmented:
        block_id = regexp_extract("_metadata.file_path", r"=([0-9]+)/[^/]+$", 1)
        table.replace_partitions(
            table.read(fragmented), block_id, fragmented, **table.notes
        )
    return spark.createDataFrame(
        sorted(fragmented.items()), "partition string, merged_folders bigint"
    )
