"""Read tables as streams and run checkpointed, restartable streaming queries."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulscope.operators.summaries import create_empty_df
from haulscope.schema import ALL_TABLES
from haulscope.session import get_shuffle_partitions, stored_bytes
from haulscope.sources.catalog import Source, is_published, parquet_path, read_table
from haulscope.sources.files import StoragePath
from haulscope.sources.published import Output, Table
from haulscope.sources.scratch import short_lived_scratch

# A backlog is processed in about three batches, or more if they would exceed the size limit.
BACKLOG_SHARE_PER_BATCH = 0.4
MAX_BYTES_PER_BATCH = 512 * 1024**3
MIN_ROWS_PER_REPLAY_FILE = 200_000
# Number of batches for which a running job retains superseded files, for in-flight readers.
BATCHES_KEPT = 24


class StreamJob:
    """A streaming job and its output folder. Progress is checkpointed under ``_streams/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        trigger_interval: str | None,
    ):
        self.spark = spark
        self.output = Output(spark, output_dir)
        self._every = trigger_interval
        self._home = f"{self.output.path}/_streams/{name}"

    def read(self, source: Source, name: str) -> DataFrame:
        """Read a table as a stream with its declared schema.

        A streaming DataFrame source is returned as is. A Parquet folder is monitored in place for
        new files. Other sources cannot receive new files, so they are replayed once in batches.
        """
        df = read_table(self.spark, source, name)
        if df.isStreaming:
            return df
        folder = self._watched_folder(source, name)
        if folder is None:
            replay_table = self._replayed(df)
            df = replay_table.read()
            folder = replay_table.folders()[0]
        bytes_per_batch = MAX_BYTES_PER_BATCH
        if not self._every:
            bytes_per_batch = min(
                bytes_per_batch, int(stored_bytes(df) * BACKLOG_SHARE_PER_BATCH) + 1
            )
        reader = self.spark.readStream.schema(ALL_TABLES[name].struct)
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)

    def for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, Output], None]
    ) -> None:
        """Call ``batch_fn`` with each micro-batch's new or updated rows.

        The ``Output`` it receives opens tables as of the previous batch, even if a failed attempt
        at this batch already wrote to some of them. This gives its writes exactly-once semantics.
        """
        retention = _RetentionManager(self.spark)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            output = Output(self.spark, self.output.path, batch_id)
            with short_lived_scratch(self.spark):
                batch_fn(batch_df, output)
            retention.after_batch(output.opened)

        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", f"{self._home}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def result(self, name: str, schema: StructType | str) -> DataFrame:
        """Return the ``schema`` columns of an output table, empty before the first batch."""
        empty_df = create_empty_df(self.spark, schema)
        table = self.output.table(name)
        return table.read().select(*empty_df.columns) if table.exists() else empty_df

    def _watched_folder(self, source: Source, name: str) -> str | None:
        if isinstance(source, Mapping) or is_published(self.spark, source, name):
            return None
        path = parquet_path(source, name)
        return path if StoragePath(self.spark, path).is_folder() else None

    def _replayed(self, df: DataFrame) -> Table:
        """Return a copy of ``df`` split into enough files for several fully parallel batches."""
        row_count = df.count()
        source_stats = {"count": row_count, "bytes": stored_bytes(df)}
        rows_per_batch = math.ceil(row_count * BACKLOG_SHARE_PER_BATCH)
        rows_per_core = max(
            rows_per_batch // get_shuffle_partitions(self.spark),
            MIN_ROWS_PER_REPLAY_FILE,
        )
        replay_table = Table(
            self.spark,
            f"{self._home}/replay",
            rows_per_file=min(rows_per_batch, rows_per_core),
        )
        if not replay_table.exists():
            replay_table.replace(df, **source_stats)
        elif replay_table.notes != source_stats:
            raise ValueError(
                f"{self.output.path} holds the replay of another table. Use a new output folder, "
                "or stream from a Parquet folder to which files are added."
            )
        return replay_table


class _RetentionManager:
    """Deletes folders written by the current run ``BATCHES_KEPT`` batches after it replaces them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def after_batch(self, tables: Collection[Table]) -> None:
        self._written.update(*(table.written for table in tables))
        stale_folders = {
            folder for table in tables for folder in table.superseded & self._written
        }
        self._written -= stale_folders
        self._superseded.append(stale_folders)
        if len(self._superseded) > BATCHES_KEPT:
            for folder in self._superseded.popleft():
                StoragePath(self._spark, folder).remove()
