"""Versioned output tables with atomic commits, so readers never see a partial write.

Spark writes each new set of files to a separate folder. The write is then committed by adding a
small, numbered manifest that lists the table's folders, one per partition::

    shipments/_versions/0000000002.json
    shipments/data-5f0c.../part-00000.parquet

Each folder is plain Parquet. An interrupted job leaves a folder that no manifest references.
Files are never overwritten, so a job can safely replace a table it is reading. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulscope.operators.summaries import create_empty_df
from haulscope.session import run_concurrently
from haulscope.sources.files import StoragePath
from haulscope.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """One table version. Folders are keyed by partition, with a ``+<n>`` suffix for appends."""

    schema: dict
    folders: dict[str, str]
    notes: dict
    batch_id: int | None = None


def get_manifest_location(
    spark: SparkSession, table_path: str, version: int
) -> StoragePath:
    return StoragePath(spark, f"{table_path}/_versions/{version:010d}.json")


class Table:
    """A snapshot of a published table, taken when opened and updated by this instance's writes.

    Streaming jobs pass their ``batch_id`` to open the last version committed before that batch.
    This makes retries idempotent: a rerun batch supersedes its previous attempt.

    Attributes:
        written, superseded: Folders added to and removed from the table by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch_id: int | None = None,
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.written: set[str] = set()
        self.superseded: set[str] = set()
        self._batch_id = batch_id
        self._write_options = (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        self._last_version = self._find_last_version()
        self._manifest: Manifest | None = None
        for version in range(self._last_version, 0, -1):
            manifest = Manifest(
                **json.loads(
                    get_manifest_location(spark, self.path, version).read_text()
                )
            )
            if (
                batch_id is None
                or manifest.batch_id is None
                or manifest.batch_id < batch_id
            ):
                self._manifest = manifest
                break

    def exists(self) -> bool:
        return self._manifest is not None

    @property
    def notes(self) -> dict:
        """Custom metadata committed with this version."""
        return self._manifest.notes if self._manifest else {}

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    def folders(self, partitions: Collection[int | str] | None = None) -> list[str]:
        """Return this version's data folders, optionally limited to the given partitions."""
        requested_partitions = set(map(str, partitions or ()))
        return [
            f"{self.path}/{folder}"
            for name, folder in self._current().folders.items()
            if partitions is None or name.partition("+")[0] in requested_partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return folders of fully superseded or uncommitted writes, for retention cleanup."""
        in_use = {
            folder.partition("/")[0] for folder in self._current().folders.values()
        }
        names = StoragePath(self.spark, self.path).names_descending("data-*")
        return sorted(f"{self.path}/{name}" for name in names if name not in in_use)

    def read(self, partitions: Collection[int | str] | None = None) -> DataFrame:
        if not (folders := self.folders(partitions)):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.notes.get("by_month"):
            # Let Spark discover month partitions across folders created by different writes.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*folders)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Distribute rows across write tasks. A no-op unless overridden for a specific layout."""
        return rows

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        self.commit(self.draft(self.dealt(rows), **notes))
        return self.read()

    def draft(
        self,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None] | None = None,
        **notes,
    ) -> Manifest:
        """Stage a complete new version, which is invisible to readers until committed."""
        folder = f"data-{uuid4().hex}"
        if write_fn:
            write_fn(rows, f"{self.path}/{folder}")
        else:
            rows.write.options(**self._write_options).parquet(f"{self.path}/{folder}")
        return Manifest(rows.schema.jsonValue(), {"all": folder}, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_expr: Column,
        emptied: Collection[int] = (),
        **notes,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``emptied``."""
        added = self._write_partitions(rows, partition_expr)
        replaced = {*map(str, emptied), *added}
        folders = self._manifest.folders if self._manifest else {}
        retained = {
            name: folders[name]
            for name in folders
            if name.partition("+")[0] not in replaced
        }
        self.commit(Manifest(rows.schema.jsonValue(), retained | added, notes))

    def append_partitions(
        self, rows: DataFrame, partition_expr: Column, **notes
    ) -> None:
        """Append ``rows`` to their partitions without reading or rewriting existing data."""
        folders = self._write_partitions(rows, partition_expr)
        self.append(Manifest(rows.schema.jsonValue(), folders, notes))

    def append(self, staged: Manifest) -> None:
        """Commit a staged write as an append to the existing data."""
        existing = self._manifest.folders if self._manifest else {}
        added = {
            f"{name}+{self._last_version + 1}": path
            for name, path in staged.folders.items()
        }
        self.commit(replace(staged, folders=existing | added))

    def commit(self, manifest: Manifest) -> None:
        """Publish a staged manifest as the current table version."""
        # Maintenance writes between streaming runs preserve the last committed batch ID.
        inherit_batch_id = self._batch_id is None and self._manifest is not None
        manifest = replace(
            manifest,
            batch_id=self._manifest.batch_id if inherit_batch_id else self._batch_id,
        )
        version = self._last_version + 1
        previous_folders = set(self.folders() if self._manifest else ())
        get_manifest_location(self.spark, self.path, version).create_text(
            json.dumps(asdict(manifest))
        )
        self._last_version, self._manifest = version, manifest
        self.written |= set(self.folders()) - previous_folders
        self.superseded |= previous_folders - set(self.folders())
        log.info("Published version %d of %s", version, self.path)

    def _write_partitions(
        self, rows: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        folder = f"data-{uuid4().hex}"
        rebalanced_df = rows.withColumn("_part", partition_expr).hint(
            "rebalance", "_part"
        )
        rebalanced_df.write.parquet(f"{self.path}/{folder}", partitionBy="_part")
        names = StoragePath(self.spark, f"{self.path}/{folder}").names_descending(
            "_part=*"
        )
        return {name.removeprefix("_part="): f"{folder}/{name}" for name in names}

    def _current(self) -> Manifest:
        if self._manifest is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._manifest

    def _find_last_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""

        def is_absent(version: int) -> bool:
            return not get_manifest_location(self.spark, self.path, version).exists()

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_absent
            )
            - 1
        )


class Output:
    """The folder in which a job publishes its tables.

    Without ``output_dir``, tables are written to scratch space and last until the application ends.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, batch_id: int | None = None
    ):
        self.spark = spark
        self.path = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, "output")
        )
        self.opened: list[Table] = []
        self._batch_id = batch_id

    def table(self, name: str) -> Table:
        table = Table(self.spark, f"{self.path}/{name}", self._batch_id)
        self.opened.append(table)
        return table

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return a DataFrame over the written files."""
        return self.table(name).replace(rows)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently. Each is committed independently."""
        published_dfs = run_concurrently(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )
        return dict(zip(tables, published_dfs))
