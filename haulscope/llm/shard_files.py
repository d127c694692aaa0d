"""Versioned shard storage that applies slot map changes by copying only the reassigned slots.

The initial write contains all documents; each later write contains only those that moved::

    written-0000000002.json
    documents-5f0c.../shard=0/part-00000.parquet

A slot is read from the latest write that moved it. Storage is append-only, so a training run can
keep reading a pinned version. A write is committed only once its JSON manifest exists.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from haulscope.llm.sharding import SlotMap, SlotMapStore, write_shards
from haulscope.operators.summaries import create_empty_df, union_all
from haulscope.sources.files import StoragePath


class ShardFiles:
    """Documents stored in ``folder`` and sharded by the slot map versions in ``map_store``.

    All columns are preserved except ``virtual_slot`` and ``shard``, which are overwritten. Rows
    with a null ID are dropped, rows are deduplicated by ID, and null texts stay null. A shard with
    no documents is read as an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, folder: str, map_store: SlotMapStore):
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._maps = map_store

    def versions(self) -> list[int]:
        """Return the committed slot map versions, newest first."""
        manifest_names = self._folder.names_descending("written-*.json")
        return [
            int(name.removeprefix("written-").removesuffix(".json"))
            for name in manifest_names
        ]

    def write(self, documents: DataFrame, slot_map: SlotMap) -> None:
        """Write the full corpus, failing if the directory already has a committed version."""
        if self.versions():
            raise FileExistsError(f"{self._folder.path} already holds shards")
        self._add(documents, slot_map)

    def follow(self, slot_map: SlotMap) -> None:
        """Copy the slots reassigned by a newer map, reading only their previous shards."""
        current_map = self._history(None)[0]
        if slot_map.version > current_map.version:
            assignments = enumerate(
                zip(current_map.shards, slot_map.shards, strict=True)
            )
            self._add(
                self._slots(slot for slot, (old, new) in assignments if old != new),
                slot_map,
            )

    def shard(self, shard_id: int, version: int | None = None) -> DataFrame:
        """Read one shard as of a committed version, defaulting to the latest."""
        shards = self._history(version)[0].shards
        return self._slots(
            (slot for slot, shard in enumerate(shards) if shard == shard_id), version
        )

    def document(self, doc_id: int) -> DataFrame:
        """Return the row with this ID, if any, reading only the partition that contains its slot."""
        key_df = self._spark.range(1).select(lit(doc_id).alias("doc_id"))
        slot = key_df.select(self._history(None)[0].slot()).first()[0]
        return self._slots([slot]).filter(col("doc_id") == doc_id)

    def _add(self, documents: DataFrame, slot_map: SlotMap) -> None:
        data_dir = f"documents-{uuid4().hex}"
        slotted_df = documents.drop("shard").withColumn("virtual_slot", slot_map.slot())
        write_shards(slotted_df, slot_map, (self._folder / data_dir).path)
        shard_dirs = list((self._folder / data_dir).names_descending("shard=*"))
        manifest = {
            "folder": data_dir,
            "shards": shard_dirs,
            "schema": slotted_df.schema.jsonValue(),
        }
        self._record(slot_map.version).create_text(json.dumps(manifest))

    def _slots(self, slots: Iterable[int], version: int | None = None) -> DataFrame:
        history = self._history(version)
        slots_by_version = defaultdict(list, {history[-1].version: []})
        for slot in slots:
            transitions = zip(history, history[1:])
            reassigning_maps = (
                new for new, old in transitions if new.shards[slot] != old.shards[slot]
            )
            slots_by_version[next(reassigning_maps, history[-1]).version].append(slot)
        return union_all(
            self._read(write_version, slot_ids, history[0])
            for write_version, slot_ids in slots_by_version.items()
        )

    def _read(self, version: int, slots: list[int], slot_map: SlotMap) -> DataFrame:
        """Read slots from one write, whose shard assignments for them must match ``slot_map``."""
        manifest = json.loads(self._record(version).read_text())
        schema = StructType.fromJson(manifest["schema"])
        shard_dirs = {f"shard={slot_map.shards[slot]}" for slot in slots} & set(
            manifest["shards"]
        )
        if not shard_dirs:
            return create_empty_df(self._spark, schema).withColumn(
                "shard", slot_map.shard()
            )
        paths = (
            f"{self._folder.path}/{manifest['folder']}/{shard_dir}"
            for shard_dir in shard_dirs
        )
        df = self._spark.read.schema(schema).parquet(*paths)
        slot_filter = f"virtual_slot IN ({', '.join(map(str, slots))})"
        return df.filter(slot_filter).withColumn("shard", slot_map.shard())

    def _history(self, version: int | None) -> list[SlotMap]:
        """Return the committed slot maps up to and including ``version``, newest first."""
        committed_versions = [
            v for v in self.versions() if version is None or v <= version
        ]
        if not committed_versions or version not in (None, committed_versions[0]):
            raise FileNotFoundError(
                f"{self._folder.path} holds no such version of the shards"
            )
        return [self._maps.version(v) for v in committed_versions]

    def _record(self, version: int) -> StoragePath:
        return self._folder / f"written-{version:010d}.json"
