"""Size-balanced sharding using a fixed set of virtual slots.

Each document ID hashes permanently to one of a few thousand slots, and a small slot map assigns
each slot to a shard. Rebalancing or changing the shard count sums the bytes per slot and updates
the map, so only documents in reassigned slots move.

Each update is stored as a new version, so readers of older shards can still locate a document.
Documents are processed only with built-in DataFrame functions. Rebalancing is planned from one row
per slot, regardless of corpus size.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    pmod,
    row_number,
    split,
    xxhash64,
)

from haulscope.llm.corpus import select_document_texts, deduplicate_by_id
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.sources.files import StoragePath

N_SLOTS = 4096
# Shards are balanced when their sizes differ by at most this fraction of the mean size.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping: ``shards[slot]`` is the shard assigned to a slot."""

    version: int
    n_shards: int
    shards: list[int]

    def slot(self) -> Column:
        """Return the virtual slot for the ``doc_id`` column, which is stable across versions."""
        return pmod(xxhash64(col("doc_id").cast("bigint")), len(self.shards)).cast(
            "int"
        )

    def shard(self) -> Column:
        return _lookup_by_slot(self.shards, self.slot()).cast("int")


class SlotMapStore:
    """Append-only store of slot map versions, with one small JSON file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = StoragePath(spark, folder)

    def newest(self) -> SlotMap | None:
        name = next(self._folder.names_descending("slot-map-*.json"), None)
        return self._read(self._folder / name) if name else None

    def version(self, version: int) -> SlotMap:
        return self._read(self._file(version))

    def add(self, slot_map: SlotMap) -> SlotMap:
        """Save a new version, failing if a concurrent writer has already created it."""
        self._file(slot_map.version).create_text(json.dumps(asdict(slot_map)))
        return slot_map

    def _file(self, version: int) -> StoragePath:
        return self._folder / f"slot-map-{version:010d}.json"

    @staticmethod
    def _read(path: StoragePath) -> SlotMap:
        return SlotMap(**json.loads(path.read_text()))


def compute_record_stats(documents: DataFrame) -> DataFrame:
    """Checkpoint ``doc_id``, ``size`` and ``text_crc32`` per document, reading each text only once.

    The size is the full UTF-8 byte length plus one byte for a separator. Null text is treated as
    empty. Rows with a null ID are dropped, rows are deduplicated by ID, and other columns are
    ignored. Identical texts remain separate records, so duplicates cannot skew a single shard.
    """
    text_bytes = col("text").cast("binary")
    size = length(text_bytes).cast("bigint") + 1
    stat_cols = [size.alias("size"), crc32(text_bytes).alias("text_crc32")]
    return checkpoint_to_storage(
        select_document_texts(documents).select("doc_id", *stat_cols)
    )


def rebalance(
    records: DataFrame,
    map_store: SlotMapStore,
    n_shards: int,
    tolerance: float = TOLERANCE,
    n_slots: int = N_SLOTS,
) -> SlotMap:
    """Rebalance the latest map across ``n_shards`` shards by byte size, and save it if it changed.

    ``records`` must have ``doc_id`` and ``size``. The initial map assigns ``n_slots`` slots
    round-robin and permanently fixes the slot count. Shard sizes end up within ``tolerance`` of
    each other or, if slots are too coarse for that, less than one slot apart. Ties go to the lower
    slot and shard. If ``records`` is empty, only the slots of removed shards are reassigned.
    """
    current_map = map_store.newest()
    if not 0 < n_shards <= (len(current_map.shards) if current_map else n_slots):
        raise ValueError(
            "There must be at least one shard, and at least one slot for each"
        )
    current_map = current_map or map_store.add(
        SlotMap(1, n_shards, [slot % n_shards for slot in range(n_slots)])
    )
    slot_sizes = _aggregate_per_slot(records, current_map, F.sum("size"))
    shards = _ShardBalancer(current_map.shards, slot_sizes, n_shards).even_out(
        tolerance
    )
    if (n_shards, shards) == (current_map.n_shards, current_map.shards):
        return current_map
    return map_store.add(SlotMap(current_map.version + 1, n_shards, shards))


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a zero-based, contiguous ``position`` within each shard.

    Records in a shard are ordered by slot and ID. Each slot is numbered independently and offset
    by the row count of the shard's preceding slots, so no task has to sort a whole shard.
    """
    shard_counts = [0] * slot_map.n_shards
    slot_offsets = []
    for shard, count in zip(
        slot_map.shards, _aggregate_per_slot(records, slot_map, F.count("*"))
    ):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    slot_row_number = row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id")
    )
    return records.withColumn("virtual_slot", slot_map.slot()).withColumns(
        {
            "shard": slot_map.shard(),
            "position": _lookup_by_slot(slot_offsets, col("virtual_slot"))
            + slot_row_number
            - 1,
        }
    )


def find_records_to_move(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return ``doc_id``, ``old_shard`` and ``new_shard`` for records whose shard has changed."""
    assignments = records.select(
        "doc_id", old_map.shard().alias("old_shard"), new_map.shard().alias("new_shard")
    )
    return assignments.filter("old_shard != new_shard")


def write_shards(documents: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write documents to a new directory partitioned by ``shard``; a shard can span many tasks.

    Rows are deduplicated by ID. All columns are preserved except ``shard``, which is overwritten.
    """
    sharded_df = deduplicate_by_id(documents).withColumn("shard", slot_map.shard())
    sort_cols = [col("shard"), slot_map.slot(), col("doc_id")]
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(folder, partitionBy="shard")


class _ShardBalancer:
    """Greedy rebalancer that tracks each shard's slots as sorted ``(size, slot)`` pairs."""

    def __init__(self, shards: Sequence[int], slot_sizes: Sequence[int], n_shards: int):
        self._shards = [shard % n_shards for shard in shards]
        self._held: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        self._loads = [0] * n_shards
        entries = sorted(
            ((size, slot) for slot, size in enumerate(slot_sizes) if size), reverse=True
        )
        for entry in entries:
            if shards[entry[1]] < n_shards:
                self._put(entry, shards[entry[1]])
        for entry in entries:
            if shards[entry[1]] >= n_shards:
                self._put(entry, self._loads.index(min(self._loads)))

    def even_out(self, tolerance: float) -> list[int]:
        """Balance the shards and return the slot-to-shard assignments.

        Every move or swap reduces the sum of squared loads, so the loop terminates.
        """
        allowed_gap = tolerance * sum(self._loads) / len(self._loads)
        while True:
            target = self._loads.index(min(self._loads))
            load_limit = self._loads[target] + allowed_gap
            overloaded = [
                shard for shard, load in enumerate(self._loads) if load > load_limit
            ]
            overloaded.sort(key=lambda shard: -self._loads[shard])
            if not any(self._trade(source, target) for source in overloaded):
                return self._shards

    def _trade(self, source: int, target: int) -> bool:
        """Try to narrow the load gap between two shards, and return whether anything moved.

        Move the slot whose size is closest to half the gap. If every slot is too large, swap the
        pair whose size difference is closest to half the gap.
        """
        gap = self._loads[source] - self._loads[target]
        outgoing = _find_closest_slot(self._held[source], gap / 2)
        if outgoing[0] < gap:
            self._move(outgoing, source, target)
            return True
        if not self._held[target]:
            return False
        swaps = (
            (entry, _find_closest_slot(self._held[target], entry[0] - gap / 2))
            for entry in self._held[source]
        )
        outgoing, incoming = min(
            swaps, key=lambda swap: abs(swap[0][0] - swap[1][0] - gap / 2)
        )
        if not 0 < outgoing[0] - incoming[0] < gap:
            return False
        self._move(outgoing, source, target)
        self._move(incoming, target, source)
        return True

    def _move(self, entry: tuple[int, int], source: int, target: int) -> None:
        self._held[source].remove(entry)
        self._loads[source] -= entry[0]
        self._put(entry, target)

    def _put(self, entry: tuple[int, int], shard: int) -> None:
        insort(self._held[shard], entry)
        self._loads[shard] += entry[0]
        self._shards[entry[1]] = shard


def _find_closest_slot(
    entries: list[tuple[int, int]], target_size: float
) -> tuple[int, int]:
    idx = bisect_left(entries, (target_size,))
    return min(
        entries[max(idx - 1, 0) : idx + 1],
        key=lambda entry: abs(entry[0] - target_size),
    )


def _aggregate_per_slot(
    records: DataFrame, slot_map: SlotMap, agg_expr: Column
) -> list[int]:
    values_by_slot = dict(records.groupBy(slot_map.slot()).agg(agg_expr).collect())
    return [values_by_slot.get(slot, 0) for slot in range(len(slot_map.shards))]


def _lookup_by_slot(values: Iterable[int], slot: Column) -> Column:
    """Index a constant array, encoded as one string because per-element literals are slow to build."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[slot]
