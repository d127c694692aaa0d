from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulscope.llm.corpus import read_corpus_table
from haulscope.llm.queries import balanced_shards
from haulscope.llm.sharding import (
    SlotMap,
    SlotMapStore,
    _ShardBalancer,
    compute_record_stats,
    rebalance,
    find_records_to_move,
    write_shards,
)
from tests.support import to_tuples


def get_shard_sizes(records_df, slot_map) -> list[int]:
    return sorted(
        size for _, size in records_df.groupBy(slot_map.shard()).sum("size").collect()
    )


def test_documents_have_correct_stats_and_contiguous_positions(cluster_like, corpus):
    folder, texts = corpus
    rows = balanced_shards(cluster_like, folder).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    shard_sizes = Counter(dict.fromkeys(range(8), 0))
    slot_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
        slot_sizes[row.virtual_slot, row.shard] += row.size
    for shard in shard_sizes:
        records = sorted(
            (r.virtual_slot, r.doc_id, r.slot) for r in rows if r.shard == shard
        )
        assert [record[2] for record in records] == list(range(len(records)))
    assert len(shard_sizes) == 8 and len(slot_sizes) == len(
        {slot for slot, _ in slot_sizes}
    )
    imbalance = max(shard_sizes.values()) - min(shard_sizes.values())
    assert imbalance <= (
        max(slot_sizes.values()) if len(rows) < 100 else shard_sizes.total() / 8000
    )


def test_adding_shard_moves_proportional_share_and_retains_old_versions(spark, out):
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'one text', repeat('x', int(id * id % 900))) AS text",
    )
    records_df = compute_record_stats(documents_df)
    store = SlotMapStore(spark, out)
    eight_shard_map = rebalance(records_df, store, 8, tolerance=0.005)
    assert rebalance(records_df, store, 8, tolerance=0.005) == eight_shard_map

    nine_shard_map = rebalance(records_df, store, 9, tolerance=0.005)
    move_counts = Counter(
        row.new_shard
        for row in find_records_to_move(
            records_df, eight_shard_map, nine_shard_map
        ).collect()
    )
    assert (
        move_counts.total() == pytest.approx(30_000 / 9, rel=0.35)
        and move_counts[8] > 0.97 * move_counts.total()
    )
    seven_shard_map = rebalance(records_df, store, 7, tolerance=0.005)
    for slot_map in (eight_shard_map, nine_shard_map, seven_shard_map):
        sizes = get_shard_sizes(records_df, slot_map)
        assert len(sizes) == slot_map.n_shards and sizes[-1] < 1.006 * sizes[0]
    assert (store.version(eight_shard_map.version), store.newest()) == (
        eight_shard_map,
        seven_shard_map,
    )
    with pytest.raises(FileExistsError):
        store.add(nine_shard_map)
    with pytest.raises(ValueError, match="at least one shard"):
        rebalance(records_df, store, 0)


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 99)), min_size=1),
    st.integers(1, 6),
)
def test_no_single_slot_move_reduces_imbalance_after_rebalancing(slots, n_shards):
    shards, sizes = zip(*slots)
    assignments = _ShardBalancer(shards, sizes, n_shards).even_out(0)
    shard_sizes = [
        sum(size for assigned, size in zip(assignments, sizes) if assigned == shard_id)
        for shard_id in range(n_shards)
    ]
    assert sum(shard_sizes) == sum(sizes) and max(assignments) < n_shards
    assert all(
        shard_sizes[assigned] - min(shard_sizes) <= size
        for assigned, size in zip(assignments, sizes)
        if size
    )


def test_written_shards_contain_each_document_once(spark, odd_corpus, odd_texts, out):
    slot_map = SlotMap(1, 2, [0, 1, 1])
    write_shards(read_corpus_table(spark, odd_corpus, "documents"), slot_map, out)
    written_df = spark.read.parquet(out)
    assert sorted(
        (doc_id, text or "") for doc_id, text in to_tuples(written_df, "doc_id", "text")
    ) == list(odd_texts.items())
    assert written_df.filter(slot_map.shard() != written_df.shard).isEmpty()
