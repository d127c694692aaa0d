from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from haulscope.llm.corpus import read_corpus_table
from haulscope.llm.shard_files import ShardFiles
from haulscope.llm.sharding import SlotMap, SlotMapStore, find_records_to_move
from tests.llm.corpora import make_documents_df
from tests.support import to_multiset, to_tuples

# Slots 0 and 1 move to a new shard, then slot 0 moves back to the shard that still has its old copy.
SLOT_MAPS = [
    SlotMap(1, 2, [0, 1, 0, 1]),
    SlotMap(2, 3, [2, 2, 0, 1]),
    SlotMap(3, 3, [0, 2, 0, 1]),
]


@pytest.fixture
def files(spark, tmp_path, out) -> ShardFiles:
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    for slot_map in SLOT_MAPS:
        store.add(slot_map)
    return ShardFiles(spark, out, store)


def test_copies_only_moved_documents_and_keeps_every_version_complete(
    spark, files, out
):
    documents_df = make_documents_df(
        spark, {doc_id: f"text {doc_id % 5}" for doc_id in range(60)}
    )
    files.write(documents_df, SLOT_MAPS[0])
    for slot_map in [*SLOT_MAPS, SLOT_MAPS[-1]]:
        files.follow(slot_map)
    for slot_map in SLOT_MAPS:
        for shard_id in range(3):
            shard_df = files.shard(shard_id, slot_map.version)
            assert to_multiset(shard_df, "doc_id", "text") == to_multiset(
                documents_df.filter(slot_map.shard() == shard_id)
            )

    n_moved = sum(
        find_records_to_move(documents_df, *pair).count()
        for pair in zip(SLOT_MAPS, SLOT_MAPS[1:])
    )
    assert (
        spark.read.parquet(*map(str, Path(out).rglob("*.parquet"))).count()
        == 60 + n_moved
    )
    result_df = files.document(7)
    assert (
        to_tuples(result_df, "text") == [("text 2",)] and files.document(60).isEmpty()
    )
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1


def test_resharding_preserves_edge_case_rows(spark, files, odd_corpus, odd_texts):
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    clashing_columns = dict.fromkeys(["shard", "virtual_slot"], documents_df.lang)
    files.write(documents_df.withColumns(clashing_columns), SLOT_MAPS[0])
    files.follow(SLOT_MAPS[2])
    rows = (
        row
        for shard_id in range(3)
        for row in to_tuples(files.shard(shard_id), "doc_id", "text")
    )
    assert sorted((doc_id, text or "") for doc_id, text in rows) == list(
        odd_texts.items()
    )
    with pytest.raises(FileNotFoundError):
        files.shard(0, version=2)


def test_commits_empty_write_but_not_failed_write(spark, files):
    failing_df = spark.range(3).selectExpr(
        "id AS doc_id", "if(id = 2, raise_error('stop'), '') text"
    )
    with pytest.raises(PySparkException, match="stop"):
        files.write(failing_df, SLOT_MAPS[0])
    files.write(make_documents_df(spark, {}), SLOT_MAPS[0])
    files.follow(SLOT_MAPS[1])
    assert files.versions() == [2, 1] and files.shard(2).isEmpty()
    with pytest.raises(FileExistsError):
        files.write(failing_df, SLOT_MAPS[2])
