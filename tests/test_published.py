from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, upper

from haulscope.session import run_concurrently
from haulscope.sources import scratch
from haulscope.sources.catalog import read_table
from haulscope.sources.published import Output, Table
from tests.support import make_df, to_tuples


def pairs(spark, *rows):
    return make_df(spark, "k long, v string", rows)


def read_sorted_rows(spark, path):
    return sorted(to_tuples(Table(spark, path).read()))


def test_failed_write_preserves_previous_version(spark, out):
    Table(spark, out).replace(pairs(spark, (1, "old")))
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) AS k")
    with pytest.raises(PySparkException, match="stop"):
        Table(spark, out).replace(failing_df)
    assert read_sorted_rows(spark, out) == [(1, "old")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, out):
    table = Table(spark, out)
    snapshot_df = table.replace(pairs(spark, (1, "a")))
    old_folders = table.folders()
    table.replace(snapshot_df.withColumn("v", upper("v")))
    assert (to_tuples(snapshot_df), read_sorted_rows(spark, out)) == (
        [(1, "a")],
        [(1, "A")],
    )
    assert table.unused_folders() == old_folders


def test_concurrent_writer_is_rejected(spark, out):
    first_writer = Table(spark, out)
    second_writer = Table(spark, out)
    first_writer.replace(pairs(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs(spark, (1, "second")))
    assert read_sorted_rows(spark, out) == [(1, "first")]


def test_overwrites_only_written_or_emptied_partitions(spark, out):
    table = Table(spark, out)
    partition_expr = expr("k div 10")
    table.replace_partitions(
        pairs(spark, (1, "a"), (2, "a"), (11, "a"), (21, "a")), partition_expr
    )
    unchanged_folders = table.folders([2])
    Table(spark, out).replace_partitions(
        pairs(spark, (3, "b"), (31, "b")), partition_expr, emptied=[1]
    )
    assert read_sorted_rows(spark, out) == [(3, "b"), (21, "a"), (31, "b")]
    table = Table(spark, out)
    assert table.folders([2]) == unchanged_folders and to_tuples(
        table.read([1, 3])
    ) == [(31, "b")]
    assert sorted(to_tuples(spark.read.parquet(*table.folders()))) == read_sorted_rows(
        spark, out
    )


def test_appended_rows_persist_until_partition_is_overwritten(spark, out):
    table = Table(spark, out)
    for value in "ab":
        table.append_partitions(pairs(spark, (1, value), (10, value)), col("k"))
    assert (
        sorted(to_tuples(table.read([1]))) == [(1, "a"), (1, "b")]
        and not table.superseded
    )
    table.replace_partitions(pairs(spark, (1, "c")), col("k"))
    assert read_sorted_rows(spark, out) == [(1, "c"), (10, "a"), (10, "b")]


def test_resolves_latest_table_version(spark, out):
    for version in range(9):
        Table(spark, out).replace(spark.range(0), number=version)
        assert Table(spark, out).notes == {"number": version}


def test_retried_batch_replaces_previous_attempt(spark, out):
    Table(spark, out, batch_id=0).replace_partitions(
        pairs(spark, (0, "kept")), col("k")
    )
    for row in [(1, "first attempt"), (2, "second attempt")]:
        Table(spark, out, batch_id=1).replace_partitions(pairs(spark, row), col("k"))
    assert read_sorted_rows(spark, out) == [(0, "kept"), (2, "second attempt")]


def test_published_table_takes_precedence_over_source_file(spark, source):
    source_dir = source(products=[{}, {}])
    Output(spark, source_dir).publish(
        "products", read_table(spark, source_dir, "products").limit(1)
    )
    assert read_table(spark, source_dir, "products").count() == 1


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(scratch.shared_folder(spark).removeprefix("file:"))
    for file in scratch.materialize(spark.range(3)).inputFiles():
        assert Path(file.removeprefix("file://")).is_relative_to(shared_dir)


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        (temp_df,) = run_concurrently(spark, scratch.materialize, [spark.range(3)])
    assert retained_df.count() == 3
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    class ClusterSession:
        conf = {}

        class sparkContext:
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(ClusterSession)
