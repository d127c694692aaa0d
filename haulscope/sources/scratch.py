"""Intermediate results in the cluster's shared checkpoint folder, safe from executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from haulscope.session import is_local_mode, using_settings
from haulscope.sources.files import TemporaryFolder

# Version 2 stores ascending numbers as differences, so that line numbers take next to no space.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
MAX_OPEN_FILES = 16

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch folder", default=None
)
_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if folder := configured or spark.sparkContext.getCheckpointDir():
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below the shared folder, whose contents last as long as the application."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Free the scratch space used in a block when it ends, as a job that never ends must."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute the rows once, store them as Parquet, and continue from the stored copy.

    This cuts the lineage, lets later steps read only the columns they need, and reveals the true
    size of the result, so that a join with it is a broadcast if it turns out small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_packed(
    rows: DataFrame, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Like ``materialize``, for a result as large as the input: it is stored in far less space.

    A task keeps a file open for each of the few values of ``partition_by``, and so sorts no rows.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with using_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    ):
        rows.write.save(
            path, "parquet", partitionBy=partition_by, **_PARQUET_WRITE_OPTIONS
        )
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared = shared_folder(spark)
    owner = (spark.sparkContext.applicationId, shared)
    with _lock:
        if owner not in _application_folders:
            _application_folders[owner] = TemporaryFolder(spark, shared)
        return _application_folders[owner]
