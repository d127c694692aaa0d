"""Execution helpers for corpus operators: checkpointing and mapping over small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from io import BytesIO
from itertools import islice
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import haulscope
from haulscope.session import using_settings
from haulscope.sources.files import TemporaryFolder
from haulscope.sources.scratch import (
    new_scratch_path,
    shared_folder,
    short_lived_scratch,
)

# Maximum input size passed to Python code at a time, unless a single row is larger.
SLICE_BYTES = 1024 * 1024
OUTPUT_ROWS = 8192

# A checkpointed step's shuffle files are never read again, so they can be cleaned up immediately.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
}

_apps_with_shipped_package: set[str] = set()
_lock = Lock()


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the cluster's shared storage and read it back, truncating its lineage."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to checkpoint its result and then delete its intermediate checkpoints."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "result")
        with short_lived_scratch(df.sparkSession):
            return _write_and_reload(operator(df, *args, **kwargs), path)

    return wrapper


def run_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, checkpointing each result and then deleting earlier checkpoints."""
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        checkpoint_dir = TemporaryFolder(spark, shared_folder(spark))
        with short_lived_scratch(spark):
            df = _write_and_reload(step(df), f"{checkpoint_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = checkpoint_dir
    return df


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to small, non-empty Arrow batches to produce the columns in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                yield pa.record_batch(list(batch_fn(sub_batch)), schema=arrow_schema)

    _ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_partition_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows, in order and as tuples, through the ``partition_fn`` generator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch for batch in batches for sub_batch in _split_batch(batch)
        )
        results = partition_fn(
            row for sub_batch in sub_batches for row in iter_rows(sub_batch)
        )
        while chunk := list(islice(results, OUTPUT_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    _ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with using_settings(spark, STEP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _apps_with_shipped_package:
            return
        package_dir = Path(haulscope.__file__).parent
        zip_buffer = BytesIO()
        # A package imported from an archive came via --py-files and is already on the executors.
        if package_dir.is_dir():
            with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            zip_file = (
                TemporaryFolder(spark, shared_folder(spark)) / "haulscope-code.zip"
            )
            zip_file.create_bytes(zip_buffer.getvalue())
            spark.sparkContext.addPyFile(zip_file.path)
        _apps_with_shipped_package.add(app_id)
