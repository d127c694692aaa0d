"""Spark session creation and helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 9
# Compressed size. The same rows take about 20x as much memory during a sort or aggregation.
SMALL_TASK_BYTES = 8 * 1024 * 1024

# The jobs are tuned for these settings, but their results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("haulscope")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's inputs, or a very large value if it is unknown."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the DataFrame's input files, fetched from the JVM in bulk rather than one by one."""
    json_mapper = rows.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return sorted(
        map(unquote, json.loads(json_mapper.writeValueAsString(rows._jdf.inputFiles())))
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the stored size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return stored_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Temporarily use small input splits and at least ``partitions`` shuffle partitions.

    If ``partitions`` scales with the input size, a sort or aggregation gets more tasks as the input
    grows, rather than larger ones. Only actions that run inside the block are affected.
    """
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SMALL_TASK_BYTES)
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SMALL_TASK_BYTES),
        "spark.sql.shuffle.partitions": str(
            max(get_shuffle_partitions(spark), partitions)
        ),
    }
    with using_settings(spark, settings):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so small jobs use cores large ones leave idle.

    Results are returned in the order of ``items``. If one action fails, the others still run to
    completion before the exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread needs its own copy of the caller's context and Spark job properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
