"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from candlemill import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled runs reuse more expressions than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Price data compresses well and its window functions are expensive, so even a small partition justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a table's partition directories on the driver is faster than launching a job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming state has no watermark to evict it, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("candlemill").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_shared_dir()


@cache
def _get_local_shared_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="candlemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/candlemill-{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, partition_by: Iterable[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss.

    The scratch subdirectory is deleted when the application exits. ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, overlapping independent Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
