"""Utilities to limit executor off-heap memory usage, which accumulates across consecutive operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

SMALL_BUFFERS = {
    # At Spark's default of 64 MB, the buffers on both sides of a Python task use several hundred megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    # Each vectored I/O thread retains a native buffer the size of the largest column chunk it has read.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def limit_buffers(spark: SparkSession) -> None:
    """Configure small Parquet read buffers and Arrow batches, without overriding existing session settings."""
    for setting, value in SMALL_BUFFERS.items():
        if all(
            spark.conf.get(name, None) is None
            for name in (setting, f"spark.hadoop.{setting}")
        ):
            spark.conf.set(setting, value)


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch generator to release unused memory to the operating system once it is exhausted.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of any previous task.
    """

    @wraps(task)
    def wrapper(*args: object, **kwargs: object) -> Iterator:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))

    return wrapper
