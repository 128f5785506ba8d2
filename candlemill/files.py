"""Helpers for small metadata files on any file system Spark uses: local, HDFS or an object store."""

import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since fetching thousands of entries one by one over Py4J would take seconds.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the last file number in a gapless series from 1 (0 if empty). Uses O(log n) lookups and no listing."""
    upper = 1
    while exists(spark, path_of(upper)):
        upper *= 2
    return (
        bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda number: not exists(spark, path_of(number)),
        )
        - 1
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a file or a folder's entries, along with their total size."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(fs.listStatus(hadoop_path))
        .mkString("\n")
    )
    metadata = sorted(
        re.findall(r"(?:path|length|modification_time)=[^;]*", entry)
        for entry in entries.splitlines()
    )
    return hashlib.sha256(
        repr((metadata, fs.getContentSummary(hadoop_path).getLength())).encode()
    ).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
