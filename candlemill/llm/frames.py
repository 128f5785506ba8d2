"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from itertools import groupby
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill import files
from candlemill.session import materialize

BROADCAST_ROWS = 500_000
INPUT_BYTES_PER_FILE = 2 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Coalesce a shuffled DataFrame to a file count based on its input size, then ``materialize`` it.

    This avoids writing one file per shuffle partition, since even small files consume buffers and threads.
    Each task still processes one shuffle partition at a time, and the target count allows one task per core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.coalesce(
            max(parallelism, _estimate_input_bytes(df) // INPUT_BYTES_PER_FILE)
        ),
        label,
    )


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that tasks can decode the text."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, to avoid name collisions with an operator's own columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def text_key() -> Column:
    """Return a 128-bit content hash of a document's full ``text``."""
    return F.md5(sanitize_text("text"))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with a null or duplicate ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )


def as_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a materialized table of narrow, fixed-width rows as the lookup side of a join.

    The table is broadcast if it has at most BROADCAST_ROWS rows. Otherwise both sides are shuffled directly into the
    join, the plan shape that lets adaptive query execution split the other side's skewed keys across tasks.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[Column], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over all preceding rows. ``order_by`` must have no ties.

    Each range partition is summed by its own task. Only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = [0]
    for partition_id in range(max(totals, default=0)):
        offsets.append(offsets[-1] + totals.get(partition_id, 0))
    partition_offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        name, partition_offset + F.sum(value).over(window) - value
    ).drop("_range")


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return an upper bound on the size of the input files of ``df``, using one size lookup per directory."""
    total_bytes = 0
    for directory, (first_file, *other_files) in groupby(
        sorted(map(unquote, df.inputFiles()), key=dirname), dirname
    ):
        file_system, path = files.resolve_hadoop_path(
            df.sparkSession, directory if other_files else first_file
        )
        total_bytes += file_system.getContentSummary(path).getLength()
    return total_bytes
