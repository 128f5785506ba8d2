"""Key-based deduplication, joins and row numbering.

Keys can be heavily skewed (one may hold a third of a table), so all grouping here reduces each input partition
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
LOOKUP_SALT_BUCKETS = 16


def first_per_key(df: DataFrame, key: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key, order_cols, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key, order_cols, F.max_by)


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    if len(order_cols) == 1:
        # Aggregating each column separately keeps this a hash aggregate and lets Catalyst prune unused columns.
        return (
            df.groupBy(*key)
            .agg(*[agg_func(name, order_cols[0]).alias(name) for name in value_cols])
            .select(df.columns)
        )
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*").select(df.columns)


def latest_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows per group by ``order_cols``, with a ``recency`` rank of 1 for the latest.

    Spark also applies limits of up to 1,000 within each input partition, so skewed groups shrink before the shuffle.
    """
    newest_first = Window.partitionBy(*group_cols).orderBy(
        *[F.desc(name) for name in order_cols]
    )
    return df.withColumn("recency", F.row_number().over(newest_first)).where(
        F.col("recency") <= count
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``. Existing keys are deduplicated before the anti join."""
    return df.join(existing.select(*key).distinct(), list(key), "left_anti").select(
        df.columns
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join to ``lookup``, which must have one row per join key and be cheap to read twice.

    The lookup is broadcast if its estimated size is small enough. Otherwise the join is salted to spread hot
    keys over several tasks. The salt is a hash of ``spread_by``, so it is deterministic across task retries.
    Adaptive execution splits those tasks further if they are still skewed.
    """
    if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(on), "left")
    salted = df.withColumn(
        "salt", F.pmod(F.hash(*spread_by), F.lit(LOOKUP_SALT_BUCKETS))
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*on, "salt"], "left").drop("salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = 16 * (len(df.columns) + 2) + F.octet_length(
        F.struct("*").cast("string")
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by key at full parallelism, for compute-heavy work on small rows.

    Adaptive execution sizes partitions by bytes and would otherwise coalesce them into a few long-running tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *key)


def with_increasing_id(
    df: DataFrame, name: str, start_after: int, order_cols: Sequence[str]
) -> DataFrame:
    """Add unique IDs greater than ``start_after`` that increase with ``order_cols``. IDs are not consecutive.

    Rows are range-partitioned rather than ranked in a single task. Ties are broken by input partition ID,
    so large numbers of duplicates are also spread across partitions.
    """
    ordered = df.withColumn(name, F.spark_partition_id()).orderBy(*order_cols, name)
    return ordered.withColumn(name, F.monotonically_increasing_id() + (start_after + 1))
