"""Trailing windows over series that are too long for a single task.

Each series is split into time buckets, and the windows are evaluated per bucket. This is correct for any row
whose full lookback lies within its bucket. The first rows of each bucket are computed in a second pass over
the boundary rows only: the first and last ``lookback`` rows of every bucket. These contain the exact
predecessors of each bucket's first rows, even across empty buckets and gaps of any length.

A task therefore holds either one bucket of a series or ``2 * lookback`` rows per bucket of that series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.times import to_utc_date
from candlemill.operators.keys import repartition_by_key

AddColumns = Callable[[DataFrame, WindowSpec], DataFrame]

# Intervals of a minute or longer have so few bars per day that one-day buckets would hold only boundary rows.
SPARSE_INTERVAL = r"^\d+(m|h|d)$"
SPARSE_BUCKET_DAYS = 64


def apply_intraday_windows(
    bars: DataFrame, lookback: int, add_columns: AddColumns
) -> DataFrame:
    """Apply window functions per ticker and interval, in buckets of at most about 90,000 bars."""
    bucket_days = F.when(
        F.col("interval").rlike(SPARSE_INTERVAL), SPARSE_BUCKET_DAYS
    ).otherwise(1)
    bucket = F.floor(F.unix_date(to_utc_date("ts")) / bucket_days)
    return apply_bucketed_windows(
        bars, ["ticker", "interval"], "ts", bucket, lookback, add_columns
    )


def apply_bucketed_windows(
    df: DataFrame,
    series_key: Sequence[str],
    time_col: str,
    bucket: Column,
    lookback: int,
    add_columns: AddColumns,
) -> DataFrame:
    """Apply ``add_columns(df, window)`` in buckets, with the same result as applying it over each full series.

    ``add_columns`` may look back at most ``lookback`` rows. ``time_col`` must be unique within a series, and
    ``bucket`` must be non-decreasing in ``time_col``.
    """
    bucket_window = Window.partitionBy(*series_key, "slot").orderBy(time_col)
    bucketed = df.withColumn("slot", bucket).withColumns(
        {
            "opens_slot": F.lag(time_col, lookback).over(bucket_window).isNull(),
            "closes_slot": F.lead(time_col, lookback).over(bucket_window).isNull(),
        }
    )
    interior_rows = add_columns(bucketed, bucket_window).where(~F.col("opens_slot"))
    boundary_rows = repartition_by_key(
        bucketed.where(F.col("opens_slot") | F.col("closes_slot")), series_key
    )
    leading_rows = add_columns(
        boundary_rows, Window.partitionBy(*series_key).orderBy(time_col)
    ).where("opens_slot")
    return interior_rows.unionByName(leading_rows).drop(
        "slot", "opens_slot", "closes_slot"
    )
