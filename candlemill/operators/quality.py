"""Data quality checks on raw bars. Built-in checks run in a single pass; callers can add custom SQL checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY, HOURLY_KEY
from candlemill.functions.times import timestamp_literal
from candlemill.operators.frames import full_outer_join_all, union_all

CLOCK_TOLERANCE = timedelta(minutes=5)

# Maps each count column to its reported check name and severity level.
HOURLY_CHECKS = {
    "duplicate_keys": ("hourly_duplicate_keys", "error"),
    "null_prices": ("hourly_null_prices", "error"),
    "future_timestamps": ("hourly_future_timestamps", "warn"),
}
DAILY_CHECKS = {
    "duplicate_keys": ("daily_duplicate_dates", "error"),
    "null_prices": ("daily_missing_prices", "error"),
}


@dataclass(frozen=True)
class Check:
    """A custom quality check. ``query`` is SQL that returns ``ticker`` and ``value``.

    Reference tables in braces, e.g. ``{raw_daily_prices}``, and parameters with a colon, e.g. ``:min_close``.
    """

    name: str
    query: str
    level: str | None = None


def has_missing_price() -> Column:
    """Check whether a bar's open or close is null."""
    return F.col("open").isNull() | F.col("close").isNull()


def count_rows_per_key(bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count all rows (``n_rows``) and rows with a missing price (``null_prices``) per key."""
    return bars.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_missing_price()).alias("null_prices"),
    )


def run_hourly_checks(
    key_counts: DataFrame, group_cols: Sequence[str], now: datetime
) -> DataFrame:
    """Run the intraday checks per group on the output of ``count_rows_per_key``, with one column per check."""
    in_future = F.col("ts") > timestamp_literal(now + CLOCK_TOLERANCE)
    future_rows = F.sum(F.when(in_future, F.col("n_rows")).otherwise(0))
    return key_counts.groupBy(*group_cols).agg(
        *_common_check_aggs(), future_rows.alias("future_timestamps")
    )


def run_hourly_checks_per_ticker(bars: DataFrame, now: datetime) -> DataFrame:
    """Run the intraday checks for every ticker, with one column per check."""
    return run_hourly_checks(count_rows_per_key(bars, HOURLY_KEY), ["ticker"], now)


def run_daily_checks_per_ticker(
    bars: DataFrame, since: date | None = None
) -> DataFrame:
    """Run the daily checks for every ticker, with one column per check. Skip rows dated before ``since``, if given."""
    if since is None:
        return (
            count_rows_per_key(bars, DAILY_KEY)
            .groupBy("ticker")
            .agg(*_common_check_aggs())
        )
    return fill_missing_tickers(
        run_daily_checks_per_ticker(bars.where(F.col("date") >= since)), bars
    )


def fill_missing_tickers(check_results: DataFrame, df: DataFrame) -> DataFrame:
    """Add zero-filled rows for tickers in ``df`` that have no check results."""
    return full_outer_join_all(
        [check_results, df.select("ticker").distinct()], ["ticker"]
    ).fillna(0)


def unpivot_check_results(
    check_results: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot results to one row per ticker and check, with ``name``, ``level`` and ``value``."""
    check_structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(level).alias("level"),
            F.col(count_col).alias("value"),
        )
        for count_col, (name, level) in checks.items()
    ]
    return check_results.select("ticker", F.inline(F.array(*check_structs)))


def run_custom_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run custom checks and union their result rows. Parameters are bound, never interpolated into the SQL."""
    return union_all(
        spark.sql(check.query, args=dict(parameters), **tables).select(
            "ticker",
            F.lit(check.name).alias("name"),
            F.lit(check.level or "info").alias("level"),
            F.col("value").cast("bigint"),
        )
        for check in checks
    )


def _common_check_aggs() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("n_rows") > 1).alias("duplicate_keys"),
        F.sum("null_prices").alias("null_prices"),
    ]
