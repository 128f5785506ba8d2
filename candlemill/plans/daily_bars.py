"""Jobs that aggregate intraday bars into daily bars, for analysis or to extend and correct the daily table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY, MARKETS, RAW_DAILY, RAW_HOURLY
from candlemill.operators import rollup
from candlemill.operators.cleaning import clean_hourly_bars, deduplicate_bars
from candlemill.plans.loading import intraday_spans, stored_bars
from candlemill.session import cached
from candlemill.workspace import Data, Workspace


def hourly_to_daily_ohlcv(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate the full clean intraday history to one bar per ticker and UTC date."""
    return rollup.aggregate_by_utc_day(
        clean_hourly_bars(Workspace.of(spark, data).read(RAW_HOURLY))
    )


def session_day_ohlcv(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate intraday bars by their market's local date, so sessions spanning UTC midnight are not split."""
    workspace = Workspace.of(spark, data)
    return rollup.aggregate_by_session_day(
        deduplicate_bars(workspace.read(RAW_HOURLY)), workspace.read(MARKETS)
    )


def append_daily_from_hourly(spark: SparkSession, data: Data) -> DataFrame:
    """Append and return daily bars for the dates after each ticker's last stored date."""
    workspace = Workspace.of(spark, data)
    spans = workspace.in_scope(intraday_spans(workspace))
    return _append_daily_bars(
        workspace,
        rollup.find_days_after_last_stored(spans, stored_bars(workspace, RAW_DAILY)),
    )


def gap_fill_daily(spark: SparkSession, data: Data) -> DataFrame:
    """Append and return daily bars for all dates found only in the intraday table, including historical gaps."""
    workspace = Workspace.of(spark, data)
    missing_days = rollup.find_missing_days(
        workspace.read_dated(RAW_HOURLY), stored_bars(workspace, RAW_DAILY)
    )
    return _append_daily_bars(workspace, missing_days)


def reconcile_daily_hourly(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each ticker's daily bars against its intraday bars to find missing and partial days."""
    workspace = Workspace.of(spark, data)
    return rollup.reconcile(
        hourly_to_daily_ohlcv(spark, workspace), workspace.read(RAW_DAILY)
    )


def correct_partial_days(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert daily bars that are missing or were written before their session ended.

    Only affected partitions are rewritten. Returns the full daily table, with the ``action`` taken on each row.
    """
    workspace = Workspace.of(spark, data)
    existing_bars = stored_bars(workspace, RAW_DAILY)
    changes = workspace.table(RAW_DAILY).upsert(
        rollup.find_daily_upserts(
            hourly_to_daily_ohlcv(spark, workspace), existing_bars
        )
    )
    unchanged_bars = existing_bars.join(
        changes.where(F.col("action") == "updated"), list(DAILY_KEY), "left_anti"
    )
    return unchanged_bars.withColumn("action", F.lit("kept")).unionByName(changes)


def _append_daily_bars(workspace: Workspace, days: DataFrame) -> DataFrame:
    with cached(days):
        return workspace.table(RAW_DAILY).append(
            rollup.build_daily_bars(partial(workspace.read_dated, RAW_HOURLY), days)
        )
