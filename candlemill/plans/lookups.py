"""Lookup queries on the raw price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import RAW_DAILY, RAW_HOURLY, TableSpec
from candlemill.operators.keys import latest_n_per_group
from candlemill.workspace import Data, Workspace

_OHLCV_COLUMNS = ["open", "high", "low", "close", "volume"]


def ticker_daily_history(
    spark: SparkSession, data: Data, *, ticker: str | None = None
) -> DataFrame:
    """Return one ticker's daily bars ordered by date."""
    return _read_ticker_rows(Workspace.of(spark, data), RAW_DAILY, ticker).orderBy(
        "date"
    )


def ticker_hourly_history(
    spark: SparkSession, data: Data, *, ticker: str | None = None
) -> DataFrame:
    """Return one ticker's intraday rows ordered by timestamp.

    The sort is range-partitioned, so even the largest ticker is distributed across many tasks.
    """
    return _read_ticker_rows(Workspace.of(spark, data), RAW_HOURLY, ticker).orderBy(
        "ts", "ingest_seq"
    )


def latest_daily_bars(spark: SparkSession, data: Data, *, count: int = 10) -> DataFrame:
    """Return the latest daily bars for each ticker."""
    bars = latest_n_per_group(
        Workspace.of(spark, data).read(RAW_DAILY), ["ticker"], ["date"], count
    )
    return bars.select("ticker", "date", "recency", *_OHLCV_COLUMNS)


def latest_hourly_bars(
    spark: SparkSession, data: Data, *, count: int = 10
) -> DataFrame:
    """Return the latest intraday rows for each ticker."""
    bars = latest_n_per_group(
        Workspace.of(spark, data).read(RAW_HOURLY),
        ["ticker"],
        ["ts", "ingest_seq"],
        count,
    )
    return bars.select("ticker", "recency", "ts", "interval", *_OHLCV_COLUMNS)


def _read_ticker_rows(
    workspace: Workspace, spec: TableSpec, ticker: str | None
) -> DataFrame:
    selected_ticker = workspace.settings.data.ticker if ticker is None else ticker
    return workspace.in_scope(workspace.table(spec).read([selected_ticker])).drop(
        "ticker"
    )
