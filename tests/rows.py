"""Helpers for building small test tables. All tickers and prices here and in the tests are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.catalog import PRICE_COLUMNS, TableSpec

NOW = datetime(2026, 3, 20, 22)

day = date.fromisoformat
moment = datetime.fromisoformat


def write_rows(
    path: Path, spec: TableSpec, rows: list[dict], without: str | None = None
) -> None:
    table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(spec.schema)))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.drop_columns([without] if without else []), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_bar(price: float | None, **overrides) -> dict:
    return dict.fromkeys(PRICE_COLUMNS, price) | {"volume": 100} | overrides


def make_daily_row(
    ticker: str, bar_date: str | date, price: float | None = 10.0, **overrides
) -> dict:
    return {"ticker": ticker, "date": day(str(bar_date))} | make_bar(price, **overrides)


def make_hourly_row(
    seq: int,
    ticker: str,
    bar_time: str | datetime,
    price: float | None = 10.0,
    **overrides,
) -> dict:
    return {
        "ingest_seq": seq,
        "ticker": ticker,
        "ts": moment(str(bar_time)),
        "interval": "60m",
    } | make_bar(price, **overrides)


def make_landed_row(
    seq: int,
    ticker: str | None,
    time_text: str | None,
    price: float | None = 10.0,
    **overrides,
) -> dict:
    """Build a fetched row compatible with both the daily and hourly landing tables."""
    metadata = {
        "landing_seq": seq,
        "fetched_at": NOW,
        "ticker": ticker,
        "interval": "60m",
    }
    return (
        metadata
        | {"ts_text": time_text, "date_text": time_text}
        | make_bar(price, **overrides)
    )


def make_log_row(
    seq: int,
    ticker: str,
    pred_date: str | date,
    pred: float | None,
    actual: float | None,
    **overrides,
) -> dict:
    entry = {
        "log_seq": seq,
        "ticker": ticker,
        "horizon": "short",
        "date": day(str(pred_date)),
    }
    return entry | {"pred": pred, "actual": actual} | overrides


def version(
    version_id: int, ticker: str, trained_at: str | datetime, horizon: str = "short"
) -> dict:
    return {
        "version_id": version_id,
        "ticker": ticker,
        "horizon": horizon,
        "trained_at": moment(str(trained_at)),
    }


def make_price_history(
    ticker: str, n_days: int, end_date: str = "2026-03-20"
) -> list[dict]:
    """Generate consecutive daily bars from a deterministic random walk seeded by the ticker."""
    rng = random.Random(ticker)
    price = 100.0
    bars = []
    for days_back in reversed(range(n_days)):
        price *= 1 + rng.gauss(0, 0.02)
        bars.append(
            make_daily_row(
                ticker,
                day(end_date) - timedelta(days_back),
                price,
                volume=rng.randint(10**5, 10**10),
            )
        )
    return bars
