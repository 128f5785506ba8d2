"""Shared helpers for loading the raw price tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import INTRADAY_SPANS, RAW_HOURLY, TableSpec
from candlemill.functions.times import to_utc_date
from candlemill.operators.keys import with_increasing_id
from candlemill.workspace import Workspace


def stored_bars(
    workspace: Workspace, spec: TableSpec, since: date | None = None
) -> DataFrame:
    """Read the dated rows of a price table, creating an empty table if it does not exist."""
    workspace.table(spec).create()
    return workspace.read_dated(spec, since)


def intraday_spans(workspace: Workspace, save: bool = True) -> DataFrame:
    """Return each ticker's intraday ``first_day``, ``last_day`` and ``last_seq``, ignoring the workspace's ticker filter.

    The spans are updated incrementally from rows written since the last save, so daily jobs avoid a full table scan.
    """
    hourly_table = workspace.table(RAW_HOURLY)
    spans_table = workspace.table(INTRADAY_SPANS)
    current_version = hourly_table.version()
    processed_version = spans_table.manifest().notes.get("prices")
    if processed_version == current_version:
        return spans_table.read()
    new_bars = hourly_table.read_written_since(processed_version)
    df = (hourly_table.read() if new_bars is None else new_bars).select(
        "ticker", to_utc_date("ts"), to_utc_date("ts"), "ingest_seq"
    )
    df = (
        df.toDF(*INTRADAY_SPANS.columns)
        if new_bars is None
        else spans_table.read().union(df)
    )
    spans = (
        df.groupBy("ticker")
        .agg(F.min("first_day"), F.max("last_day"), F.max("last_seq"))
        .toDF(*df.columns)
    )
    return spans_table.replace(spans, prices=current_version) if save else spans


def assign_ingest_seq(
    workspace: Workspace, bars: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign intraday rows an ``ingest_seq`` above the stored maximum, ordered by ``order_by`` (ties are allowed)."""
    return with_increasing_id(bars, "ingest_seq", _last_ingest_seq(workspace), order_by)


def assign_ingest_seq_from_landing(
    workspace: Workspace, bars: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Assign ``ingest_seq`` without a sort by offsetting ``landing_seq``. Bars must come from distinct landed rows."""
    min_landing_seq = landed_df.agg(F.min("landing_seq")).first()[0] or 0
    return bars.withColumn(
        "ingest_seq",
        F.col("landing_seq") - min_landing_seq + (_last_ingest_seq(workspace) + 1),
    )


def _last_ingest_seq(workspace: Workspace) -> int:
    return intraday_spans(workspace).agg(F.max("last_seq")).first()[0] or 0
