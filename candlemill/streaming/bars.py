"""Streaming jobs for intraday bars.

Bars can arrive arbitrarily late, so a watermark cannot evict state and a state store would have to hold every
bar. These jobs persist their state in tables instead, and each micro-batch reads back only the affected days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import (
    DAILY_KEY,
    HOURLY_KEY,
    LANDED_HOURLY,
    LIVE_DAILY_BARS,
    LIVE_HOURLY_CHECKS,
    RAW_HOURLY,
    SEEN_BARS,
    SEEN_KEYS,
    STREAMED_BARS,
)
from candlemill.functions.times import to_utc_date, utc_now
from candlemill.operators.cleaning import deduplicate_bars
from candlemill.operators.frames import union_all
from candlemill.operators.keys import first_per_key
from candlemill.operators.pruning import read_matching_ticker_days
from candlemill.operators.quality import run_hourly_checks, count_rows_per_key
from candlemill.operators.rollup import aggregate_by_utc_day
from candlemill.plans.loading import assign_ingest_seq_from_landing
from candlemill.session import cached
from candlemill.sources.landed import get_loadable_hourly
from candlemill.sources.table import Table
from candlemill.streaming.runner import open_stream, run_stream
from candlemill.workspace import Data, Workspace


def stream_ingest_hourly(
    spark: SparkSession,
    data: Data,
    *,
    folder: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Ingest and deduplicate intraday bars as they land, and return the bars added by the stream.

    The earliest-fetched row per key is kept even if it arrives late, replacing the row that the stream wrote
    before. Rows from other loads are never modified. The stream tracks its own rows in a separate state
    table, so it is unaffected by repairs and compactions of the intraday table.
    """
    workspace = Workspace.of(spark, data)
    target_table = workspace.table(RAW_HOURLY)
    state_table = workspace.table(STREAMED_BARS)
    target_table.create()
    state_table.create()

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(
            first_per_key(get_loadable_hourly(batch_df), HOURLY_KEY, "landing_seq")
        ) as bars_df:
            # Write to the state table first, so a replayed batch reads back and applies the same changes.
            changes_df = state_table.append(
                _select_bars_to_upsert(
                    bars_df, _read_affected_days([target_table, state_table], bars_df)
                ),
                batch,
            )
        sequenced_df = assign_ingest_seq_from_landing(workspace, changes_df, changes_df)
        target_table.append(
            sequenced_df.where("is_new").select(RAW_HOURLY.columns), f"{batch}-new"
        )
        updates_df = sequenced_df.where(~F.col("is_new"))
        if not updates_df.isEmpty():
            target_table.upsert(updates_df, f"{batch}-earlier")

    run_stream(
        workspace,
        "ingest_hourly",
        open_stream(workspace, LANDED_HOURLY, folder),
        process_batch,
        every_seconds,
    )
    return first_per_key(workspace.read(STREAMED_BARS), HOURLY_KEY, "landing_seq")


def stream_daily_ohlcv(
    spark: SparkSession,
    data: Data,
    *,
    folder: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Keep ``live_daily_bars`` up to date from a stream of intraday rows, handling late and duplicate rows."""
    workspace = Workspace.of(spark, data)
    state_table = workspace.table(SEEN_BARS)
    target_table = workspace.table(LIVE_DAILY_BARS)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        bars_df = _read_affected_days(
            [state_table], state_table.append(deduplicate_bars(batch_df), batch)
        )
        target_table.upsert(
            aggregate_by_utc_day(deduplicate_bars(bars_df.drop("date"))), batch
        )

    run_stream(
        workspace,
        "daily_ohlcv",
        open_stream(workspace, RAW_HOURLY, folder),
        process_batch,
        every_seconds,
    )
    target_table.create()
    return workspace.read(LIVE_DAILY_BARS)


def stream_hourly_qc(
    spark: SparkSession,
    data: Data,
    *,
    folder: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Keep ``live_hourly_checks`` up to date with the intraday quality checks per ticker and day.

    A long-running stream checks for future timestamps against the run time plus the time elapsed since it started.
    """
    workspace = Workspace.of(spark, data)
    state_table = workspace.table(SEEN_KEYS)
    target_table = workspace.table(LIVE_HOURLY_CHECKS)
    started_at = utc_now()

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        counts_df = _read_affected_days(
            [state_table],
            state_table.append(count_rows_per_key(batch_df, HOURLY_KEY), batch),
        )
        totals_df = counts_df.groupBy(*HOURLY_KEY, "date").agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "null_prices")]
        )
        now = (
            workspace.run_time + (utc_now() - started_at)
            if every_seconds
            else workspace.run_time
        )
        target_table.upsert(run_hourly_checks(totals_df, DAILY_KEY, now), batch)

    run_stream(
        workspace,
        "hourly_qc",
        open_stream(workspace, RAW_HOURLY, folder),
        process_batch,
        every_seconds,
    )
    target_table.create()
    return workspace.read(LIVE_HOURLY_CHECKS)


def _select_bars_to_upsert(bars_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the bars that have a new key (``is_new``) or were fetched before the streamed row with the same key."""
    keys_df = existing_df.groupBy(*HOURLY_KEY).agg(
        F.min("landing_seq").alias("holder_seq"), F.lit(False).alias("is_new")
    )
    joined_df = bars_df.join(keys_df, list(HOURLY_KEY), "left").fillna({"is_new": True})
    return joined_df.where(
        F.col("is_new") | (F.col("landing_seq") < F.col("holder_seq"))
    ).drop("holder_seq")


def _read_affected_days(tables: list[Table], batch: DataFrame) -> DataFrame:
    """Read all rows from the tables that match a (ticker, date) pair in the batch."""
    dated_df = batch.withColumn("date", to_utc_date("ts"))
    return read_matching_ticker_days(
        lambda since: union_all(table.read_dated(since) for table in tables), dated_df
    )
