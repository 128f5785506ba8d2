"""Tests for cleaning intraday bars and aggregating them into daily bars."""

from pathlib import Path

import pytest

from candlemill.catalog import CLEAN_DAILY, CLEAN_HOURLY, RAW_DAILY
from candlemill.errors import MissingColumnsError
from candlemill.operators.cleaning import clean_daily_bars, clean_hourly_bars
from candlemill.plans import cleaning, daily_bars, lookups
from tests.comparing import assert_same_rows
from tests.rows import make_daily_row, day, make_hourly_row, moment, values, write_rows

BARS = [
    make_hourly_row(
        1, "A", "2024-01-02 04:00", 10.0, open=None, high=11.0, low=9.0, adj_close=None
    ),
    make_hourly_row(3, "A", "2024-01-02 05:00", 99.0),
    make_hourly_row(
        2,
        "A",
        "2024-01-02 05:00",
        11.0,
        open=10.5,
        high=12.0,
        adj_close=10.9,
        volume=200,
    ),
    make_hourly_row(4, "A", "2024-01-02 06:00", None, high=13.0, volume=300),
    make_hourly_row(5, "A", "2024-01-02 06:00", 12.0),
    make_hourly_row(7, "A", "2024-01-03 04:00", 12.2, volume=None),
    make_hourly_row(8, "A", "2024-01-04 04:00", 14.0),
]


def test_bar_is_dropped_when_first_ingested_row_has_null_close(spark, workspace_with):
    workspace = workspace_with(raw_hourly_prices=BARS)
    cleaning.clean_hourly(spark, workspace)
    assert values(workspace.read(CLEAN_HOURLY), "adj_close") == [10.0, 10.9, 12.2, 14.0]
    assert_same_rows(
        daily_bars.hourly_to_daily_ohlcv(spark, workspace),
        [
            ("A", day("2024-01-02"), 10.5, 12.0, 9.0, 11.0, 10.9, 300, 2),
            ("A", day("2024-01-03"), 12.2, 12.2, 12.2, 12.2, 12.2, 0, 1),
            ("A", day("2024-01-04"), 14.0, 14.0, 14.0, 14.0, 14.0, 100, 1),
        ],
    )


def test_cleaning_requires_close_but_not_adj_close(spark, workspace_with):
    def make_workspace_without(column):
        workspace = workspace_with()
        write_rows(
            Path(workspace.table(RAW_DAILY).source),
            RAW_DAILY,
            [make_daily_row("A", "2024-01-02", -3.0)],
            column,
        )
        return workspace

    assert values(
        cleaning.clean_daily(spark, make_workspace_without("adj_close")), "adj_close"
    ) == [-3.0]
    with pytest.raises(MissingColumnsError, match="close"):
        cleaning.clean_daily(spark, make_workspace_without("close"))


def test_cleaning_ignores_column_name_case_and_is_idempotent(workspace_with):
    bars = [
        make_daily_row("A", "2024-01-02", adj_close=None),
        make_daily_row("A", "2024-01-03", None),
    ]
    clean_df = clean_daily_bars(workspace_with(raw_daily_prices=bars).read(RAW_DAILY))
    recleaned_df = clean_daily_bars(
        clean_df.toDF(*[name.upper() for name in clean_df.columns])
    )
    assert recleaned_df.columns == CLEAN_DAILY.columns
    assert_same_rows(recleaned_df, clean_df)


def test_cleaning_accepts_string_and_timezone_aware_timestamps(spark):
    raw_df = spark.sql(
        """VALUES (1, 'A', '60m', '2025-11-02 01:30:00-08:00', 1.0D), (2, 'A', '60m', 'not a time', 2.0D)
           AS bars(ingest_seq, ticker, interval, ts, close)"""
    )
    for input_df in (raw_df, raw_df.withColumn("ts", raw_df.ts.try_cast("timestamp"))):
        assert values(clean_hourly_bars(input_df), "ts") == [moment("2025-11-02 09:30")]
    assert values(clean_daily_bars(raw_df.withColumnRenamed("ts", "Date")), "date") == [
        day("2025-11-02")
    ]


@pytest.mark.parametrize(("mode", "n_rows"), [("preview", 6), ("run", 2), ("write", 2)])
def test_tables_are_written_only_in_write_mode(spark, workspace_with, mode, n_rows):
    workspace = workspace_with(
        raw_hourly_prices=BARS,
        raw_daily_prices=[make_daily_row("A", "2024-01-02", None)],
    )
    assert cleaning.clean_flow(spark, workspace, mode=mode).count() == n_rows
    assert [workspace.table(spec).exists() for spec in (CLEAN_DAILY, CLEAN_HOURLY)] == [
        mode == "write"
    ] * 2


def test_append_skips_historical_gaps_and_gap_fill_backfills_them(
    spark, workspace_with
):
    existing_rows = [
        make_daily_row("A", "2024-01-01"),
        make_daily_row("A", "2024-01-03", None),
    ]
    workspace = workspace_with(raw_hourly_prices=BARS, raw_daily_prices=existing_rows)
    assert values(daily_bars.append_daily_from_hourly(spark, workspace), "date") == [
        day("2024-01-04")
    ]
    assert daily_bars.append_daily_from_hourly(spark, workspace).isEmpty()
    filled_df = daily_bars.gap_fill_daily(spark, workspace)
    assert_same_rows(
        filled_df, [("A", day("2024-01-02"), 10.5, 13.0, 9.0, 11.0, 10.9, 600)]
    )
    assert daily_bars.gap_fill_daily(spark, workspace).isEmpty()
    assert workspace.read(RAW_DAILY).count() == 4


def test_partial_day_correction_is_idempotent(spark, workspace_with):
    existing_rows = [
        make_daily_row("A", "2024-01-02", 1.0, volume=299),
        make_daily_row("A", "2024-01-04", 2.0, volume=None),
    ]
    workspace = workspace_with(raw_hourly_prices=BARS, raw_daily_prices=existing_rows)
    assert_same_rows(
        daily_bars.reconcile_daily_hourly(spark, workspace),
        [("A", 2, 1, 0, 1, 1 - 1 / 11)],
    )
    merged_df = daily_bars.correct_partial_days(spark, workspace)
    assert values(merged_df, "close", "action") == [
        (2.0, "kept"),
        (11.0, "updated"),
        (12.2, "inserted"),
    ]
    assert_same_rows(workspace.read(RAW_DAILY), merged_df.drop("action"))
    assert (
        values(daily_bars.correct_partial_days(spark, workspace), "action")
        == ["kept"] * 3
    )


def test_session_dates_use_market_time_zone_across_dst(spark, workspace_with):
    bars = [
        make_hourly_row(1, "X.Y.SQ", "2026-01-05 13:30", 1.0),
        make_hourly_row(3, "X.Y.SQ", "2026-01-06 02:00", 2.0),
        make_hourly_row(2, "X.Y.SQ", "2026-01-06 02:00", 3.0, interval="15m"),
        make_hourly_row(4, "X.Y.SQ", "2025-07-05 13:30", 4.0),
        make_hourly_row(5, "SQ", "2026-01-05 23:00", 5.0),
    ]
    workspace = workspace_with(
        raw_hourly_prices=bars,
        markets=[{"market": "SQ", "time_zone": "Australia/Sydney"}],
    )
    assert values(
        daily_bars.session_day_ohlcv(spark, workspace),
        "session_date",
        "time_zone",
        "open",
        "close",
    ) == [
        (day("2025-07-05"), "Australia/Sydney", 4.0, 4.0),
        (day("2026-01-05"), "UTC", 5.0, 5.0),
        (day("2026-01-06"), "Australia/Sydney", 1.0, 2.0),
    ]


def test_ticker_hourly_history_is_sorted(spark, workspace_with):
    workspace = workspace_with(raw_hourly_prices=BARS[::-1])
    rows = lookups.ticker_hourly_history(spark, workspace, ticker="A").collect()
    assert [row.ingest_seq for row in rows] == [1, 2, 3, 4, 5, 7, 8]
    assert lookups.ticker_hourly_history(spark, workspace, ticker="a").isEmpty()
