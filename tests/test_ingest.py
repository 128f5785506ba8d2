"""Tests for ingestion into the raw price tables. The malformed rows and files are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from candlemill.catalog import (
    CLEAN_HOURLY,
    LANDED_DAILY,
    LANDED_HOURLY,
    RAW_DAILY,
    RAW_HOURLY,
    SKIPPED_FILES,
)
from candlemill.errors import MissingColumnsError
from candlemill.plans import ingest
from candlemill.plans.daily_run import daily_ingest_flow
from candlemill.sources.table import Table
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.rows import (
    make_daily_row,
    day,
    make_hourly_row,
    make_landed_row,
    moment,
    values,
    write_rows,
)

NAN = float("nan")
FETCHED_HOURLY = [
    make_landed_row(5, "A", "2026-03-20 15:30:00+05:30", 50.0),
    make_landed_row(4, "A", "2026-03-20T11:00:00Z", 40.0),
    make_landed_row(3, "A", "2026-03-20 07:00:00-04:00", NAN, volume=7.9),
    make_landed_row(3, "A", "2026-03-20 07:00:00-04:00", NAN, volume=7.9),
    make_landed_row(2, "a ", "2026-03-20 10:00:00", 20.0),
    make_landed_row(6, "A", "2026-03-20 03:00:00+09:00", 60.0),
    make_landed_row(7, "A", "2024-07-27 23:59:59", 70.0),
    make_landed_row(8, "", "2026-03-20 10:00:00"),
    make_landed_row(9, None, "2026-03-20 10:00:00"),
    make_landed_row(10, "A", "no quote"),
]


@pytest.fixture
def hourly_workspace(workspace_with):
    existing_rows = [
        make_hourly_row(100, "A", "2026-03-20 10:00", None),
        make_hourly_row(900, "B", "2026-01-05 10:00"),
    ]
    return lambda: workspace_with(
        raw_hourly_prices=existing_rows, landed_hourly_bars=FETCHED_HOURLY
    )


def test_daily_backfill_keeps_first_row_per_ticker_and_date(spark, workspace_with):
    landed_rows = [
        make_landed_row(1, "A", "2026-01-02", 50.0),
        make_landed_row(3, "A", "2026-01-03", 13.0),
        make_landed_row(2, "A", "2026-01-03 00:00:00+11:00", 12.0),
        make_landed_row(4, None, "2026-01-04"),
        make_landed_row(5, "A", "2016-03-21"),
        make_landed_row(6, "A", "2016-03-22", 1.0),
        make_landed_row(7, "A", "2026-03-21"),
    ]
    workspace = workspace_with(
        raw_daily_prices=[make_daily_row("A", "2026-01-02", None)],
        landed_daily_bars=landed_rows,
    )
    loaded_df = ingest.backfill_daily(spark, workspace)
    assert values(loaded_df, "close", "inserted") == [
        (None, False),
        (1.0, True),
        (12.0, True),
    ]
    assert values(ingest.backfill_daily(spark, workspace), "inserted") == [False] * 3


def test_daily_backfill_loads_with_warning_on_missing_column(
    spark, workspace_with, caplog
):
    workspace = workspace_with()
    write_rows(
        Path(workspace.table(LANDED_DAILY).source),
        LANDED_DAILY,
        [make_landed_row(1, "A", "2026-01-02")],
        "volume",
    )
    ingest.backfill_daily(spark, workspace)
    assert values(workspace.read(RAW_DAILY), "close", "volume") == [(10.0, None)]
    assert "lack volume" in caplog.text


def test_hourly_ingest_raises_on_missing_column(spark, workspace_with):
    workspace = workspace_with()
    write_rows(
        Path(workspace.table(LANDED_HOURLY).source),
        LANDED_HOURLY,
        FETCHED_HOURLY,
        without="low",
    )
    with pytest.raises(MissingColumnsError, match="low"):
        ingest.ingest_hourly_today(spark, workspace)


def test_hourly_ingest_deduplicates_equivalent_timestamps(spark, hourly_workspace):
    workspace = hourly_workspace()
    assert values(
        ingest.ingest_hourly_recent(spark, workspace),
        "landing_seq",
        "ts",
        "close",
        "volume",
    ) == [
        (2, moment("2026-03-20 10:00"), 20.0, 100),
        (3, moment("2026-03-20 11:00"), None, 7),
        (6, moment("2026-03-19 18:00"), 60.0, 100),
    ]
    assert ingest.ingest_hourly_recent(spark, workspace).isEmpty()


def test_hourly_ingest_is_idempotent_per_ticker(spark, hourly_workspace):
    workspace = hourly_workspace()
    report_df = ingest.ingest_hourly_today(spark, replace(workspace, tickers=["A"]))
    assert_same_rows(report_df, [("A", "60m", 4, 1, 3, moment("2026-03-20 11:00"))])
    assert values(
        ingest.ingest_hourly_today(spark, workspace), "ticker", "inserted"
    ) == [("A", 0), ("a ", 1)]
    written_rows = values(workspace.read(RAW_HOURLY), "ingest_seq", "ticker")
    assert [ticker for _, ticker in written_rows] == ["A", "B", "A", "a "] and len(
        dict(written_rows)
    ) == 4


def test_hourly_ingest_filters_by_utc_date(spark, workspace_with):
    timestamps = [
        "2026-03-19 19:59:59-04:00",
        "2026-03-19 20:00:00-04:00",
        "2026-03-21T10:59:59+11:00",
        "2026-03-21",
    ]
    workspace = workspace_with(
        landed_hourly_bars=[
            make_landed_row(seq, "A", ts) for seq, ts in enumerate(timestamps)
        ]
    )
    assert values(
        ingest.ingest_hourly_recent(spark, workspace, days_back=0), "landing_seq"
    ) == [1, 2]


def test_empty_batch_is_noop(spark, workspace_with):
    workspace = workspace_with(landed_hourly_bars=[])
    assert ingest.ingest_hourly_today(spark, workspace).isEmpty()
    assert ingest.backfill_hourly_chunked(spark, workspace).isEmpty()
    assert workspace.read(RAW_HOURLY).isEmpty()


def test_backfill_skips_failed_chunk_and_loads_it_on_rerun(
    spark, hourly_workspace, monkeypatch
):
    workspace = hourly_workspace()
    baseline = hourly_workspace()
    original_append, calls = Table.append, []

    def fail_once(table, df):
        calls.append(df)
        if len(calls) == 1:
            raise PySparkException("disk full")
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", fail_once)
    report_df = ingest.backfill_hourly_chunked(spark, workspace, years=3).where(
        "ticker = 'A'"
    )
    assert values(
        report_df, "chunk_no", "chunk_end", "attempted", "inserted", "status"
    ) == [
        (1, day("2024-03-19"), 0, 0, "empty"),
        (2, day("2025-03-19"), 1, 0, "failed"),
        (3, day("2026-03-19"), 1, 1, "loaded"),
        (4, day("2026-03-20"), 4, 1, "loaded"),
    ]
    assert (
        sum(
            values(
                ingest.backfill_hourly_chunked(spark, workspace, years=3), "inserted"
            )
        )
        == 1
    )
    ingest.backfill_hourly_chunked(spark, baseline, years=3, chunk_days=2000)
    assert_same_rows(
        *(
            ws.read(RAW_HOURLY).select(CLEAN_HOURLY.columns)
            for ws in (workspace, baseline)
        )
    )


def test_unchecked_append_gives_duplicates_unique_ids_in_landing_order(
    spark, hourly_workspace
):
    workspace = hourly_workspace()
    report_df = ingest.append_hourly_unchecked(spark, workspace)
    assert_same_rows(
        report_df, [("A", 1, 6, 7, 0, 2), ("B", 1, 0, 1, 0, 0), ("a ", 0, 1, 1, 0, 0)]
    )
    close_by_seq = dict(
        values(
            workspace.read(RAW_HOURLY).where("ingest_seq > 900"), "ingest_seq", "close"
        )
    )
    assert list(close_by_seq.values()) == [20.0, None, None, 40.0, 50.0, 60.0, 70.0]


def test_resumed_daily_flow_matches_uninterrupted_run(spark, hourly_workspace):
    interrupted = hourly_workspace()
    baseline = hourly_workspace()
    report_df = daily_ingest_flow(spark, baseline)
    assert_same_rows(
        report_df, [("A", 1, 1, 0, 2, 0), ("B", 0, 1, 0, 0, 0), ("a ", 1, 1, 0, 0, 0)]
    )
    ingest.ingest_hourly_today(spark, interrupted)
    assert values(daily_ingest_flow(spark, interrupted), "hourly_added") == [0, 0, 0]
    for spec in (RAW_DAILY, RAW_HOURLY):
        assert_same_rows(interrupted.read(spec), baseline.read(spec))


QUOTES = {
    (
        1,
        "1d",
    ): "Price, CLOSE ,Open,Close\r\nTicker,A,A,A\r\n2026-03-02 00:00:00+09:00,2,-,9\r\n2026-03-03,3\r\n",
    (
        2,
        "1d",
    ): "Date,Open,High,Low,Close,Adj Close,Volume\n2026-03-03,1,1,1,1,1,1\n2026-03-04,4,4,4,4,,1e30",
    (
        3,
        "60m",
    ): "Close,Volume,Low,High,Open,Close\n2026-03-02T10:00:00+01:00,7.9,1,2,3,4\nNaT,1,1,1,1,1\n",
    (4, "60m"): "Datetime,Open,High\n2026-03-02 12:00:00,1,1\n",
    (5, "60m"): "<html>\n<body>quota spent</body>\n",
}


@pytest.mark.parametrize("job", [ingest.normalize_quote_files, ingest.quote_file_audit])
def test_malformed_quote_file_handling_matches_reference(spark, workspace_with, job):
    bodies = QUOTES | {
        (6, "1d"): None,
        (7, "1d"): "",
        (8, "1d"): "2026-03-02,1\n2026-03-03,1",
    }
    files = [
        dict(file_id=key[0], ticker="A", interval=key[1], body=body)
        for key, body in bodies.items()
    ]
    workspace = workspace_with(quote_files=files)
    assert_matches_reference(job(spark, workspace), workspace.source, job.__name__)


def test_loads_quote_files_from_landing_folder(spark, workspace_with, tmp_path):
    for (file_id, interval), body in QUOTES.items():
        path = tmp_path / "ticker=A&CO.NQ" / f"interval={interval}" / f"{file_id}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    workspace = workspace_with()
    inserted_df = ingest.load_quote_files(spark, workspace, folder=str(tmp_path))
    assert values(
        inserted_df, "file_id", "interval", "ts", "open", "close", "adj_close", "volume"
    ) == [
        (1, "1d", moment("2026-03-02"), None, 2.0, 2.0, None),
        (1, "1d", moment("2026-03-03"), None, 3.0, 3.0, None),
        (2, "1d", moment("2026-03-04"), 4.0, 4.0, None, None),
        (3, "60m", moment("2026-03-02 09:00"), 3.0, 4.0, 4.0, 7),
    ]
    assert values(workspace.read(SKIPPED_FILES), "file_id", "status") == [
        (4, "rejected"),
        (5, "empty"),
    ]
    assert ingest.load_quote_files(spark, workspace, folder=str(tmp_path)).isEmpty()
    assert values(workspace.read(RAW_DAILY), "ticker") == ["A&CO.NQ"] * 3
    assert workspace.read(RAW_HOURLY).count() == 1
