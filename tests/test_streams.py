"""Streams end with the batch result, although rows arrive in reverse and the stream dies in the middle of a batch."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill import Workspace, files
from candlemill.catalog import (
    LANDED_HOURLY,
    LIVE_HOURLY_CHECKS,
    METRIC_LINES,
    PREDICTION_LOG,
    RAW_DAILY,
    RAW_HOURLY,
)
from candlemill.errors import InvalidOptionError
from candlemill.plans.ingest import ingest_hourly_recent
from candlemill.plans.quality import repair_hourly
from candlemill.plans.upkeep import compact_tables
from candlemill.streaming import bars, features, monitoring
from candlemill.streaming.runner import open_stream, run_stream
from tests.comparing import assert_matches_reference
from tests.rows import (
    NOW,
    make_price_history,
    make_hourly_row,
    make_landed_row,
    values,
    write_rows,
)

STREAMS = {
    bars.stream_ingest_hourly: (LANDED_HOURLY, "landing_seq"),
    bars.stream_daily_ohlcv: (RAW_HOURLY, "ingest_seq"),
    bars.stream_hourly_qc: (RAW_HOURLY, "ingest_seq"),
    features.stream_latest_features: (RAW_DAILY, "volume"),
    monitoring.stream_metric_days: (METRIC_LINES, "line_seq"),
    monitoring.stream_version_error: (PREDICTION_LOG, "log_seq"),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_a_restart_neither_loses_nor_repeats_rows(
    spark, snapshots, tmp_path, monkeypatch, stream
):
    (spec, order), snapshot, landing = (
        STREAMS[stream],
        snapshots / "sf0.001",
        tmp_path / "landing",
    )
    rows = pq.read_table(snapshot / f"{spec.name}.parquet").sort_by(
        [(order, "descending")]
    )
    workspace = Workspace(spark, str(tmp_path / "warehouse"), str(snapshot), NOW)
    create_text = files.create_text

    def die_after_the_first_commit(session, path, text):
        create_text(session, path, text)
        if "write=" in text and "/intraday_spans/" not in path:
            raise OSError("machine lost")

    landing.mkdir()
    pq.write_table(rows[: len(rows) // 2], landing / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(files, "create_text", die_after_the_first_commit)
        stream(spark, workspace, folder=str(landing))

    pq.write_table(rows[len(rows) // 2 :], landing / "second.parquet")
    assert_matches_reference(
        stream(spark, workspace, folder=str(landing)), snapshot, stream.__name__
    )


def test_a_late_but_earlier_fetch_replaces_only_streamed_rows(
    spark, workspace_with, tmp_path
):
    workspace = workspace_with(
        raw_hourly_prices=[make_hourly_row(7, "A", "2026-03-20 09:00", 1.0)]
    )
    write_rows(
        tmp_path / "1.parquet",
        LANDED_HOURLY,
        [make_landed_row(5, "A", "2026-03-20 10:00:00", 5.0)],
    )
    assert values(
        bars.stream_ingest_hourly(spark, workspace, folder=str(tmp_path)), "close"
    ) == [5.0]

    late = [
        make_landed_row(2, "A", "2026-03-20 11:00:00+01:00", 2.0),
        make_landed_row(1, "A", "2026-03-20 09:00:00", 9.0),
    ]
    write_rows(
        tmp_path / "2.parquet",
        LANDED_HOURLY,
        [*late, make_landed_row(6, "A", "1999-01-01", 6.0)],
    )
    os.utime(tmp_path / "2.parquet", (86_400, 86_400))
    assert values(
        bars.stream_ingest_hourly(spark, workspace, folder=str(tmp_path)), "landing_seq"
    ) == [2, 6]
    stored = dict(values(workspace.read(RAW_HOURLY), "ingest_seq", "close"))
    assert list(stored.values()) == [1.0, 2.0, 6.0]


def test_the_ingest_stream_knows_its_rows_after_other_jobs_rewrote_the_table(
    spark, workspace_with, tmp_path
):
    workspace = workspace_with(
        raw_hourly_prices=[
            make_hourly_row(seq, "A", "2026-03-20 09:00", 1.0) for seq in (7, 8)
        ],
        landed_hourly_bars=[make_landed_row(1, "B", "2026-03-20 09:00:00", 3.0)],
    )
    first = [
        make_landed_row(seq, "A", f"2026-03-20 1{seq}:00:00", 5.0) for seq in (5, 6)
    ]
    write_rows(tmp_path / "1.parquet", LANDED_HOURLY, first)
    bars.stream_ingest_hourly(spark, workspace, folder=str(tmp_path))
    repair_hourly(spark, workspace)
    compact_tables(spark, workspace, tables=[RAW_HOURLY.name])
    ingest_hourly_recent(spark, workspace)

    write_rows(
        tmp_path / "2.parquet",
        LANDED_HOURLY,
        [make_landed_row(2, "A", "2026-03-20 15:00:00", 2.0)],
    )
    assert values(
        bars.stream_ingest_hourly(spark, workspace, folder=str(tmp_path)), "landing_seq"
    ) == [2, 6]
    assert list(
        dict(values(workspace.read(RAW_HOURLY), "ingest_seq", "close")).values()
    ) == [1.0, 5.0, 3.0, 2.0]


def test_a_day_delivered_again_changes_no_feature(spark, workspace_with, tmp_path):
    days = make_price_history("A", 30)
    workspace = workspace_with(raw_daily_prices=days)
    write_rows(tmp_path / "1.parquet", RAW_DAILY, days[:20] + days[21:])
    features.stream_latest_features(spark, workspace, folder=str(tmp_path))
    write_rows(
        tmp_path / "2.parquet",
        RAW_DAILY,
        [days[20], days[20], days[29] | {"close": 1.0}],
    )
    result = features.stream_latest_features(spark, workspace, folder=str(tmp_path))
    assert_matches_reference(result, workspace.source, "latest_features")


def test_a_replay_takes_several_batches_and_happens_once(spark, workspace_with):
    workspace = workspace_with(
        raw_hourly_prices=[
            make_hourly_row(seq, "A", "2026-03-20 09:00") for seq in range(3)
        ]
    )
    for _ in range(2):
        assert values(
            bars.stream_hourly_qc(spark, workspace), "n_rows", "duplicate_keys"
        ) == [(3, 1)]
    assert (
        len(
            list(
                Path(workspace.warehouse, "streams", "hourly_qc", "commits").glob(
                    "[0-9]"
                )
            )
        )
        == 3
    )


def test_a_table_of_many_files_is_replayed_in_place_and_resumes_midway(workspace_with):
    workspace, delivered = workspace_with(), []
    for seq in range(6):
        write_rows(
            Path(workspace.table(RAW_HOURLY).source, f"{seq}.parquet"),
            RAW_HOURLY,
            [make_hourly_row(seq, "A", NOW)],
        )

    def receive(rows, batch):
        delivered.append((batch, values(rows, "ingest_seq")))
        if len(delivered) == 2:
            raise OSError("machine lost")

    with pytest.raises(StreamingQueryException):
        run_stream(
            workspace, "probe", open_stream(workspace, RAW_HOURLY, None), receive, None
        )
    run_stream(
        workspace, "probe", open_stream(workspace, RAW_HOURLY, None), receive, None
    )
    assert len(delivered) == 4 and delivered[1] == delivered[2]
    assert sorted(seq for seqs in dict(delivered).values() for seq in seqs) == list(
        range(6)
    )
    assert not list(Path(workspace.warehouse).rglob("*.parquet"))


def test_a_polling_stream_picks_up_files_until_it_is_stopped(
    spark, workspace_with, tmp_path
):
    workspace = workspace_with()
    checks = workspace.table(LIVE_HOURLY_CHECKS)
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            bars.stream_hourly_qc,
            spark,
            workspace,
            folder=str(tmp_path),
            every_seconds=1,
        )
        try:
            for seq in range(2):
                write_rows(
                    tmp_path / "_arriving", RAW_HOURLY, [make_hourly_row(seq, "A", NOW)]
                )
                (tmp_path / "_arriving").rename(tmp_path / f"{seq}.parquet")
                deadline = time.monotonic() + 120
                while not checks.has_batch(f"hourly_qc-{seq}"):
                    assert time.monotonic() < deadline and not running.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(running.result(), "n_rows", "duplicate_keys") == [(2, 1)]


def test_a_stream_may_be_empty_but_may_not_change_its_tickers(spark, workspace_with):
    workspace = workspace_with(raw_hourly_prices=[])
    assert bars.stream_daily_ohlcv(spark, replace(workspace, tickers=["A"])).isEmpty()
    with pytest.raises(InvalidOptionError, match="must keep the tickers"):
        bars.stream_daily_ohlcv(spark, workspace)
