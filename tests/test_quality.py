"""Tests for data quality checks, repairs and approximate profiling."""

import json
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pytest

from candlemill import files
from candlemill.catalog import LANDED_DAILY, RAW_DAILY, RAW_HOURLY, REPAIR_REPORTS
from candlemill.plans import quality
from candlemill.plans.datasets import approx_feature_quantiles
from candlemill.plans.forecast_reports import approx_residual_quantiles
from tests.comparing import assert_same_rows, query_reference_pandas
from tests.rows import (
    make_daily_row,
    day,
    make_hourly_row,
    make_landed_row,
    values,
    write_rows,
)

BARS = [
    make_hourly_row(1, "A", "2026-03-18 10:00"),
    make_hourly_row(2, "A", "2026-03-18 10:00", volume=None),
    make_hourly_row(3, "A", "2026-03-19 00:00", open=None),
    make_hourly_row(4, "B", "2026-03-20 22:05:00", high=None),
    make_hourly_row(5, "B", "2026-03-20 22:05:01"),
    make_hourly_row(6, "B", "2026-03-20 22:05:01", volume=None),
    make_hourly_row(7, "C", "2020-01-01 10:00", low=None),
]
FIRST_FETCH = [
    make_landed_row(1, "A", "2026-01-02", 3.0, volume=None),
    make_landed_row(9, "B", "2026-01-02", 5.0),
]


@pytest.fixture
def workspace(workspace_with):
    return workspace_with(
        raw_hourly_prices=BARS,
        raw_daily_prices=[make_daily_row("A", "2026-03-19", 5.0)],
    )


def test_incremental_checks_list_every_ticker(spark, workspace):
    checks_df = quality.qc_hourly_incremental(spark, workspace)
    assert checks_df.count() == 9
    assert_same_rows(
        checks_df.where("value > 0"),
        [
            ("A", "hourly_null_prices", "error", 1),
            ("B", "hourly_duplicate_keys", "error", 1),
            ("B", "hourly_future_timestamps", "warn", 2),
        ],
    )


def test_hourly_repair_deletes_only_flagged_rows(spark, workspace):
    assert values(quality.repair_hourly(spark, workspace), "ingest_seq") == [1, 4, 6, 7]
    report_rows = values(
        workspace.read(REPAIR_REPORTS),
        "ticker",
        "deleted_incomplete",
        "deleted_repeats",
    )
    assert report_rows == [("A", 2, 0), ("B", 0, 1)]
    files_before_rerun = workspace.read(RAW_HOURLY).inputFiles()
    assert values(quality.repair_hourly(spark, workspace), "ingest_seq") == [1, 4, 6, 7]
    assert workspace.read(RAW_HOURLY).inputFiles() == files_before_rerun


def test_hourly_repair_leaves_unselected_tickers_unchanged(spark, workspace):
    quality.repair_hourly(spark, replace(workspace, tickers=["B"]))
    assert values(workspace.read(RAW_HOURLY), "ingest_seq") == [1, 2, 3, 4, 6, 7]


def test_daily_repair_rerun_does_not_reinsert_deleted_rows(spark, workspace_with):
    workspace = workspace_with(
        raw_daily_prices=[
            make_daily_row("A", "2026-01-01", None),
            make_daily_row("A", "2026-01-02", 1.0),
            make_daily_row("A", "2026-01-03", 2.0),
        ],
        landed_daily_bars=[
            make_landed_row(1, "A", "2026-01-02", 3.0, volume=None),
            make_landed_row(-5, "A", "2026-01-03", 4.0),
        ],
    )
    assert values(quality.repair_daily(spark, workspace), "close", "landing_seq") == [
        (1.0, None),
        (4.0, -5),
    ]
    quality.repair_daily(spark, workspace)
    assert values(workspace.read(RAW_DAILY), "close") == [1.0, 4.0]


@pytest.fixture
def fetched_once(workspace_with):
    """Return a workspace with an incomplete landed bar for ticker A.

    The repair must drop that bar. Reingesting it later would overwrite the valid stored row.
    """
    return workspace_with(
        raw_daily_prices=[
            make_daily_row("A", "2026-01-01", None),
            make_daily_row("A", "2026-01-02", 1.0),
        ],
        landed_daily_bars=FIRST_FETCH,
    )


def test_subsequent_daily_repairs_ingest_only_new_rows(spark, fetched_once):
    def land_and_repair(landed_rows, tickers=None):
        write_rows(
            Path(fetched_once.table(LANDED_DAILY).source), LANDED_DAILY, landed_rows
        )
        return values(
            quality.repair_daily(spark, replace(fetched_once, tickers=tickers)),
            "close",
            "landing_seq",
        )

    assert land_and_repair(FIRST_FETCH, ["A"]) == [(1.0, None)]
    assert land_and_repair(
        [*FIRST_FETCH, make_landed_row(3, "B", "2026-01-03", 6.0)]
    ) == [(1.0, None), (5.0, 9), (6.0, 3)]
    same_size_batch = [*FIRST_FETCH, make_landed_row(4, "B", "2026-01-03", 7.0)]
    assert (
        land_and_repair(same_size_batch)
        == land_and_repair(same_size_batch, ["A", "B"])
        == [(1.0, None), (5.0, 9), (7.0, 4)]
    )


@pytest.mark.parametrize("unpublished", ["raw_daily_prices", "repair_reports"])
def test_interrupted_daily_repair_completes_on_rerun(
    spark, fetched_once, monkeypatch, unpublished
):
    original_create_text = files.create_text

    def fail_before_commit(session, path, text):
        if f"/{unpublished}/" in path:
            raise OSError("machine lost")
        original_create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_text", fail_before_commit)
        quality.repair_daily(spark, fetched_once)
    assert values(
        quality.repair_daily(spark, fetched_once), "close", "landing_seq"
    ) == [(1.0, None), (5.0, 9)]


def test_daily_gaps_use_market_calendar_or_fall_back_to_ticker_weekdays(
    spark, workspace_with
):
    days_by_ticker = {
        "A.NQ": [2, 5, 9],
        "B.NQ": [2, 3, 4, 5, 9],
        "ALONE.TQ": [6, 7, 14],
        "NO-MARKET": [2, 9, 30],
        "OTHER": [3],
    }
    bars = [
        make_daily_row(ticker, f"2026-03-{day_of_month:02}")
        for ticker, days in days_by_ticker.items()
        for day_of_month in days
    ]
    gaps_df = quality.daily_gaps(
        spark,
        workspace_with(
            raw_daily_prices=[*bars, make_daily_row("A.NQ", "2026-03-03", None)]
        ),
    )
    expected = [
        ("A.NQ", day("2026-03-02"), day("2026-03-05"), 2, "market"),
        ("ALONE.TQ", day("2026-03-07"), day("2026-03-14"), 1, "own_weekdays"),
        ("NO-MARKET", day("2026-03-09"), day("2026-03-30"), 2, "own_weekdays"),
    ]
    assert_same_rows(gaps_df, expected)


def test_custom_check_binds_sql_parameters(spark, workspace, tmp_path):
    query = "SELECT ticker, count_if(ticker <> :spared) AS value FROM {raw_daily_prices} GROUP BY ticker"
    # The parameter value simulates a SQL injection attempt.
    suite = {
        "parameters": {"spared": "x' AND '1' = '2"},
        "checks": [{"name": "mine", "query": query}],
    }
    (tmp_path / "checks.json").write_text(json.dumps(suite))
    results_df = quality.custom_qc_checks(
        spark, workspace, checks_file=str(tmp_path / "checks.json")
    )
    assert_same_rows(results_df, [("A", "mine", "info", 1)])


def test_approx_hourly_profile_is_close_to_exact_counts(spark, sample):
    exact_counts = duckdb.sql(
        f"""SELECT "interval", date_trunc('month', ts)::DATE, count(*), count(*) FILTER (open + close IS NULL),
                   count(DISTINCT ticker), count(DISTINCT (ticker, ts::DATE)), count(DISTINCT (ticker, ts))
            FROM '{sample}/raw_hourly_prices.parquet' GROUP BY 1, 2"""
    ).fetchall()
    for actual, expected in zip(
        sorted(quality.approx_hourly_profile(spark, sample).collect()),
        sorted(exact_counts),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def assert_near_quantile(population, n_rows, percentile, estimate):
    assert n_rows == len(population)
    is_close = np.isclose(population, estimate, rtol=1e-9, atol=1e-12)
    assert ((population < estimate) & ~is_close).sum() <= (
        percentile / 100 + 0.005
    ) * n_rows + 1
    assert ((population < estimate) | is_close).sum() >= (
        percentile / 100 - 0.005
    ) * n_rows - 1


def test_residual_quantiles_are_within_rank_tolerance(spark, sample):
    residuals = (
        query_reference_pandas(sample, "current_forecasts")
        .dropna()
        .groupby("horizon")["residual"]
    )
    rows = approx_residual_quantiles(spark, sample).collect()
    assert len(rows) == 2 * 7
    for row in rows:
        assert_near_quantile(
            residuals.get_group(row.horizon), row.n_rows, row.percentile, row.residual
        )


def test_feature_quantiles_are_within_rank_tolerance(spark, sample):
    splits = (
        query_reference_pandas(sample, "time_split")
        .query("horizon == 'short'")
        .groupby("split")
    )
    rows = approx_feature_quantiles(spark, sample).collect()
    assert len(rows) == 2 * 10 * 5
    for row in rows:
        assert_near_quantile(
            splits.get_group(row.split)[row.feature],
            row.n_rows,
            row.percentile,
            row.value,
        )
