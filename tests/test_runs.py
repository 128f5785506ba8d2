"""Test scheduled runs: stage ledgers and the state persisted after failures and restarts."""

from dataclasses import replace

import pytest

from candlemill import Settings
from candlemill.catalog import FEATURES, RUN_DOCUMENTS
from candlemill.errors import MissingTableError
from candlemill.plans import daily_run
from candlemill.plans.forecast_reports import drift_score
from candlemill.plans.monitoring import model_staleness, run_history, run_stage_ledger
from candlemill.plans.weekly_run import weekly_retrain
from tests.rows import NOW, make_price_history, make_hourly_row, values, version

RUN_ID = "20260320_220000"


@pytest.fixture
def workspace(workspace_with):
    return workspace_with(
        Settings.from_json('{"training": {"trees": 3, "max_depth": 2}}'),
        raw_daily_prices=make_price_history("A", 170) + make_price_history("B", 99),
        raw_hourly_prices=[
            make_hourly_row(1, "A", "2026-03-20 10:00"),
            make_hourly_row(2, "C", "2026-03-20 10:00", None),
        ],
    )


def break_down(*_):
    raise OSError("disk full")


def test_ticker_stops_at_first_failed_stage(spark, workspace):
    ledger_df = daily_run.refresh_run(spark, workspace)
    assert values(
        ledger_df, "ticker", "stage_no", "rows_processed", "error_message"
    ) == [
        ("A", 1, 171, None),
        ("A", 2, 170, None),
        ("A", 3, 170, None),
        ("B", 1, 99, None),
        ("B", 2, 0, "Insufficient cleaned data: 99 rows"),
        ("C", 1, 0, None),
        ("C", 2, 0, "Insufficient cleaned data: 0 rows"),
    ]
    assert set(values(workspace.read(FEATURES), "ticker")) == {"A"}
    assert values(
        run_history(spark, workspace),
        "ticker",
        "run_id",
        "status",
        "n_stages",
        "started_at",
    ) == [
        ("A", RUN_ID, "success", 3, NOW),
        ("B", RUN_ID, "unknown", 2, None),
        ("C", RUN_ID, "unknown", 2, None),
    ]

    lenient_settings = Settings.from_json('{"data": {"min_rows_required": 99}}')
    daily_run.refresh_run(
        spark, replace(workspace, tickers=["B"], settings=lenient_settings)
    )
    assert workspace.read(FEATURES).count() == 170 + 99
    assert values(run_history(spark, workspace), "status") == [
        "success",
        "success",
        "unknown",
    ]


def test_failed_refresh_still_saves_ledger(spark, workspace, monkeypatch):
    monkeypatch.setattr(daily_run, "with_features", break_down)
    with pytest.raises(OSError):
        daily_run.refresh_run(spark, replace(workspace, tickers=["A"]))
    stages = values(
        run_stage_ledger(spark, workspace), "stage_no", "status", "error_message"
    )
    assert stages == [(1, "success", None), (2, "failed", "disk full")]
    assert values(workspace.read(RUN_DOCUMENTS), "results_json") == [None]


def test_refresh_without_price_table_records_failure_for_all_tickers(
    spark, workspace_with
):
    workspace = workspace_with()
    with pytest.raises(MissingTableError):
        daily_run.refresh_run(spark, workspace)
    assert values(run_stage_ledger(spark, workspace), "ticker", "status") == [
        ("*", "failed")
    ]
