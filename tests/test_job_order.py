"""Tests that job results match those of a fresh warehouse with the same raw rows, regardless of earlier jobs."""

from dataclasses import replace
from pathlib import Path

import pytest

from candlemill import Settings
from candlemill.catalog import FEATURES, RAW_DAILY, RAW_HOURLY
from candlemill.operators.frames import create_literal_df
from candlemill.plans import datasets, features, monitoring
from candlemill.plans.daily_run import refresh_run
from candlemill.plans.derived import get_features
from candlemill.plans.ingest import backfill_daily
from candlemill.plans.loading import intraday_spans
from tests.comparing import assert_same_rows
from tests.rows import (
    day,
    make_price_history,
    make_hourly_row,
    make_landed_row,
    write_rows,
)

JOBS = [
    monitoring.feature_quality,
    monitoring.health_alerts,
    datasets.time_split,
    datasets.dataset_short,
    datasets.dataset_long,
    features.features_daily,
]


@pytest.fixture
def workspace(workspace_with):
    return workspace_with(
        raw_daily_prices=make_price_history("A", 120, "2026-03-18")
        + make_price_history("SHORT", 99, "2026-03-19"),
        raw_hourly_prices=[make_hourly_row(4, "A", "2026-03-18 10:00")],
        landed_daily_bars=[
            make_landed_row(1, "A", "2026-03-19"),
            make_landed_row(2, "A", "2026-03-20"),
            make_landed_row(3, "NEW", "2026-03-20"),
        ],
        model_versions=[],
        prediction_log=[],
    )


def corrupt_files(paths):
    """Overwrite the files with invalid Parquet so that any job that reads them fails."""
    assert paths
    for path in paths:
        Path(path.removeprefix("file://")).write_text("not Parquet")


def test_results_match_fresh_workspace_after_refresh_and_backfill(
    spark, workspace, workspace_with
):
    for earlier_job in (refresh_run, backfill_daily):
        earlier_job(spark, workspace)
        raw_rows = [row.asDict() for row in workspace.read(RAW_DAILY).collect()]
        fresh_source = workspace_with(
            raw_daily_prices=raw_rows, model_versions=[], prediction_log=[]
        ).source
        for job in JOBS:
            assert_same_rows(job(spark, workspace), job(spark, fresh_source))


def test_stored_features_are_invalidated_by_price_or_settings_changes(spark, workspace):
    def uses_stored_features(ws):
        return all("/features_daily/" in path for path in get_features(ws).inputFiles())

    features.features_daily(spark, replace(workspace, tickers=["A"]))
    assert not uses_stored_features(workspace)
    features.features_daily(spark, workspace)
    features.features_daily(spark, replace(workspace, tickers=["A"]))
    assert uses_stored_features(workspace) and get_features(workspace).count() == 219
    assert not uses_stored_features(
        replace(
            workspace,
            settings=Settings.from_json('{"features": {"momentum_period": 3}}'),
        )
    )
    write_rows(
        Path(workspace.table(RAW_DAILY).source), RAW_DAILY, make_price_history("A", 5)
    )
    assert get_features(workspace).count() == 5


def test_incremental_update_matches_full_rebuild_after_refresh_and_delete(
    spark, workspace
):
    refresh_run(spark, workspace)
    assert features.incremental_features(spark, workspace).count() == 99 + 3
    workspace.replace(
        RAW_DAILY, workspace.read(RAW_DAILY).where("date <> '2026-03-01'")
    )
    features.incremental_features(spark, workspace)
    assert_same_rows(
        workspace.read(FEATURES), features.features_daily(spark, workspace, mode="run")
    )
    assert workspace.read(FEATURES).count() == 219 + 3 - 2


def test_incremental_update_without_new_rows_does_not_scan_history(spark, workspace):
    workspace.replace(
        RAW_DAILY,
        create_literal_df(
            spark, RAW_DAILY.types, make_price_history("A", 30, "2016-03-18")
        ),
    )
    features.features_daily(spark, workspace)
    old_files = (
        workspace.read(RAW_DAILY).inputFiles() + workspace.read(FEATURES).inputFiles()
    )
    assert features.incremental_features(spark, workspace).count() == 3
    corrupt_files(old_files)
    assert features.incremental_features(spark, workspace).isEmpty()


def test_intraday_spans_update_on_append_without_scanning_history(spark, workspace):
    table = workspace.table(RAW_HOURLY)
    table.replace(table.read())
    intraday_spans(workspace)
    corrupt_files(table.read().inputFiles())
    table.append(
        create_literal_df(
            spark,
            RAW_HOURLY.types,
            [
                make_hourly_row(9, "A", "2020-01-01"),
                make_hourly_row(5, "B", "2026-03-20"),
            ],
        )
    )
    expected = [
        ("A", day("2020-01-01"), day("2026-03-18"), 9),
        ("B", day("2026-03-20"), day("2026-03-20"), 5),
    ]
    assert_same_rows(intraday_spans(workspace), expected)
