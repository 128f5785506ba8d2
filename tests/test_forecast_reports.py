"""Tests for reports on logged and exported forecasts. The malformed files are synthetic."""

import random
from datetime import timedelta

import pytest

from candlemill.catalog import MODEL_VERSIONS, SKIPPED_FILES
from candlemill.operators.frames import create_literal_df
from candlemill.operators.promotion import decide_promotions
from candlemill.plans import forecast_reports as reports
from candlemill.settings import ValidationSettings
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.rows import (
    NOW,
    make_daily_row,
    day,
    make_price_history,
    make_log_row,
    values,
    version,
)

EDGE_CASE_LOG = [
    make_log_row(1, "A", "2026-03-10", 0.1, 0.2),
    make_log_row(9, "A", "2026-03-10", None, 0.9),
    make_log_row(2, "A", "2026-03-11", 0.3, 0.1),
    make_log_row(3, "A", "2026-03-20", 0.0, -0.4),
    make_log_row(4, "A", "2026-01-12", 0.2, 0.3),
    make_log_row(5, "A", "2026-01-13", 0.2, 0.1),
    make_log_row(6, "A", "2026-01-13", 0.5, 0.1, horizon="long"),
    make_log_row(7, "A", "2026-03-13", 0.7, 0.1, horizon="long"),
    make_log_row(8, "A", "2026-01-13", 0.1, 0.1, horizon="Short"),
    make_log_row(10, "ZERO", "2026-03-19", 0.1, None),
    make_log_row(11, "UNPRICED", "2026-03-19", None, None, horizon="long"),
]


@pytest.mark.parametrize(
    "job",
    [
        reports.prediction_baseline_series,
        reports.mae_comparison,
        reports.forecast_overview,
        reports.residual_histogram,
        reports.scatter_extent,
        reports.settle_predictions,
        reports.drift_score,
        reports.monthly_drift,
    ],
)
def test_report_matches_sql_definition_on_edge_case_log(spark, workspace_with, job):
    prices = [
        *make_price_history("A", 90),
        make_daily_row("ZERO", "2026-03-19", 0.0),
        make_daily_row("ZERO", "2026-03-20"),
    ]
    workspace = workspace_with(prediction_log=EDGE_CASE_LOG, raw_daily_prices=prices)
    assert_matches_reference(job(spark, workspace), workspace.source, job.__name__)


def test_missing_and_malformed_prediction_files_are_reported(spark, workspace_with):
    parseable_csv = ",actual , date,pred,pred\r\n0,nan, 2026-03-02 ,1e-3,9\r\n\r\n \r\n1,2,2026-02-30\r\n"
    bodies = [parseable_csv, None, "Date,pred,actual"]
    files = [
        {"file_id": i, "ticker": "A", "horizon": "short", "body": body}
        for i, body in enumerate(bodies)
    ]
    workspace = workspace_with(prediction_files=files)
    assert values(
        reports.read_prediction_files(spark, workspace),
        "line_no",
        "date",
        "pred",
        "actual",
    ) == [
        (2, day("2026-03-02"), 0.001, None),
        (4, None, None, None),
        (5, None, None, 2.0),
    ]
    assert values(workspace.read(SKIPPED_FILES), "file_id", "status") == [
        (1, "missing"),
        (2, "malformed"),
    ]


def test_reads_prediction_files_from_partitioned_directory(
    spark, workspace_with, tmp_path
):
    (tmp_path / "ticker=007" / "horizon=long").mkdir(parents=True)
    (tmp_path / "ticker=007" / "horizon=long" / "12.csv").write_text(
        "date,pred,actual\n2026-03-02,1,2\n"
    )
    predictions_df = reports.read_prediction_files(
        spark, workspace_with(), folder=str(tmp_path)
    )
    assert_same_rows(
        predictions_df, [(12, 2, "007", "long", day("2026-03-02"), 1.0, 2.0)]
    )


@pytest.mark.parametrize("max_folded", [3, 1000])
def test_promotions_match_sequential_reference(spark, max_folded):
    rng = random.Random(3)
    tickers = ["HOT"] * 60 + ["A"] * 8 + ["B"]
    versions = [
        version(i, ticker, NOW - timedelta(rng.randrange(20)))
        for i, ticker in enumerate(tickers)
    ]
    scores = {
        version_id: (rng.uniform(0.5, 1), rng.uniform(-1, 1))
        for version_id in range(68)
        if version_id % 7
    }

    expected, champion_ids = [], {}
    for entry in sorted(
        versions, key=lambda entry: (entry["trained_at"], entry["version_id"])
    ):
        version_id, champion_score = entry["version_id"], scores.get(
            champion_ids.get(entry["ticker"])
        )
        decision = "rolled_back" if version_id in scores else "unscored"
        if version_id in scores:
            mae, r2 = scores[version_id]
            if champion_score is None or (
                mae <= 0.99 * champion_score[0] and r2 >= champion_score[1] + 0.05
            ):
                decision, champion_ids[entry["ticker"]] = "promoted", version_id
        expected.append((version_id, decision, champion_ids.get(entry["ticker"])))

    types = {"version_id": "bigint", "mae": "double", "r2": "double"}
    metrics_df = create_literal_df(
        spark,
        types,
        [
            dict(zip(types, (version_id, *score)))
            for version_id, score in scores.items()
        ],
    )
    versions_df = create_literal_df(spark, MODEL_VERSIONS.types, versions)
    decisions = decide_promotions(
        versions_df, metrics_df, ValidationSettings(), max_folded
    )
    assert_same_rows(
        decisions.select("version_id", "decision", "champion_id"), expected
    )
    assert sum(decision == "promoted" for _, decision, _ in expected) > 2
