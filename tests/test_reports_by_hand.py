"""Test lookups, quality checks and reports on small synthetic datasets against hand-computed results."""

import json
import math

import pytest

from candlemill import Settings
from candlemill.plans import (
    datasets,
    forecast_reports,
    ingest,
    lookups,
    monitoring,
    quality,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    NOW,
    make_daily_row,
    day,
    make_hourly_row,
    make_landed_row,
    make_log_row,
    moment,
    values,
    version,
)


@pytest.fixture
def prices(workspace_with):
    return workspace_with(
        raw_daily_prices=[
            make_daily_row("A", "2026-03-19", 3.0),
            make_daily_row("A", "2026-03-02", 1.0, open=None),
            make_daily_row("B", "2026-03-01", None),
            make_daily_row("A", "2026-03-10", 2.0),
        ],
        raw_hourly_prices=[
            make_hourly_row(5, "A", "2026-03-20 10:00", 1.0),
            make_hourly_row(3, "A", "2026-03-20 10:00", 1.0, close=None),
            make_hourly_row(9, "A", "2026-03-20 10:00", 1.0),
            make_hourly_row(1, "A", "2026-03-21 10:00", 2.0),
        ],
        landed_daily_bars=[
            make_landed_row(1, "A", "2026-03-19 00:00:00+09:00"),
            make_landed_row(2, "", "2026-03-19"),
        ],
        landed_hourly_bars=[
            make_landed_row(1, "A", "2026-03-20T01:00:00+02:00", math.inf, volume=-7.9),
            make_landed_row(2, "A", "soon"),
        ],
    )


def collect_failed_checks(checks_df):
    return values(checks_df.where("value > 0"), "ticker", "name", "value")


def test_quality_checks_report_failures(spark, prices):
    check_names = [
        "hourly_duplicate_keys",
        "hourly_future_timestamps",
        "hourly_null_prices",
    ]
    assert collect_failed_checks(quality.qc_hourly_full(spark, prices)) == [
        ("A", name, 1) for name in check_names
    ]
    duplicate_failure = ("A", "daily_duplicate_dates", 1)
    missing_price_failures = [(ticker, "daily_missing_prices", 1) for ticker in "AB"]
    assert collect_failed_checks(quality.qc_daily_full(spark, prices)) == [
        duplicate_failure,
        *missing_price_failures,
    ]
    assert collect_failed_checks(quality.qc_daily_incremental(spark, prices)) == [
        duplicate_failure
    ]


def test_history_and_latest_bar_lookups(spark, prices):
    assert [
        row.close
        for row in lookups.ticker_daily_history(spark, prices, ticker="A").collect()
    ] == [1.0, 2.0, 3.0]
    latest_bars = values(
        lookups.latest_daily_bars(spark, prices, count=2), "ticker", "recency", "close"
    )
    assert latest_bars == [("A", 1, 3.0), ("A", 2, 2.0), ("B", 1, None)]
    assert values(lookups.latest_hourly_bars(spark, prices), "recency", "close") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, None),
    ]


def test_coerces_landed_bars_and_flags_invalid_rows(spark, prices):
    coerced_df = ingest.coerce_landed_bars(spark, prices)
    assert values(
        coerced_df, "grain", "landing_seq", "ts", "close", "volume", "status"
    ) == [
        ("daily", 1, moment("2026-03-19"), 10.0, 100, "ok"),
        ("daily", 2, moment("2026-03-19"), 10.0, 100, "no_ticker"),
        ("hourly", 1, moment("2026-03-19 23:00"), None, -7, "ok"),
        ("hourly", 2, None, 10.0, 100, "bad_time"),
    ]


def test_duplicate_key_report_and_raw_price_profile(spark, prices):
    duplicate_ts = moment("2026-03-20 10:00")
    assert_same_rows(
        quality.duplicate_bar_keys(spark, prices),
        [("A", duplicate_ts, "60m", 3, 2, 3, 9, None, 1.0)],
    )
    expected = [
        (
            "daily",
            "A",
            3,
            moment("2026-03-02"),
            moment("2026-03-19"),
            0,
            1,
            0,
            0,
            0,
            0,
            0,
        ),
        (
            "daily",
            "B",
            1,
            moment("2026-03-01"),
            moment("2026-03-01"),
            0,
            1,
            1,
            1,
            1,
            1,
            0,
        ),
        (
            "hourly",
            "A",
            4,
            duplicate_ts,
            moment("2026-03-21 10:00"),
            2,
            0,
            0,
            0,
            1,
            0,
            0,
        ),
    ]
    assert_same_rows(quality.raw_price_profile(spark, prices), expected)


def test_feature_quality_and_drift(spark, workspace_with):
    bars = [
        make_daily_row("A", f"2026-03-{day_of_month:02}", volume=day_of_month)
        for day_of_month in range(1, 19)
    ]
    workspace = workspace_with(
        Settings.from_json('{"training": {"min_rows": 10}}'), raw_daily_prices=bars
    )
    # The first seven rows have a null feature. The data is two days old, so it loses 10 of the 30 freshness points.
    expected = ("A", 18, 11, 1100 / 18, day("2026-03-18"), 2, 0.7 * 1100 / 18 + 20)
    assert_same_rows(monitoring.feature_quality(spark, workspace), [expected])
    # Volumes 8 to 15 are in the training set; 16 and 17 are in the test set.
    drift_df = datasets.feature_drift(spark, workspace).where(
        "feature IN ('volume', 'sma_7')"
    )
    assert_same_rows(
        drift_df,
        [
            ("A", "volume", 11.5, 16.5, 5 / 5.25**0.5, 1.0),
            ("A", "sma_7", 10.0, 10.0, None, 0.0),
        ],
    )


def test_logged_and_exported_forecasts(spark, workspace_with):
    forecasts = [
        ("2026-03-03", 9.0, 9.0),
        ("2026-03-03", 2.0, 1.0),
        ("2026-03-09", 3.0, 3.0),
    ]
    forecasts.append(("2026-03-10", 5.0, None))
    csv_text = "\n".join(
        [
            "date,pred,actual",
            *(f"{date},{pred},{actual or ''}" for date, pred, actual in forecasts),
        ]
    )
    workspace = workspace_with(
        raw_daily_prices=[
            make_daily_row("A", f"2026-03-0{day_of_month}", 2.0**day_of_month)
            for day_of_month in range(1, 5)
        ],
        prediction_log=[
            make_log_row(seq, "A", *forecast) for seq, forecast in enumerate(forecasts)
        ],
        prediction_files=[
            {
                "file_id": 1,
                "ticker": "A",
                "horizon": "short",
                "written_at": NOW,
                "body": csv_text,
            }
        ],
    )
    # The baseline for 3 March is the previous day's return (100%). For 9 March, which has no bar, it is 0.
    expected = [("A", "short", 2, 0.5, 0.5**0.5, 0.5, 1.5, 4.5**0.5, -3.5)]
    assert_same_rows(forecast_reports.prediction_report(spark, workspace), expected)
    assert_same_rows(
        forecast_reports.prediction_file_report(spark, workspace), expected
    )
    assert values(
        forecast_reports.predictions_tail(spark, workspace, count=2), "pred"
    ) == [3.0, 5.0]


def test_archive_and_stage_statistics(spark, workspace_with):
    models = [
        version(1, "A", "2026-03-01"),
        version(2, "A", "2026-03-02", "long"),
        version(3, "B", "2026-03-03"),
    ]
    stage = {"timestamp": "2026-02-10T09:00:00", "stage": "s", "rows_processed": 30}
    stages = [
        stage | {"status": status, "duration_seconds": duration}
        for status, duration in [("success", 2), ("failed", 4)]
    ]
    workspace = workspace_with(
        model_versions=[
            *(model | {"version_tag": "v"} for model in models),
            version(4, "A", "2026-03-04"),
        ],
        run_documents=[
            {"run_id": "1", "ticker": "A", "stages_json": json.dumps(stages)}
        ],
    )
    expected_archive = [("v", 3, moment("2026-03-01"), moment("2026-03-03"), 2, 1)]
    assert_same_rows(monitoring.model_archive(spark, workspace), expected_archive)
    assert_same_rows(
        monitoring.stage_statistics(spark, workspace),
        [("s", day("2026-02-01"), 2, 1, 3.0, 4.0, 15.0)],
    )


def test_versions_are_compared_on_dates_scored_by_both(spark, workspace_with):
    forecasts_by_version = {
        7: [(1, 3.0, 99.0), (2, 0.0, None), (3, 1.0, 1.0), (3, None, 1.0)],
        5: [(1, 9.0, 9.0), (1, 2.0, 1.0), (2, 3.0, 3.0), (3, 1.0, 1.0), (4, 1.0, 1.0)],
    }
    entries = [
        (version_id, *entry)
        for version_id, forecasts in forecasts_by_version.items()
        for entry in forecasts
    ]
    workspace = workspace_with(
        model_versions=[
            version(7, "A", "2026-03-01"),
            version(5, "A", "2026-03-08"),
            version(6, "A", "2026-03-08"),
        ],
        prediction_log=[
            make_log_row(
                seq,
                "OTHER",
                f"2026-02-0{day_of_month}",
                pred,
                actual,
                version_id=version_id,
            )
            for seq, (version_id, day_of_month, pred, actual) in enumerate(entries)
        ],
    )
    expected = [
        (5, "A", "short", 7, 2, 2, 0.5, 0.5**0.5, 0.5, 2.5, 6.5**0.5, -5.5, True),
        (6, "A", "short", 5, 0, 0, *[None] * 7),
    ]
    assert_same_rows(forecast_reports.version_head_to_head(spark, workspace), expected)
