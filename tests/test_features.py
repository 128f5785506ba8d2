"""Tests that compare rolling features, datasets and splits with row-by-row computations and the SQL definitions."""

import json
import math
import random
from dataclasses import replace
from datetime import timedelta
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from candlemill.catalog import CLEAN_DAILY, FEATURES, RAW_DAILY, latest_features_table
from candlemill.errors import MissingColumnsError, NotEnoughDataError
from candlemill.operators.cleaning import clean_daily_bars
from candlemill.operators.features import with_features
from candlemill.operators.frames import create_literal_df
from candlemill.plans import datasets, features
from candlemill.plans.cleaning import clean_daily
from candlemill.settings import FeatureSettings
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.rows import (
    make_daily_row,
    day,
    make_price_history,
    make_hourly_row,
    make_landed_row,
    moment,
    values,
)


def compute_expected_features(closes: list[float]) -> list[tuple]:
    """Compute the return, log return, both moving averages, momentum and volatility for each close."""

    def pct_change(i: int, lag: int) -> float | None:
        return closes[i] / closes[i - lag] - 1 if i >= lag and closes[i - lag] else None

    returns = [pct_change(i, 1) for i in range(len(closes))]
    log_returns = [
        math.log1p(value) if value is not None and value > -1 else None
        for value in returns
    ]
    rows = []
    for i in range(len(closes)):
        window = [value for value in log_returns[: i + 1][-14:] if value is not None]
        averages = [fmean(closes[: i + 1][-period:]) for period in (7, 21)]
        rows.append(
            (
                returns[i],
                log_returns[i],
                *averages,
                pct_change(i, 7),
                pstdev(window) if window[6:] else None,
            )
        )
    return rows


def make_edge_case_histories() -> list[dict]:
    bars = make_price_history("ODD", 260)
    for i, close in {
        20: 0.0,
        40: -5.0,
        41: None,
        **dict.fromkeys(range(60, 95), 7.1),
    }.items():
        bars[i]["close"] = close
    bars[120]["volume"] = None
    return [
        *bars,
        *make_price_history("odd", 9),
        *make_price_history("ONE", 1),
        make_daily_row("NULL", "2026-03-20", None),
    ]


def test_daily_features_match_row_by_row_computation(spark, workspace_with):
    workspace = workspace_with(raw_daily_prices=make_edge_case_histories()[::-1])
    bars = [
        bar
        for bar in make_edge_case_histories()
        if bar["ticker"] == "ODD" and bar["close"] is not None
    ]
    expected = [
        (bar["date"], *row)
        for bar, row in zip(
            bars, compute_expected_features([bar["close"] for bar in bars])
        )
    ]
    features.features_daily(spark, workspace)
    features_df = workspace.read(FEATURES).where("ticker = 'ODD'")
    assert_same_rows(
        features_df.select("date", *workspace.settings.features.table_columns), expected
    )
    assert features_df.agg(F.min("vol_14")).first()[0] == 0


def test_long_sma_is_exact_when_period_is_not_multiple_of_block_size(workspace_with):
    bars = make_price_history("A", 90)
    closes = [bar["close"] for bar in bars]
    df = with_features(
        workspace_with(raw_daily_prices=bars).read(RAW_DAILY),
        FeatureSettings(sma_periods=(37,)),
    )
    expected = [
        (bar["date"], fmean(closes[: i + 1][-37:])) for i, bar in enumerate(bars)
    ]
    assert_same_rows(df.select("date", "sma_37"), expected)


@pytest.mark.parametrize(
    "job",
    [
        features.rolling_volatility,
        datasets.dataset_short,
        datasets.configured_dataset,
        datasets.time_split,
        datasets.purged_split,
        datasets.training_readiness,
        datasets.naive_baseline_metrics,
        datasets.feature_drift,
    ],
)
def test_job_matches_sql_definition_on_edge_case_histories(spark, workspace_with, job):
    workspace = workspace_with(raw_daily_prices=make_edge_case_histories())
    assert_matches_reference(job(spark, workspace), workspace.source, job.__name__)


def test_latest_features_round_trip_through_csv(spark, workspace_with):
    workspace = workspace_with(raw_daily_prices=make_edge_case_histories())
    features.latest_features(spark, workspace)
    latest_df = workspace.read(latest_features_table(workspace.settings.features))
    assert all(path.endswith(".csv") for path in latest_df.inputFiles())
    assert_matches_reference(latest_df, workspace.source, "latest_features")


def test_intraday_windows_span_time_buckets_of_varying_size(spark, workspace_with):
    rng, times = random.Random(1), []
    for bucket, size in enumerate(
        [1, 19, 20, 21, 0, 39, 40, 41, 0, 0, *[1] * 25, 100, 3]
    ):
        times += [
            moment("2026-01-01") + timedelta(days=bucket, seconds=second)
            for second in range(size)
        ]
    closes = [rng.choice([0.0, *[rng.uniform(5, 15)] * 30]) for _ in times]
    bars = [
        make_hourly_row(seq, "A", ts, close, interval="1s")
        for seq, (ts, close) in enumerate(zip(times, closes))
    ]
    other_interval_bars = [make_hourly_row(-1, "A", times[5], 1000.0)]
    result = features.intraday_features(
        spark, workspace_with(raw_hourly_prices=bars + other_interval_bars)
    )
    expected = [
        ("A", "1s", ts, close, *row)
        for ts, close, row in zip(times, closes, compute_expected_features(closes))
    ]
    assert_same_rows(
        result,
        [
            *expected,
            ("A", "60m", times[5], 1000.0, *compute_expected_features([1000.0])[0]),
        ],
    )


def test_incremental_features_match_full_rebuild(spark, workspace_with):
    dense = make_price_history("DENSE", 700)
    sparse = make_price_history("SPARSE", 3000)[::45]
    late_bars = [
        dense.pop(699),
        dense.pop(300),
        dense.pop(0),
        sparse.pop(30),
        make_daily_row("NEW", "2026-03-20"),
    ]
    landed_rows = [
        make_landed_row(seq, bar["ticker"], str(bar["date"]), bar["close"])
        for seq, bar in enumerate(late_bars)
    ]
    existing_rows = [*dense, *sparse, *make_price_history("SAME", 50)]
    workspace = workspace_with(
        raw_daily_prices=existing_rows,
        landed_daily_bars=landed_rows,
        landed_hourly_bars=[],
    )
    clean_daily(spark, workspace)

    assert_matches_reference(
        features.incremental_features(spark, workspace),
        workspace.source,
        "incremental_features",
    )
    assert features.incremental_features(spark, workspace).isEmpty()
    workspace.table(RAW_DAILY).upsert(
        create_literal_df(spark, RAW_DAILY.types, [dense[500] | {"close": 1.0}])
    )
    assert (
        values(features.incremental_features(spark, workspace), "action")
        == ["updated"] * 21
    )

    clean_df = clean_daily_bars(workspace.read(RAW_DAILY))
    assert_same_rows(workspace.read(CLEAN_DAILY), clean_df)
    assert_same_rows(
        workspace.read(FEATURES), with_features(clean_df, workspace.settings.features)
    )


def test_time_split_row_counts_for_ten_years_of_bars(spark, workspace_with):
    split_df = datasets.time_split(
        spark, workspace_with(raw_daily_prices=make_price_history("A", 2472))
    )
    assert values(
        split_df.groupBy("horizon", "split").count(), "horizon", "split", "count"
    ) == [
        ("long", "test", 481),
        ("long", "train", 1921),
        ("short", "test", 493),
        ("short", "train", 1971),
    ]


def test_column_names_reflect_periods_and_horizon(spark, workspace_with, tmp_path):
    bars = make_price_history("A", 80)
    workspace = workspace_with(raw_daily_prices=bars)
    assert (
        datasets.dataset_long(spark, workspace, horizon_days=5)
        .where("y_5 IS NOT NULL")
        .count()
        == 75
    )

    (tmp_path / "trial.json").write_text(
        json.dumps({"features": {"lag_periods": [2], "sma_periods": [3]}})
    )
    dataset = datasets.configured_dataset(
        spark, workspace, settings_file=str(tmp_path / "trial.json")
    )
    assert dataset.columns == [
        "ticker",
        "date",
        "close",
        "y_63",
        "return_lag2",
        "sma_3",
        "mom_7",
        "vol_14",
    ]
    assert max(values(dataset, "date")) == day("2026-03-20") - timedelta(63)


def test_dataset_requires_feature_rows_with_close(spark, workspace_with):
    with pytest.raises(NotEnoughDataError):
        datasets.dataset_short(
            spark,
            workspace_with(raw_daily_prices=[make_daily_row("A", "2026-03-20", None)]),
        )
    workspace = workspace_with(raw_daily_prices=make_price_history("A", 5))
    workspace.replace(
        FEATURES, features.features_daily(spark, workspace, mode="run").drop("close")
    )
    with pytest.raises(MissingColumnsError, match="close"):
        datasets.dataset_short(spark, replace(workspace, source=None))
