"""Tests for training and scoring: prediction clipping, random forest fitting and held-out accuracy."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from candlemill import Settings
from candlemill.models.evaluation import compute_serving_forecasts
from candlemill.models.forecaster import Forecaster, fit_forest
from candlemill.models.linear import LinearModel
from candlemill.models.per_ticker import predict_forest, fit_bagged_trees
from candlemill.operators.frames import create_literal_df
from candlemill.plans import scoring
from candlemill.session import run_in_parallel
from tests.comparing import assert_same_rows, query_reference_pandas
from tests.rows import NOW, values

FEATURES = Settings().features.model_columns
FEW_TREES = Settings.from_json('{"training": {"trees": 5}}')


def compute_error_metrics(pred, actual) -> tuple[float, float, float]:
    error = np.asarray(pred - actual)
    return (
        np.abs(error).mean(),
        np.sqrt((error**2).mean()),
        1 - (error**2).mean() / np.var(actual),
    )


def least_squares_forecast(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> np.ndarray:
    mean = train_pdf[FEATURES].mean()
    std = train_pdf[FEATURES].std().replace(0, 1)

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(pdf)), (pdf[FEATURES] - mean) / std])

    return (
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf["target"])[0]
    )


@pytest.fixture(scope="module")
def matrix(sample) -> pd.DataFrame:
    pdf = query_reference_pandas(sample, "time_split")
    return pdf.assign(
        ticker_rows=pdf.groupby(["horizon", "ticker"])["date"].transform("size")
    )


@pytest.mark.parametrize(("name", "limit"), [("short", 0.5), ("long", 1.0)])
def test_served_returns_are_clipped(spark, name, limit):
    schema = {"ticker": "string", "date": "date", "close": "double", "signal": "double"}
    input_df = create_literal_df(
        spark,
        schema,
        [{"close": 10.0, "signal": signal} for signal in (-3.0, 0.25, 3.0)],
    )
    identity_model = Forecaster(
        LinearModel([0.0, 1.0]), ["signal"], train_rows=1, train_tickers=1
    )
    forecasts_df = compute_serving_forecasts(
        input_df, getattr(Settings().training, name), identity_model, NOW.date()
    )
    expected = [(-limit, 10 - 10 * limit), (0.25, 12.5), (limit, 10 + 10 * limit)]
    assert values(forecasts_df, "pred_return", "est_future_close") == expected


def test_forest_predictions_are_independent_of_histogram_memory_limit(
    spark, monkeypatch
):
    random_columns = {
        name: F.randn(100 * seed) for seed, name in enumerate([*FEATURES, "target"])
    }
    df = spark.range(2000).withColumns(
        {"ticker": F.lit("A"), "date": F.col("id")} | random_columns
    )
    settings = replace(Settings().training, trees=60)
    low_memory_forest = fit_forest(df, FEATURES, settings)
    assert low_memory_forest.model.getMaxMemoryInMB() == 2
    monkeypatch.setattr("candlemill.models.forecaster.HISTOGRAM_MB_PER_PASS", 256)
    assert_same_rows(
        low_memory_forest.score(df), fit_forest(df, FEATURES, settings).score(df)
    )


def test_concurrent_forest_fits_run_sequentially(spark, monkeypatch):
    events = []

    def slow_fit(*_):
        events.append("start")
        time.sleep(2)
        events.append("end")

    monkeypatch.setattr(RandomForestRegressor, "fit", slow_fit)
    df = spark.range(5).selectExpr(
        "'A' AS ticker", "id AS date", "id AS signal", "id AS target"
    )
    run_in_parallel(
        spark, lambda _: fit_forest(df, ["signal"], FEW_TREES.training), range(2)
    )
    assert events == ["start", "end"] * 2


def test_bagged_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(1500, 4))
    targets = np.where(features[:, 2] > 0, np.sign(features[:, 0]) + 3, 0.0)
    forest = fit_bagged_trees(
        features[:1000], targets[:1000], trees=20, depth=3, min_leaf_rows=5, seed=42
    )
    assert (
        compute_error_metrics(predict_forest(forest, features[1000:]), targets[1000:])[
            2
        ]
        > 0.95
    )


def test_bagged_trees_predict_near_mean_for_constant_features():
    forest = fit_bagged_trees(
        np.ones((40, 2)), np.arange(40.0), trees=100, depth=3, min_leaf_rows=5, seed=42
    )
    assert predict_forest(forest, np.array([[-9.0, 9.0], [9.0, 9.0]])) == pytest.approx(
        [19.5, 19.5], abs=1
    )
