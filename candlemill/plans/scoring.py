"""Batch scoring with the saved forests: test set predictions, evaluation and the latest forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.models.evaluation import get_first_test_rows, compute_serving_forecasts
from candlemill.models.forecaster import score_matrix
from candlemill.operators.frames import union_all
from candlemill.plans.derived import get_model_matrix
from candlemill.plans.features import latest_features
from candlemill.plans.modelling import (
    dataset_sizes,
    saved_forests,
    train_trial_forests,
    write_evaluation,
    write_predictions,
)
from candlemill.settings import Horizon
from candlemill.workspace import Data, Workspace


def predict_short(spark: SparkSession, data: Data) -> DataFrame:
    """Score the test rows with the active next-day forest and write the CSV table ``short_predictions``."""
    workspace = Workspace.of(spark, data)
    return _predict(workspace, workspace.settings.training.short)


def predict_long(spark: SparkSession, data: Data) -> DataFrame:
    """Score the test rows with the active long-horizon forest and write the CSV table ``long_predictions``."""
    workspace = Workspace.of(spark, data)
    return _predict(workspace, workspace.settings.training.long)


def evaluation_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Compare both forests with their baselines on each ticker's test rows, and write the report.

    Baseline metrics are still reported for a horizon with no saved model.
    """
    workspace = Workspace.of(spark, data)
    horizons = workspace.settings.training.horizons
    sizes = dataset_sizes(workspace)
    matrix = _matrix_to_score(workspace, horizons)
    return write_evaluation(
        workspace, sizes, matrix, saved_forests(workspace, horizons)
    )


def evaluation_sample(spark: SparkSession, data: Data, *, count: int = 15) -> DataFrame:
    """Return the first test rows for each ticker and horizon with actual, predicted and baseline values."""
    workspace = Workspace.of(spark, data)
    horizons = workspace.settings.training.horizons
    matrix = _matrix_to_score(workspace, horizons)
    sample_df = get_first_test_rows(
        matrix, count, workspace.settings.training.train_share
    )
    return score_matrix(sample_df, saved_forests(workspace, horizons)).select(
        "ticker",
        "horizon",
        "date",
        "sample_no",
        F.col("target").alias("actual"),
        F.col("pred").alias("pred_model"),
        F.col("baseline").alias("pred_baseline"),
    )


def latest_forecast(spark: SparkSession, data: Data) -> DataFrame:
    """Forecast each ticker's return and price over both horizons from its latest features.

    The input features are also published as ``features_latest``. The forecast date is offset from the run date
    in calendar days. If one model is missing, the other horizon is still served.
    """
    workspace = Workspace.of(spark, data)
    horizons = workspace.settings.training.horizons
    if workspace.is_trial:
        train_trial_forests(workspace, horizons)
    forests = saved_forests(workspace, horizons)
    features = latest_features(spark, workspace)
    return union_all(
        compute_serving_forecasts(features, horizon, forest, workspace.today)
        for horizon, forest in forests.items()
    )


def _predict(workspace: Workspace, horizon: Horizon) -> DataFrame:
    matrix = _matrix_to_score(workspace, [horizon])
    return write_predictions(
        workspace, matrix, horizon, saved_forests(workspace, [horizon])[horizon]
    )


def _matrix_to_score(workspace: Workspace, horizons: Sequence[Horizon]) -> DataFrame:
    return (
        train_trial_forests(workspace, horizons)
        if workspace.is_trial
        else get_model_matrix(workspace, horizons)
    )
