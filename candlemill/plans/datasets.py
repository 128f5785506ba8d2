"""Jobs that build the supervised datasets and profile them before training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import files
from candlemill.catalog import RAW_DAILY, dataset_table
from candlemill.functions.metrics import error_metrics
from candlemill.operators import datasets
from candlemill.operators.features import with_features
from candlemill.operators.frames import require_non_empty
from candlemill.operators.profiles import compute_approx_quantiles
from candlemill.plans.derived import (
    get_clean_daily,
    get_features,
    get_model_matrix,
    build_lineage_metadata,
)
from candlemill.plans.modes import Mode, apply_output_mode
from candlemill.settings import Horizon, Settings, read_bundled_config
from candlemill.workspace import Data, Workspace


def dataset_short(
    spark: SparkSession, data: Data, *, mode: Mode = "write"
) -> DataFrame:
    """Rebuild ``dataset_short``: the model inputs with the next-day return as the target."""
    workspace = Workspace.of(spark, data)
    return _build_dataset(workspace, workspace.settings.training.short, mode)


def dataset_long(
    spark: SparkSession,
    data: Data,
    *,
    horizon_days: int | None = None,
    mode: Mode = "write",
) -> DataFrame:
    """Rebuild ``dataset_long``: the model inputs with the long-horizon return as the target.

    ``horizon_days``, in trading days, overrides the configured horizon and names the target ``y_<days>``.
    """
    workspace = Workspace.of(spark, data)
    horizon = workspace.settings.training.long
    return _build_dataset(
        workspace,
        horizon if horizon_days is None else replace(horizon, days=horizon_days),
        mode,
    )


def configured_dataset(
    spark: SparkSession, data: Data, *, settings_file: str | None = None
) -> DataFrame:
    """Build a dataset with custom lags, windows and long horizon, without modifying the stored tables.

    ``settings_file`` defaults to ``config/monthly_trend.json``.
    """
    settings_json = (
        files.read_text(spark, settings_file)
        if settings_file
        else read_bundled_config("monthly_trend")
    )
    settings = Settings.from_json(settings_json)
    features = with_features(
        get_clean_daily(Workspace.of(spark, data)), settings.features
    )
    return datasets.build_dataset(
        features, settings.features, settings.training.long
    ).drop("return", "volume")


def time_split(spark: SparkSession, data: Data) -> DataFrame:
    """Split the complete rows of both horizons chronologically into training and test sets per ticker."""
    workspace = Workspace.of(spark, data)
    return get_model_matrix(workspace, workspace.settings.training.horizons).drop(
        "ticker_rows"
    )


def purged_split(spark: SparkSession, data: Data) -> DataFrame:
    """Split the long dataset, marking training rows as purged if their target overlaps the test period."""
    workspace = Workspace.of(spark, data)
    horizon = workspace.settings.training.long
    matrix = datasets.purge_overlap(
        datasets.build_dated_matrix(
            get_features(workspace), workspace.settings, horizon
        )
    )
    return matrix.select(
        "ticker", "date", "target_date", F.col("target").alias(horizon.target), "split"
    )


def training_readiness(spark: SparkSession, data: Data) -> DataFrame:
    """Report each ticker's row count after each preparation step, and whether it is sufficient for training."""
    workspace = Workspace.of(spark, data)
    features = with_features(get_clean_daily(workspace), workspace.settings.features)
    return datasets.check_training_readiness(
        workspace.read(RAW_DAILY), features, workspace.settings
    )


def naive_baseline_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute naive forecast error metrics per ticker, horizon and split, as a baseline for the models."""
    matrix = time_split(spark, data)
    grouped = matrix.withColumn("baseline", datasets.naive_forecast(matrix)).groupBy(
        "ticker", "horizon", "split"
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), *error_metrics("baseline", "target")
    )


def approx_feature_quantiles(
    spark: SparkSession, data: Data, *, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate quantiles of each model input in the training and test splits to detect drift."""
    workspace = Workspace.of(spark, data)
    matrix = get_model_matrix(workspace, [workspace.settings.training.short])
    return compute_approx_quantiles(
        matrix, "split", workspace.settings.features.model_columns, percentiles
    )


def feature_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Report, per ticker, which model inputs have drifted outside the next-day model's training range.

    Tickers with too few rows for training are excluded.
    """
    workspace = Workspace.of(spark, data)
    training = workspace.settings.training
    matrix = get_model_matrix(workspace, [training.short]).where(
        F.col("ticker_rows") >= training.min_rows
    )
    return datasets.compute_input_drift(
        matrix, workspace.settings.features.model_columns
    )


def _build_dataset(workspace: Workspace, horizon: Horizon, mode: Mode) -> DataFrame:
    lineage = build_lineage_metadata(
        workspace, dataset_table(horizon), workspace.settings.features, horizon.days
    )
    features = get_features(workspace)
    require_non_empty(features, "the feature table")
    dataset = datasets.build_dataset(features, workspace.settings.features, horizon)
    return apply_output_mode(
        workspace, dataset_table(horizon), dataset, mode, **lineage
    )
