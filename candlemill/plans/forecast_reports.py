"""Reports on forecasts logged or exported by earlier runs. These provide the data for all charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import (
    MODEL_VERSIONS,
    PREDICTION_FILES,
    PREDICTION_LOG,
    SKIPPED_FILES,
)
from candlemill.operators import forecast_log
from candlemill.operators.features import with_returns
from candlemill.operators.head_to_head import compare_with_previous_version
from candlemill.operators.keys import latest_n_per_group
from candlemill.operators.profiles import compute_approx_quantiles
from candlemill.operators.promotion import decide_promotions
from candlemill.plans.derived import get_clean_daily
from candlemill.sources.folders import read_prediction_folder
from candlemill.sources.prediction_files import (
    get_latest_prediction_files,
    parse_prediction_files,
    find_unusable_prediction_files,
)
from candlemill.workspace import Data, Workspace


def read_prediction_files(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Parse exported forecast files into typed rows, recording missing and malformed files in ``skipped_files``."""
    workspace = Workspace.of(spark, data)
    files = _load_prediction_files(workspace, folder)
    workspace.record(
        SKIPPED_FILES,
        find_unusable_prediction_files(files).withColumn("kind", F.lit("predictions")),
    )
    return parse_prediction_files(files)


def prediction_file_report(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Compute model and baseline metrics from the latest valid forecast file per ticker and horizon.

    Duplicate dates within a file are resolved by keeping the last line.
    """
    workspace = Workspace.of(spark, data)
    parsed_df = parse_prediction_files(
        get_latest_prediction_files(_load_prediction_files(workspace, folder))
    ).dropna(subset=["date"])
    forecasts = forecast_log.current_forecasts(
        parsed_df.withColumnRenamed("line_no", "log_seq")
    )
    return forecast_log.compute_series_metrics(
        forecast_log.filter_evaluable_forecasts(_with_baseline(workspace, forecasts))
    )


def prediction_baseline_series(spark: SparkSession, data: Data) -> DataFrame:
    """Return each current forecast with its actual value and naive baseline."""
    workspace = Workspace.of(spark, data)
    return _with_baseline(workspace, _read_current_forecasts(workspace))


def prediction_report(spark: SparkSession, data: Data) -> DataFrame:
    """Compute metrics for the current forecasts and their baselines per ticker and horizon."""
    return forecast_log.compute_series_metrics(
        forecast_log.filter_evaluable_forecasts(prediction_baseline_series(spark, data))
    )


def mae_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare model and baseline MAE per horizon, across all tickers."""
    return forecast_log.compute_mae_by_horizon(prediction_report(spark, data))


def forecast_overview(spark: SparkSession, data: Data) -> DataFrame:
    """Return each ticker's latest short- and long-horizon forecasts, with the short-horizon model's R2."""
    return forecast_log.summarize_forecasts(
        _read_current_forecasts(Workspace.of(spark, data))
    )


def predictions_tail(spark: SparkSession, data: Data, *, count: int = 200) -> DataFrame:
    """Return the latest ``count`` current forecasts per ticker and horizon."""
    latest_df = latest_n_per_group(
        _read_current_forecasts(Workspace.of(spark, data)),
        forecast_log.SERIES_KEY,
        ["date"],
        count,
    )
    return latest_df.select(
        *forecast_log.SERIES_KEY, "date", "recency", "pred", "actual"
    )


def residual_histogram(spark: SparkSession, data: Data, *, bins: int = 40) -> DataFrame:
    """Compute an equal-width histogram of residuals per ticker and horizon."""
    return forecast_log.compute_residual_histogram(
        _read_current_forecasts(Workspace.of(spark, data)), bins
    )


def scatter_extent(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the axis range and error for each predicted-vs-actual scatter plot."""
    return forecast_log.compute_scatter_ranges(
        _read_current_forecasts(Workspace.of(spark, data))
    )


def approx_residual_quantiles(
    spark: SparkSession,
    data: Data,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate residual quantiles per horizon, including the tails."""
    evaluable_forecasts = forecast_log.filter_evaluable_forecasts(
        _read_current_forecasts(Workspace.of(spark, data))
    )
    quantiles = compute_approx_quantiles(
        evaluable_forecasts, "horizon", ["residual"], percentiles
    )
    return quantiles.drop("feature").withColumnRenamed("value", "residual")


def settle_predictions(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve actuals for the current forecasts from stored prices instead of the provisional values in the log."""
    workspace = Workspace.of(spark, data)
    return forecast_log.resolve_actuals(
        _read_current_forecasts(workspace),
        get_clean_daily(workspace),
        *workspace.settings.training.horizons,
    )


def drift_score(spark: SparkSession, data: Data) -> DataFrame:
    """Score each ticker's next-day forecast performance from 0 to 100."""
    return forecast_log.score_performance(
        _read_current_forecasts(Workspace.of(spark, data))
    )


def monthly_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Score forecast performance by month to identify when a model began to degrade."""
    return forecast_log.score_monthly_performance(
        _read_current_forecasts(Workspace.of(spark, data))
    )


def model_promotion_chain(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the logged model versions in order and decide whether each is promoted or rolled back."""
    workspace = Workspace.of(spark, data)
    version_errors = forecast_log.compute_version_errors(workspace.read(PREDICTION_LOG))
    return decide_promotions(
        workspace.read(MODEL_VERSIONS), version_errors, workspace.settings.validation
    )


def version_head_to_head(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each logged model version with the previous one, using only the dates that both scored."""
    workspace = Workspace.of(spark, data)
    return compare_with_previous_version(
        workspace.read(MODEL_VERSIONS),
        workspace.read(PREDICTION_LOG),
        workspace.settings.validation,
    )


def _read_current_forecasts(workspace: Workspace) -> DataFrame:
    return forecast_log.current_forecasts(workspace.read(PREDICTION_LOG))


def _with_baseline(workspace: Workspace, forecasts: DataFrame) -> DataFrame:
    returns = with_returns(get_clean_daily(workspace))
    return forecast_log.with_baseline(
        forecasts, returns, workspace.settings.training.short
    )


def _load_prediction_files(workspace: Workspace, folder: str | None) -> DataFrame:
    if folder:
        return workspace.in_scope(read_prediction_folder(workspace.spark, folder))
    return workspace.read(PREDICTION_FILES)
