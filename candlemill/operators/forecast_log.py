"""Metrics and summaries for logged forecasts.

These build on ``current_forecasts``, which deduplicates the log to one row per ticker, horizon and date.
Each series is then bounded by the number of dates, however many times a date was logged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY
from candlemill.functions.metrics import (
    error_metrics,
    mae,
    performance_level,
    performance_score,
    r2,
)
from candlemill.operators.datasets import forward_date, forward_return
from candlemill.operators.features import with_return_lags
from candlemill.operators.keys import last_per_key
from candlemill.settings import Horizon

SERIES_KEY = ["ticker", "horizon"]


def current_forecasts(log_df: DataFrame) -> DataFrame:
    """Return the latest logged row for each ticker, horizon and date, even if its values are null."""
    forecasts_df = log_df.select(*SERIES_KEY, "date", "pred", "actual", "log_seq")
    return last_per_key(forecasts_df, [*SERIES_KEY, "date"], "log_seq").drop("log_seq")


def filter_evaluable_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Keep forecasts with non-null ``pred`` and ``actual``, and add their ``residual``."""
    evaluable_df = forecasts_df.where(
        F.col("pred").isNotNull() & F.col("actual").isNotNull()
    )
    return evaluable_df.withColumn("residual", _residual())


def with_baseline(
    forecasts_df: DataFrame, returns_df: DataFrame, short_horizon: Horizon
) -> DataFrame:
    """Add ``residual`` and the naive ``baseline``; ``baseline_filled`` flags short-horizon rows that defaulted to zero."""
    lagged_df = with_return_lags(returns_df, [1]).withColumn(
        "target", forward_return(short_horizon.days)
    )
    baseline_df = lagged_df.where(F.col("target").isNotNull()).select(
        *DAILY_KEY, "return_lag1"
    )
    # Use a generator to keep horizon as a join key; a literal would be constant-folded and force another shuffle.
    baseline_df = baseline_df.withColumn(
        "horizon", F.explode(F.array(F.lit(short_horizon.name)))
    )
    return forecasts_df.join(baseline_df, [*SERIES_KEY, "date"], "left").select(
        *SERIES_KEY,
        "date",
        "pred",
        "actual",
        _residual().alias("residual"),
        F.coalesce("return_lag1", F.lit(0.0)).alias("baseline"),
        (
            (F.col("horizon") == short_horizon.name) & F.col("return_lag1").isNull()
        ).alias("baseline_filled"),
    )


def compute_series_metrics(forecasts_df: DataFrame) -> DataFrame:
    """Compute model and baseline error metrics per ticker and horizon from evaluable forecasts."""
    return forecasts_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        *error_metrics(prefix="model_"),
        *error_metrics("baseline", prefix="baseline_"),
    )


def compute_mae_by_horizon(metrics_df: DataFrame) -> DataFrame:
    """Aggregate ``compute_series_metrics`` output by horizon, weighting every forecast equally."""

    def weighted_mean(col_name: str) -> Column:
        return (F.sum(F.col(col_name) * F.col("n_rows")) / F.sum("n_rows")).alias(
            col_name
        )

    return metrics_df.groupBy("horizon").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_tickers"),
        weighted_mean("model_mae"),
        weighted_mean("baseline_mae"),
        F.count_if(F.col("model_mae") < F.col("baseline_mae")).alias(
            "tickers_model_better"
        ),
    )


def compute_residual_histogram(forecasts_df: DataFrame, n_bins: int) -> DataFrame:
    """Count residuals in equal-width bins per ticker and horizon, using a single bin if all residuals are equal."""
    series_window = Window.partitionBy(*SERIES_KEY)
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    residuals_df = filter_evaluable_forecasts(forecasts_df).withColumns(
        {
            "low": F.min("residual").over(series_window),
            "high": F.max("residual").over(series_window),
        }
    )
    bin_idx = F.when(
        value_range > 0,
        F.least(
            F.floor(n_bins * (F.col("residual") - low) / value_range), F.lit(n_bins - 1)
        ),
    )
    counts_df = residuals_df.groupBy(
        *SERIES_KEY, "low", "high", bin_idx.otherwise(0).cast("int").alias("bin")
    ).count()
    histogram_df = counts_df.groupBy(*SERIES_KEY, "low", "high").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
    )
    all_bins = F.explode(
        F.sequence(F.lit(0), F.when(value_range > 0, n_bins - 1).otherwise(0))
    )
    return histogram_df.withColumn("bin", all_bins).select(
        *SERIES_KEY,
        "bin",
        (low + F.col("bin") * value_range / n_bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * value_range / n_bins).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n_rows"),
    )


def compute_scatter_ranges(forecasts_df: DataFrame) -> DataFrame:
    """Compute the MAE and the axis range covering all predictions and actuals, per ticker and horizon."""
    return forecasts_df.groupBy(*SERIES_KEY).agg(
        F.min(F.least("pred", "actual")).alias("axis_min"),
        F.max(F.greatest("pred", "actual")).alias("axis_max"),
        F.count(_residual()).alias("n_points"),
        mae().alias("mae"),
    )


def summarize_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return each ticker's latest forecast and forecast count per horizon, plus its short-horizon R2."""
    aggs = []
    for horizon in ("short", "long"):
        forecast_date = F.when(F.col("horizon") == horizon, F.col("date"))
        aggs += [
            F.max(forecast_date).alias(f"{horizon}_date"),
            F.max_by("pred", forecast_date).alias(f"{horizon}_pred"),
            F.count(forecast_date).alias(f"{horizon}_rows"),
        ]
    return (
        _mask_non_short_actuals(forecasts_df)
        .groupBy("ticker")
        .agg(*aggs, r2().alias("short_r2"))
    )


def score_performance(forecasts_df: DataFrame) -> DataFrame:
    """Convert each ticker's short-horizon R2 to a performance score and level. A null R2 scores 0."""
    r2_df = (
        _mask_non_short_actuals(forecasts_df)
        .groupBy("ticker")
        .agg(F.count(_residual()).alias("n_rows"), r2().alias("r2"))
    )
    return r2_df.withColumns(
        {
            "performance_score": F.coalesce(performance_score(F.col("r2")), F.lit(0.0)),
            "performance_level": performance_level(F.col("r2")),
        }
    )


def score_monthly_performance(forecasts_df: DataFrame) -> DataFrame:
    """Compute error metrics and a score per ticker, horizon and month, along with the previous calendar month's score."""
    monthly_groups = filter_evaluable_forecasts(forecasts_df).groupBy(
        *SERIES_KEY, F.trunc("date", "month").alias("month")
    )
    metrics_df = monthly_groups.agg(F.count("*").alias("n_rows"), *error_metrics())
    metrics_df = metrics_df.withColumn(
        "performance_score", performance_score(F.col("r2"))
    )
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    return metrics_df.withColumn(
        "previous_score",
        F.when(is_consecutive, F.lag("performance_score").over(month_window)),
    )


def resolve_actuals(
    forecasts_df: DataFrame,
    bars_df: DataFrame,
    short_horizon: Horizon,
    long_horizon: Horizon,
) -> DataFrame:
    """Join forecasts to realized returns from the clean daily bars; ``status`` is 'settled', 'pending' or 'no_bar'."""

    def build_actual(horizon: Horizon) -> Column:
        return F.struct(
            forward_date(horizon.days).alias("date"),
            forward_return(horizon.days).alias("value"),
        )

    actuals_df = bars_df.select(
        *DAILY_KEY,
        build_actual(short_horizon).alias("short"),
        build_actual(long_horizon).alias("long"),
    )
    actual = F.when(F.col("horizon") == short_horizon.name, F.col("short")).otherwise(
        F.col("long")
    )
    status = (
        F.when(actual.isNull(), "no_bar")
        .when(actual["date"].isNull(), "pending")
        .otherwise("settled")
    )
    return forecasts_df.join(actuals_df, list(DAILY_KEY), "left").select(
        *SERIES_KEY,
        "date",
        status.alias("status"),
        actual["date"].alias("target_date"),
        "pred",
        actual["value"].alias("realized"),
        (F.col("pred") - actual["value"]).alias("residual"),
    )


def compute_version_errors(log_df: DataFrame) -> DataFrame:
    """Compute error metrics per model version over all evaluable rows, including duplicates. Supports streaming input."""
    evaluable_df = filter_evaluable_forecasts(
        log_df.where(F.col("version_id").isNotNull())
    )
    return evaluable_df.groupBy("version_id").agg(
        F.count("*").alias("n_rows"), *error_metrics()
    )


def _residual() -> Column:
    return F.col("pred") - F.col("actual")


def _mask_non_short_actuals(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.withColumn(
        "actual", F.when(F.col("horizon") == "short", F.col("actual"))
    )
