"""Evaluation reports for a scored model matrix (with ``target``, ``pred`` and ``baseline``), and serving forecasts."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.metrics import error_metrics
from candlemill.functions.numbers import clip
from candlemill.models.forecaster import Forecaster, with_forecast
from candlemill.operators.datasets import training_row_count
from candlemill.operators.frames import full_outer_join_all
from candlemill.settings import Horizon


def compute_errors_by_group(
    scored_df: DataFrame, *group_cols: str, prefix: str = ""
) -> DataFrame:
    """Compute ``n_rows`` and the model and baseline error metrics for each group."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        *error_metrics("pred", "target", prefix),
        *error_metrics("baseline", "target", "baseline_"),
    )


def compute_errors_by_split(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics for the train and test splits. Both are included even if empty."""
    splits = scored_df.sparkSession.sql("VALUES ('train'), ('test') AS splits(split)")
    return full_outer_join_all(
        [compute_errors_by_group(scored_df, "split"), splits], ["split"]
    ).fillna({"n_rows": 0})


def evaluate_tickers(dataset_sizes: DataFrame, scored_test_df: DataFrame) -> DataFrame:
    """Add test error metrics to ``dataset_sizes`` per ticker and horizon; they are null if there are no test rows."""
    errors = compute_errors_by_group(
        scored_test_df, "ticker", "horizon", prefix="model_"
    ).withColumnRenamed("n_rows", "rows_test")
    joined_df = full_outer_join_all(
        [dataset_sizes, errors], ["ticker", "horizon"]
    ).fillna({"rows_test": 0})
    return joined_df.withColumn("model_present", F.col("model_mae").isNotNull())


def get_first_test_rows(
    matrix: DataFrame, n_rows: int, train_fraction: Fraction
) -> DataFrame:
    """Return the earliest ``n_rows`` test rows per ticker and horizon, numbered by ``sample_no``.

    A sort is only needed when the matrix has no ``row_no`` column.
    """
    if "row_no" in matrix.columns:
        sample_no = (F.col("row_no") - training_row_count(train_fraction)).cast("int")
    else:
        sample_no = F.row_number().over(
            Window.partitionBy("ticker", "horizon").orderBy("date")
        )
    test_df = matrix.where(F.col("split") == "test").withColumn("sample_no", sample_no)
    return test_df.where(F.col("sample_no") <= n_rows)


def compute_serving_forecasts(
    df: DataFrame, horizon: Horizon, forecaster: Forecaster | None, today: date
) -> DataFrame:
    """Predict the clipped return and future close for each feature row. Rows are unscored if there is no model."""
    pred_return = clip(F.col("pred"), -horizon.max_abs_return, horizon.max_abs_return)
    return with_forecast(df, forecaster).select(
        "ticker",
        F.lit(horizon.label).alias("horizon"),
        F.col("date").alias("feature_date"),
        F.lit(today + timedelta(days=horizon.days)).alias("predict_date"),
        "close",
        F.col("pred").isNotNull().alias("scored"),
        pred_return.alias("pred_return"),
        (100 * pred_return).alias("pct_return"),
        (F.col("close") * (1 + pred_return)).alias("est_future_close"),
    )
