"""Walk-forward validation of a linear model, refitted each week on all data known before that week.

The sufficient statistics of a least-squares fit are additive, so all weekly fits need only two passes over
the data: one to aggregate the statistics by week, and one to score with each week's weights. The intermediate
result is one small row per calendar week, regardless of the number of tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.metrics import mae, rmse
from candlemill.models.linear import (
    linear_forecast,
    solve_least_squares,
    cross_product_sums,
)
from candlemill.operators.datasets import naive_forecast
from candlemill.operators.frames import create_literal_df

_FIRST_SUNDAY = 3  # 1970-01-04, in days since the epoch
_FIT_TYPES = {"week": "int", "train_rows": "bigint", "weights": "array<double>"}


def walk_forward_errors(
    matrix_df: DataFrame, features: Sequence[str], min_train_rows: int
) -> DataFrame:
    """Compute out-of-sample errors per week (starting Sunday). ``matrix_df`` needs ``target_date`` and is scanned twice."""
    models_df = F.broadcast(_fit_weekly_models(matrix_df, features, min_train_rows))
    scored_df = (
        matrix_df.withColumn("week", _week_index("date"))
        .join(models_df, "week")
        .withColumns(
            {
                "pred": linear_forecast(F.col("weights"), features),
                "baseline": naive_forecast(matrix_df),
            }
        )
    )
    week_start = F.date_from_unix_date(F.col("week") * 7 + _FIRST_SUNDAY)
    return scored_df.groupBy(week_start.alias("week_start"), "train_rows").agg(
        F.count("*").alias("test_rows"),
        mae("pred", "target").alias("mae"),
        rmse("pred", "target").alias("rmse"),
        mae("baseline", "target").alias("baseline_mae"),
    )


def _fit_weekly_models(
    matrix_df: DataFrame, features: Sequence[str], min_train_rows: int
) -> DataFrame:
    sums_by_target_week = dict(
        matrix_df.groupBy(_week_index("target_date"))
        .agg(cross_product_sums(features))
        .collect()
    )
    models, running_sums = [], 0.0
    for week in range(
        min(sums_by_target_week, default=0), max(sums_by_target_week, default=0)
    ):
        if week in sums_by_target_week:
            running_sums = np.add(running_sums, sums_by_target_week[week])
            weights = solve_least_squares(running_sums, len(features))
        if running_sums[0] >= min_train_rows:
            models.append(
                {
                    "week": week + 1,
                    "train_rows": int(running_sums[0]),
                    "weights": weights,
                }
            )
    return create_literal_df(matrix_df.sparkSession, _FIT_TYPES, models)


def _week_index(date_col: str) -> Column:
    return F.floor((F.unix_date(date_col) - _FIRST_SUNDAY) / 7).cast("int")
