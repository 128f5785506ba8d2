"""Distributed training and scoring of one model for all tickers: a Spark ML random forest or a linear alternative."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY
from candlemill.errors import NotEnoughDataError
from candlemill.models.linear import (
    LinearModel,
    linear_forecast,
    solve_least_squares,
    cross_product_sums,
)
from candlemill.operators.datasets import all_not_null, naive_forecast
from candlemill.operators.frames import require_columns, union_all
from candlemill.settings import Horizon, TrainingSettings

# Fitting a forest uses about half a kilobyte of memory per training row.
TRAINING_ROWS_PER_TASK = 200_000
# Each row updates the histograms of every tree in a pass. Fewer nodes per pass keep the histograms in the CPU cache.
HISTOGRAM_MB_PER_PASS = 2

_FIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Forecaster:
    """A fitted model with its ordered feature names and training set size."""

    model: RandomForestRegressionModel | LinearModel
    features: Sequence[str]
    train_rows: int
    train_tickers: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add the forecast as ``pred``, which is null for rows with a null feature."""
        require_columns(df, self.features, "the rows to score")
        if isinstance(self.model, LinearModel):
            return df.withColumn(
                "pred", linear_forecast(F.lit(list(self.model.weights)), self.features)
            )
        feature_vector = _as_vector(
            [F.coalesce(name, F.lit(0)) for name in self.features]
        )
        scored_df = self.model.transform(df.withColumn("features", feature_vector))
        return scored_df.select(
            *df.columns,
            F.when(all_not_null(self.features), F.col("prediction")).alias("pred"),
        )

    def ranked_importances(self) -> list[tuple[str, float]]:
        """Return a forest's feature importances (share of squared-error reduction), descending with ties by name."""
        importances = zip(
            self.features, self.model.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))


def fit_forest(
    df: DataFrame, features: Sequence[str], settings: TrainingSettings
) -> Forecaster:
    """Fit a bagged forest to ``target`` on all rows, considering every feature at every split.

    ``df`` is scanned twice and should be backed by files. Fits from multiple threads run one at a time: each caches
    its bagged rows on the executors for all its passes, so concurrent fits would evict each other's rows to disk.
    """
    require_columns(df, [*features, "target"], "the training rows")
    n_rows, n_tickers = df.agg(F.count("*"), F.count_distinct("ticker")).first()
    if not n_rows:
        raise NotEnoughDataError("No ticker has enough rows to train on")
    forest = RandomForestRegressor(
        labelCol="target",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="all",
        seed=settings.random_state,
        maxMemoryInMB=HISTOGRAM_MB_PER_PASS,
    )
    train_df = _repartition_for_bagging(df, n_rows).select(
        _as_vector(features).alias("features"), "target"
    )
    with _FIT_LOCK:
        return Forecaster(forest.fit(train_df), list(features), n_rows, n_tickers)


def fit_linear_models(df: DataFrame, features: Sequence[str]) -> dict[str, Forecaster]:
    """Fit one least-squares model per horizon in ``df``, keyed by horizon name."""
    require_columns(df, [*features, "target"], "the training rows")
    n_tickers = dict(df.groupBy("horizon").agg(F.count_distinct("ticker")).collect())
    models = {}
    for horizon, sums in (
        df.groupBy("horizon").agg(cross_product_sums(features)).collect()
    ):
        model = LinearModel(solve_least_squares(sums, len(features)))
        models[horizon] = Forecaster(
            model, list(features), int(sums[0]), n_tickers[horizon]
        )
    return models


def filter_eligible_rows(matrix: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the rows for ``horizon`` whose ticker meets its minimum history length."""
    return matrix.where(
        (F.col("horizon") == horizon.name) & (F.col("ticker_rows") >= horizon.min_rows)
    )


def with_forecast(df: DataFrame, forecaster: Forecaster | None) -> DataFrame:
    """Add ``pred``, which is null for all rows if there is no model."""
    return (
        forecaster.score(df)
        if forecaster
        else df.withColumn("pred", F.lit(None).cast("double"))
    )


def score_matrix(
    matrix: DataFrame, forecasters: Mapping[Horizon, Forecaster | None]
) -> DataFrame:
    """Score the rows of each given horizon with its own model, adding ``pred`` and the naive ``baseline``.

    ``pred`` is null where the horizon has no model or the ticker has insufficient history.
    """
    horizon_dfs = []
    for horizon, forecaster in forecasters.items():
        scored_df = with_forecast(
            matrix.where(F.col("horizon") == horizon.name), forecaster
        )
        horizon_dfs.append(
            scored_df.withColumn(
                "pred", F.when(F.col("ticker_rows") >= horizon.min_rows, F.col("pred"))
            )
        )
    return union_all(horizon_dfs).withColumn("baseline", naive_forecast(matrix))


def _as_vector(columns: Sequence[str | Column]) -> Column:
    return array_to_vector(F.array(*columns).cast("array<double>"))


def _repartition_for_bagging(df: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort deterministically. Bootstrap sampling depends on row position, so this lets a rerun,
    or a task retried after executor loss, draw the same samples.
    """
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / TRAINING_ROWS_PER_TASK),
    )
    return df.repartition(n_partitions, *DAILY_KEY).sortWithinPartitions(
        "date", "ticker"
    )
