"""Per-ticker models: one bagged tree ensemble for each ticker and horizon.

Spark ML fits one model at a time across the cluster, which would require separate jobs for every ticker.
This module distributes the tickers across the cluster instead and fits each small forest within a task; a
ticker has at most one row per day, so group size is bounded. Each model is stored as a table row, so it can
be saved, queried and joined like any other data.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.catalog import TICKER_MODELS
from candlemill.operators.keys import repartition_by_key
from candlemill.settings import TrainingSettings

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_KEY = ["ticker", "horizon"]
SCORE_SCHEMA = "ticker string, horizon string, date date, train_rows bigint, pred double, actual double"
BINS = 32


def fit_ticker_models(
    train_df: DataFrame, features: Sequence[str], training: TrainingSettings
) -> DataFrame:
    """Fit a model for each ticker and horizon in the training data, returning one row per model."""
    features = list(features)
    trees = training.trees
    seed = training.random_state
    depth = training.max_depth
    min_leaf_rows = training.ticker_min_leaf_rows

    def fit_group(key, group_pdf):
        group_pdf = group_pdf.sort_values("date")
        inputs = group_pdf[features].to_numpy(float)
        targets = group_pdf["target"].to_numpy()
        forest = fit_bagged_trees(inputs, targets, trees, depth, min_leaf_rows, seed)
        return pd.DataFrame(
            [
                dict(
                    zip(MODEL_KEY, key),
                    train_rows=len(group_pdf),
                    features=features,
                    **forest,
                )
            ]
        )

    examples_df = train_df.select(
        *MODEL_KEY, F.unix_date("date").alias("date"), *features, "target"
    )
    return _group_by_model(examples_df).applyInPandas(fit_group, TICKER_MODELS.schema)


def score_with_ticker_models(matrix_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each row of a model matrix with its ticker's model. Rows without a model are dropped."""

    def score_group(group_pdf, model_pdf):
        if group_pdf.empty or model_pdf.empty:
            return pd.DataFrame()
        model = model_pdf.iloc[0]
        pred = predict_forest(model, group_pdf[list(model["features"])].to_numpy(float))
        return group_pdf[[*MODEL_KEY, "date"]].assign(
            train_rows=model["train_rows"], pred=pred, actual=group_pdf["target"]
        )

    return (
        _group_by_model(matrix_df)
        .cogroup(_group_by_model(models_df))
        .applyInPandas(score_group, SCORE_SCHEMA)
    )


def fit_bagged_trees(
    inputs: np.ndarray,
    targets: np.ndarray,
    trees: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> dict:
    """Fit all bagged trees together, level by level, using feature quantiles as candidate splits.

    Node ``n`` has children ``2n`` and ``2n + 1`` in the next level. A node that cannot be split
    gets an infinite threshold, which sends all its rows left.
    """
    bin_edges = np.quantile(inputs, np.arange(1, BINS) / BINS, axis=0).T
    bootstrap_samples = np.random.default_rng(seed).integers(
        len(targets), size=(trees, len(targets))
    )
    sample_counts = np.stack(
        [np.bincount(sample, minlength=len(targets)) for sample in bootstrap_samples]
    )
    node_idx, row_idx = np.nonzero(sample_counts)
    weights = sample_counts[node_idx, row_idx].astype(float)
    weighted_targets = weights * targets[row_idx]
    bins = [
        np.searchsorted(edges, values)[row_idx]
        for edges, values in zip(bin_edges, inputs.T)
    ]

    split_features, thresholds = [], []
    for level in range(depth):
        feature, edge, can_split = _find_best_splits(
            node_idx, trees << level, bins, weights, weighted_targets, min_leaf_rows
        )
        threshold = np.where(can_split, bin_edges[feature, edge], np.inf)
        node_idx = 2 * node_idx + (
            inputs[row_idx, feature[node_idx]] > threshold[node_idx]
        )
        split_features.append(feature)
        thresholds.append(threshold)

    leaf_counts, leaf_sums = (
        np.bincount(node_idx, values, trees << depth)
        for values in (weights, weighted_targets)
    )
    return {
        "depth": depth,
        "split_feature": np.concatenate(split_features).astype(np.int32),
        "threshold": np.concatenate(thresholds),
        "leaf_value": leaf_sums / np.maximum(leaf_counts, 1),
    }


def predict_forest(forest: Mapping, inputs: np.ndarray) -> np.ndarray:
    """Predict each input row by averaging its leaf values across all trees."""
    trees = len(forest["leaf_value"]) >> forest["depth"]
    node_idx = np.tile(np.arange(trees), (len(inputs), 1))
    for level in range(forest["depth"]):
        flat_idx = node_idx + trees * (2**level - 1)
        values = np.take_along_axis(inputs, forest["split_feature"][flat_idx], axis=1)
        node_idx = 2 * node_idx + (values > forest["threshold"][flat_idx])
    return forest["leaf_value"][node_idx].mean(axis=1)


def _find_best_splits(
    node_idx: np.ndarray,
    n_nodes: int,
    bins: Sequence[np.ndarray],
    weights: np.ndarray,
    weighted_targets: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per node, the feature and bin edge indices that minimize squared error, and whether a valid split exists."""
    node_offset, gains = node_idx * BINS, []
    for feature_bins in bins:
        histogram_idx = node_offset + feature_bins
        left_count, left_sum = (
            np.bincount(histogram_idx, values, n_nodes * BINS)
            .reshape(n_nodes, BINS)
            .cumsum(axis=1)
            for values in (weights, weighted_targets)
        )
        right_count = left_count[:, -1:] - left_count
        right_sum = left_sum[:, -1:] - left_sum
        gain = left_sum**2 / np.maximum(left_count, 1) + right_sum**2 / np.maximum(
            right_count, 1
        )
        gains.append(
            np.where(np.minimum(left_count, right_count) >= min_leaf_rows, gain, -1.0)[
                :, :-1
            ]
        )
    candidate_gains = np.hstack(gains)
    return (
        *np.divmod(candidate_gains.argmax(axis=1), BINS - 1),
        candidate_gains.max(axis=1) >= 0,
    )


def _group_by_model(df: DataFrame) -> GroupedData:
    return repartition_by_key(df, MODEL_KEY).groupBy(*MODEL_KEY)
