"""Ordinary least squares from cross-product sums.

These sums are sufficient statistics for the fit, and one aggregation computes them for any number of groups. All
horizons, or all weeks of a backtest, are therefore fitted in a single pass, and forecasts are plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose ``weights`` hold the intercept followed by one coefficient per feature."""

    weights: Sequence[float]


def cross_product_sums(features: Sequence[str]) -> Column:
    """Aggregate the sums of pairwise products of ``(1, features..., target)``. The first element is the row count."""
    columns = ["1D", *[f"double(`{name}`)" for name in [*features, "target"]]]
    sums = [
        f"sum({columns[left]} * {columns[right]})"
        for left, right in zip(*np.triu_indices(len(columns)))
    ]
    return F.expr(f"array({', '.join(sums)})")


def solve_least_squares(sums: Sequence[float], n_features: int) -> list[float]:
    """Solve for the weights that minimise the squared error, given the result of ``cross_product_sums``.

    Features are standardised first, because volumes and returns differ by ten orders of magnitude. Constant
    features get zero weight, and features that are collinear to one part in a million share their weight.
    """
    upper = np.zeros((n_features + 2, n_features + 2))
    upper[np.triu_indices_from(upper)] = np.divide(sums, sums[0])
    moments = upper + np.triu(upper, 1).T
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variance = np.diag(covariance)[:-1]
    has_variance = variance > _EPSILON * np.diag(moments)[1:-1]
    scale = has_variance / np.sqrt(np.where(has_variance, variance, 1.0))
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    coefficients = scale * (
        np.linalg.pinv(correlation, _EPSILON, hermitian=True)
        @ (scale * covariance[:-1, -1])
    )
    return [float(means[-1] - coefficients @ means[:-1]), *coefficients.tolist()]


def linear_forecast(weights: Column, features: Sequence[str]) -> Column:
    """Return the linear prediction for an array column of weights, or null if any feature is null."""
    return sum(
        (weights[index] * F.col(name) for index, name in enumerate(features, start=1)),
        weights[0],
    )
