"""Forecast error metrics as aggregate expressions, so they can be computed in one pass for any grouping.

Rows with a null prediction or a null actual value are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numbers import clip


def mae(pred: str = "pred", actual: str = "actual") -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(_error(pred, actual)))


def rmse(pred: str = "pred", actual: str = "actual") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mse(pred, actual))


def r2(pred: str = "pred", actual: str = "actual") -> Column:
    """Return the coefficient of determination, or null if all actual values are equal.

    Equality is checked with min and max, since merging partial variances can leave a rounding error above zero.
    """
    y_true = F.when(F.col(pred).isNotNull(), F.col(actual))
    return F.when(
        F.min(y_true) < F.max(y_true),
        1 - F.try_divide(_mse(pred, actual), F.var_pop(y_true)),
    )


def error_metrics(
    pred: str = "pred", actual: str = "actual", prefix: str = ""
) -> list[Column]:
    """Return all three metrics, aliased as ``<prefix>mae``, ``<prefix>rmse`` and ``<prefix>r2``."""
    return [
        metric(pred, actual).alias(prefix + metric.__name__)
        for metric in (mae, rmse, r2)
    ]


def performance_score(r2_value: Column) -> Column:
    """Rescale R2 from [-1, 1] to [0, 100], clipping values outside that range."""
    return clip((r2_value + 1) * 50, 0.0, 100.0)


def performance_level(r2_value: Column) -> Column:
    """Classify R2 as excellent, good or poor. Return null if R2 is null."""
    return (
        F.when(r2_value > 0.3, "excellent")
        .when(r2_value > 0, "good")
        .when(r2_value <= 0, "poor")
    )


def _error(pred: str, actual: str) -> Column:
    return F.col(pred) - F.col(actual)


def _mse(pred: str, actual: str) -> Column:
    return F.avg(_error(pred, actual) * _error(pred, actual))
