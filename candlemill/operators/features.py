"""Rolling features of closing prices. Inputs are clean bars; lags and windows count bars, not days.

All windows over a series share the same partitioning and ordering, so any number of features costs one shuffle
and one sort. A daily series has one bar per date, so a ticker's partition stays bounded however large
the table grows. Intraday series have no such bound and are handled by ``long_series``.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY
from candlemill.functions.numbers import ratio, relative_change
from candlemill.operators.keys import latest_n_per_group
from candlemill.operators.long_series import apply_intraday_windows
from candlemill.settings import FeatureSettings

_MAX_DIRECT_FRAME_ROWS = 32


def daily_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def expanding_window() -> WindowSpec:
    """Return a window over a ticker's bars up to and including the current row."""
    return daily_window().rowsBetween(Window.unboundedPreceding, 0)


def unbounded_window() -> WindowSpec:
    """Return a window over all of a ticker's bars that shares its sort with ``daily_window``."""
    return daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def moving_average(period: int, window: WindowSpec) -> Column:
    """Compute the mean of the last ``period`` closes, or of all available closes if there are fewer."""
    return _rolling_sum("close", period, window) / F.least(
        F.row_number().over(window), F.lit(period)
    )


def momentum(period: int, window: WindowSpec) -> Column:
    """Compute the return over the last ``period`` bars."""
    return relative_change(F.col("close"), F.lag("close", period).over(window))


def volatility(period: int, window: WindowSpec) -> Column:
    """Compute the rolling population standard deviation of ``log_return``, requiring ``period // 2`` non-null values."""
    frame = window.rowsBetween(1 - period, 0)
    return F.when(
        F.count("log_return").over(frame) >= period // 2,
        F.stddev_pop("log_return").over(frame),
    )


def with_returns(bars_df: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``return`` and ``log_return`` relative to the previous close in ``window`` (default: ``daily_window``)."""
    price_ratio = ratio(F.col("close"), F.col("previous_close"))
    lagged_df = bars_df.withColumn(
        "previous_close", F.lag("close").over(window or daily_window())
    )
    return lagged_df.withColumns(
        {"return": price_ratio - 1, "log_return": F.ln(price_ratio)}
    ).drop("previous_close")


def with_features(
    bars_df: DataFrame, settings: FeatureSettings, window: WindowSpec | None = None
) -> DataFrame:
    """Add returns, moving averages, momentum and volatility over ``window`` (default: ``daily_window``)."""
    window = window or daily_window()
    indicators = [
        *[moving_average(period, window) for period in settings.sma_periods],
        momentum(settings.momentum_period, window),
        volatility(settings.volatility_period, window),
    ]
    return with_returns(bars_df, window).withColumns(
        dict(zip(settings.indicator_columns, indicators))
    )


def with_return_lags(features_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Add ``return_lag<n>``, the daily return ``n`` bars earlier."""
    return features_df.withColumns(
        {f"return_lag{lag}": F.lag("return", lag).over(daily_window()) for lag in lags}
    )


def compute_volatilities(bars_df: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute each daily bar's log return and its rolling volatility for each period."""
    returns_df = with_returns(bars_df).select(*DAILY_KEY, "log_return")
    return returns_df.withColumns(
        {f"vol_{period}": volatility(period, daily_window()) for period in periods}
    )


def with_intraday_features(bars_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Apply ``with_features`` per ticker and interval, supporting series of any length."""
    return apply_intraday_windows(
        bars_df,
        settings.lookback,
        lambda df, window: with_features(df, settings, window),
    )


def get_model_input_history(bars_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return the latest daily bars needed to compute each ticker's current model inputs, ranked by ``recency``."""
    return latest_n_per_group(
        bars_df, ["ticker"], ["date"], settings.model_lookback + 1
    )


def get_latest_model_inputs(
    history_df: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute model inputs from ``get_model_input_history`` output and return the latest row for each ticker."""
    features_df = with_return_lags(
        with_features(history_df, settings), settings.lag_periods
    )
    return features_df.where(F.col("recency") == 1)


def _rolling_sum(col_name: str, period: int, window: WindowSpec) -> Column:
    """Compute a rolling sum, splitting long frames into blocks because Spark re-aggregates a sliding frame for every row."""

    def sum_last_n(n_rows: int) -> Column:
        return F.sum(col_name).over(window.rowsBetween(1 - n_rows, 0))

    if period <= _MAX_DIRECT_FRAME_ROWS:
        return sum_last_n(period)
    step = math.isqrt(2 * period)
    block_sums = [
        F.lag(sum_last_n(min(step, period - offset)), offset, 0.0).over(window)
        for offset in range(0, period, step)
    ]
    return reduce(operator.add, block_sums)
