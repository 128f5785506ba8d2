"""Build supervised datasets from the feature table and split them chronologically into training and test sets."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY
from candlemill.functions.numbers import relative_change
from candlemill.operators.features import (
    daily_window,
    expanding_window,
    unbounded_window,
    with_return_lags,
)
from candlemill.operators.frames import require_columns, full_outer_join_all, union_all
from candlemill.settings import FeatureSettings, Horizon, Settings


def forward_return(days: int) -> Column:
    """Compute the return from a bar's close to the close ``days`` bars later."""
    return relative_change(F.lead("close", days).over(daily_window()), F.col("close"))


def forward_date(days: int) -> Column:
    """Return the date ``days`` bars later, when the target becomes known."""
    return F.lead("date", days).over(daily_window())


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true when all the given columns are non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def with_targets(
    features_df: DataFrame, settings: FeatureSettings, horizons: Sequence[Horizon]
) -> DataFrame:
    """Add lagged returns and a target column for each horizon. Unknown targets are null."""
    require_columns(
        features_df,
        ["close", "return", *settings.indicator_columns, "volume"],
        "the feature table",
    )
    targets = {horizon.target: forward_return(horizon.days) for horizon in horizons}
    return with_return_lags(features_df, settings.lag_periods).withColumns(targets)


def build_dataset(
    features_df: DataFrame, settings: FeatureSettings, horizon: Horizon
) -> DataFrame:
    """Return the rows with a known target, along with their model inputs. Only the target uses future data."""
    labelled_df = with_targets(features_df, settings, [horizon]).where(
        F.col(horizon.target).isNotNull()
    )
    return labelled_df.select(
        *DAILY_KEY, "close", "return", horizon.target, *settings.model_columns
    )


def build_model_matrix(
    labelled_df: DataFrame, settings: Settings, horizons: Sequence[Horizon]
) -> DataFrame:
    """Build one row per horizon and complete labelled row, with its ``target``, row number and split.

    ``row_no`` numbers a ticker's rows by date, from 1 to ``ticker_rows``. ``split`` is 'train' for the earliest
    ``train_share`` and 'test' for the rest. All horizons are numbered in one pass, before the rows are exploded.
    """
    complete_df = labelled_df.where(all_not_null(settings.features.model_columns))
    horizon_structs = [
        F.struct(
            F.lit(horizon.name).alias("horizon"),
            *[
                expr.alias(name)
                for name, expr in _target_and_position_columns(horizon).items()
            ],
        )
        for horizon in horizons
    ]
    target_cols = {horizon.target for horizon in horizons}
    base_cols = [name for name in labelled_df.columns if name not in target_cols]
    nested_df = complete_df.withColumn("places", F.array(*horizon_structs))
    # Spark loses the output ordering after a generator, so skip the explode for a single horizon.
    horizon_struct = F.explode("places") if len(horizons) > 1 else F.col("places")[0]
    return _with_split(
        nested_df.withColumn("place", horizon_struct).select(*base_cols, "place.*"),
        settings.training.train_share,
    )


def build_wide_matrix(
    labelled_df: DataFrame, settings: Settings, horizons: Sequence[Horizon]
) -> DataFrame:
    """Build the model matrix in wide format, with columns per horizon, so each bar's features are stored only once."""
    feature_cols = settings.features.model_columns
    horizon_cols = [
        expr.alias(f"{h.name}_{name}")
        for h in horizons
        for name, expr in _target_and_position_columns(h).items()
    ]
    return labelled_df.where(all_not_null(feature_cols)).select(
        *DAILY_KEY, *feature_cols, *horizon_cols
    )


def unpivot_wide_matrix(
    wide_df: DataFrame, settings: Settings, horizons: Sequence[Horizon]
) -> DataFrame:
    """Unpivot ``build_wide_matrix`` output into a model matrix. Filtering on ``horizon`` prunes the plan to one scan."""

    def select_horizon(horizon: Horizon) -> DataFrame:
        horizon_cols = [
            F.col(f"{horizon.name}_{name}").alias(name)
            for name in _target_and_position_columns(horizon)
        ]
        return wide_df.select(
            F.lit(horizon.name).alias("horizon"),
            *DAILY_KEY,
            *settings.features.model_columns,
            *horizon_cols,
        )

    return _with_split(
        union_all(map(select_horizon, horizons)), settings.training.train_share
    )


def filter_complete_rows(
    labelled_df: DataFrame, settings: FeatureSettings, horizon: Horizon
) -> DataFrame:
    """Return a horizon's rows with non-null features and target, without assigning row numbers or splits."""
    complete_df = labelled_df.where(
        all_not_null([*settings.model_columns, horizon.target])
    )
    target = F.col(horizon.target).alias("target")
    return complete_df.select(
        F.lit(horizon.name).alias("horizon"),
        *DAILY_KEY,
        *settings.model_columns,
        target,
    )


def training_row_count(train_fraction: Fraction) -> Column:
    """Compute the number of training rows in a series from its ``ticker_rows``."""
    return F.expr(
        f"ticker_rows * {train_fraction.numerator} div {train_fraction.denominator}"
    ).cast("int")


def compute_split_dates(
    df: DataFrame, series_key: Sequence[str], train_fraction: Fraction
) -> DataFrame:
    """Compute ``ticker_rows`` and the ``test_start`` date for each series of complete rows. Only the dates are shuffled.

    ``is_ambiguous`` flags a series that cannot be split by date alone: either a date is null,
    or both the training and test sets have a row on ``test_start``.
    """
    dates = F.sort_array(F.collect_list("date")).alias("dates")
    train_rows = training_row_count(train_fraction)
    train_end = F.get("dates", train_rows - 1)
    test_start = F.get("dates", train_rows)
    is_ambiguous = (F.size("dates") < F.col("ticker_rows")) | train_end.eqNullSafe(
        test_start
    )
    series_df = df.groupBy(*series_key).agg(F.count("*").alias("ticker_rows"), dates)
    return series_df.select(
        *series_key,
        "ticker_rows",
        test_start.alias("test_start"),
        is_ambiguous.alias("is_ambiguous"),
    )


def build_dated_matrix(
    features_df: DataFrame, settings: Settings, horizon: Horizon
) -> DataFrame:
    """Build the model matrix for one horizon, including the ``target_date`` on which each target becomes known."""
    dated_df = features_df.withColumn("target_date", forward_date(horizon.days))
    return build_model_matrix(
        with_targets(dated_df, settings.features, [horizon]), settings, [horizon]
    )


def purge_overlap(
    matrix_df: DataFrame, split_col: str = "split", holdout_split: str = "test"
) -> DataFrame:
    """Relabel 'train' rows as 'purged' if their ``target_date`` is on or after the start of ``holdout_split``."""
    holdout_start = F.min(
        F.when(F.col(split_col) == holdout_split, F.col("date"))
    ).over(unbounded_window())
    overlaps_holdout = (F.col(split_col) == "train") & (
        F.col("target_date") >= holdout_start
    )
    return matrix_df.withColumn(
        split_col, F.when(overlaps_holdout, "purged").otherwise(F.col(split_col))
    )


def with_validation_fold(matrix_df: DataFrame, train_fraction: Fraction) -> DataFrame:
    """Add a ``fold`` column to a dated matrix, subdividing the training period into 'train' and 'validation'."""
    fold = F.when(F.col("split") == "test", "test").when(
        _within_fraction("row_no", "ticker_rows", train_fraction**2), "train"
    )
    return purge_overlap(
        matrix_df.withColumn("fold", fold.otherwise("validation")), "fold", "validation"
    )


def naive_forecast(matrix_df: DataFrame) -> Column:
    """Return the baseline forecast: the previous bar's return for the short horizon, otherwise zero."""
    if "return_lag1" not in matrix_df.columns:
        return F.lit(0.0)
    return F.when(F.col("horizon") == "short", F.col("return_lag1")).otherwise(0.0)


def compute_input_drift(matrix_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Measure drift between the training and test periods per ticker and feature, for a single-horizon matrix.

    ``shift`` is the change in the mean, in training standard deviations. ``outside_share`` is the fraction of test
    values outside the training range, where a forest cannot extrapolate.
    """

    def value_in_split(split: str, name: str) -> Column:
        return F.when(F.col("split") == split, F.col(name).cast("double"))

    def is_out_of_range(name: str) -> Column:
        train_min, train_max = (
            agg_fn(value_in_split("train", name)).over(unbounded_window())
            for agg_fn in (F.min, F.max)
        )
        return ~value_in_split("test", name).between(train_min, train_max)

    def build_drift_struct(name: str) -> Column:
        train = value_in_split("train", name)
        test = value_in_split("test", name)
        shift = F.when(
            F.min(train) < F.max(train),
            F.try_divide(F.avg(test) - F.avg(train), F.stddev_pop(train)),
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(train).alias("train_mean"),
            F.avg(test).alias("test_mean"),
            shift.alias("shift"),
            F.avg(F.col(f"outside_{name}").cast("double")).alias("outside_share"),
        )

    flagged_df = matrix_df.withColumns(
        {f"outside_{name}": is_out_of_range(name) for name in feature_cols}
    )
    drift_df = flagged_df.groupBy("ticker").agg(
        F.array(*map(build_drift_struct, feature_cols)).alias("drifts")
    )
    return drift_df.select("ticker", F.inline("drifts"))


def check_training_readiness(
    raw_daily_df: DataFrame, features_df: DataFrame, settings: Settings
) -> DataFrame:
    """Count each ticker's rows at every stage from raw bars to model matrix, and check the minimum row thresholds."""
    horizons = settings.training.horizons
    is_complete = all_not_null(settings.features.model_columns)
    count_aggs = [
        count_agg
        for horizon in horizons
        for count_agg in (
            F.count(horizon.target).alias(f"{horizon.name}_rows"),
            F.count(F.when(is_complete, F.col(horizon.target))).alias(
                f"{horizon.name}_complete"
            ),
        )
    ]
    coverage_aggs = [
        F.count("*").alias("feature_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    feature_stats_df = (
        with_targets(features_df, settings.features, horizons)
        .groupBy("ticker")
        .agg(*coverage_aggs, *count_aggs)
    )
    raw_counts_df = raw_daily_df.groupBy("ticker").agg(F.count("*").alias("raw_rows"))
    readiness_checks = {
        "features_ok": F.col("feature_rows") >= settings.data.min_rows_required,
        "long_trainable": F.col("long_complete") >= settings.training.long.min_rows,
    }
    return (
        full_outer_join_all([raw_counts_df, feature_stats_df], ["ticker"])
        .fillna(0)
        .withColumns(readiness_checks)
    )


def _target_and_position_columns(horizon: Horizon) -> dict[str, Column]:
    return {
        "target": F.col(horizon.target),
        "row_no": F.count(horizon.target).over(expanding_window()),
        "ticker_rows": F.count(horizon.target).over(unbounded_window()),
    }


def _with_split(df: DataFrame, train_fraction: Fraction) -> DataFrame:
    is_training = _within_fraction("row_no", "ticker_rows", train_fraction)
    return df.where(F.col("target").isNotNull()).withColumn(
        "split", F.when(is_training, "train").otherwise("test")
    )


def _within_fraction(row_number_col: str, total_col: str, fraction: Fraction) -> Column:
    return (
        F.col(row_number_col) * fraction.denominator
        <= F.col(total_col) * fraction.numerator
    )
