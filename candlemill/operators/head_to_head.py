"""Compare each model version with the previous one on shared days, as errors from different days are not comparable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.metrics import error_metrics
from candlemill.functions.times import to_utc_date
from candlemill.operators.forecast_log import SERIES_KEY
from candlemill.operators.keys import last_per_key
from candlemill.operators.promotion import outperforms_champion
from candlemill.settings import ValidationSettings


def compare_with_previous_version(
    versions: DataFrame, forecast_log: DataFrame, settings: ValidationSettings
) -> DataFrame:
    """Score both versions against the newer one's actuals and flag whether it ``improved`` by the configured thresholds.

    The log is deduplicated to the latest row per version and date, which limits each version to one row per day.
    """
    version_pairs = with_previous_version(versions).where(
        F.col("previous_id").isNotNull()
    )
    versioned_log = forecast_log.where(F.col("version_id").isNotNull()).select(
        "version_id", "date", "pred", "actual", "log_seq"
    )
    forecasts = last_per_key(versioned_log, ["version_id", "date"], "log_seq").where(
        F.col("pred").isNotNull()
    )
    previous_forecasts = forecasts.select(
        F.col("version_id").alias("previous_id"),
        "date",
        F.col("pred").alias("previous_pred"),
    )
    with_actuals = forecasts.where(F.col("actual").isNotNull())
    paired_forecasts = with_actuals.join(version_pairs, "version_id").join(
        previous_forecasts, ["previous_id", "date"]
    )

    has_lower_error = F.abs(F.col("pred") - F.col("actual")) < F.abs(
        F.col("previous_pred") - F.col("actual")
    )
    metrics = paired_forecasts.groupBy("version_id").agg(
        F.count("*").alias("shared_days"),
        F.count_if(has_lower_error).alias("days_better"),
        *error_metrics(),
        *error_metrics("previous_pred", prefix="previous_"),
    )
    previous_metrics = F.struct(
        F.col("previous_mae").alias("mae"), F.col("previous_r2").alias("r2")
    )
    improved = F.when(
        F.col("r2").isNotNull(),
        outperforms_champion(F.struct("mae", "r2"), previous_metrics, settings),
    )
    comparison = version_pairs.join(metrics, "version_id", "left").fillna(
        0, ["shared_days", "days_better"]
    )
    return comparison.withColumn("improved", improved)


def with_previous_version(versions: DataFrame) -> DataFrame:
    """Return each version with the ``previous_id`` in its series.

    Each window partition holds either a single day of a series or one row per day.
    """
    order_cols = ["trained_at", "version_id"]
    with_day = versions.withColumn("day", to_utc_date("trained_at"))
    series_days = with_day.groupBy(*SERIES_KEY, "day").agg(
        F.max(F.struct(*order_cols))["version_id"].alias("last_id")
    )
    series_days = series_days.withColumn(
        "last_id", F.lag("last_id").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    )
    same_day_previous_id = F.lag("version_id").over(
        Window.partitionBy(*SERIES_KEY, "day").orderBy(*order_cols)
    )
    previous_id = F.coalesce(same_day_previous_id, "last_id").alias("previous_id")
    return with_day.join(series_days, [*SERIES_KEY, "day"]).select(
        "version_id", *SERIES_KEY, previous_id
    )
