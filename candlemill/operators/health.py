"""Per-ticker health checks and alerts for models and features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import clip
from candlemill.functions.times import timestamp_literal
from candlemill.operators.datasets import all_not_null
from candlemill.operators.frames import full_outer_join_all

MAX_MODEL_AGE_DAYS = 7
MAX_FEATURE_AGE_DAYS = 1
UNKNOWN_FEATURE_AGE_DAYS = 999
MIN_QUALITY_SCORE = 50
MIN_PERFORMANCE_SCORE = 20

# The quality score: weight of the completeness percentage, points for fresh data, and points lost per day of age.
COMPLETENESS_WEIGHT = 0.7
FRESHNESS_POINTS = 30.0
FRESHNESS_PENALTY_PER_DAY = 5

# Schema of the per-ticker inputs to a health report.
FACT_TYPES = {
    "ticker": "string",
    "short_trained_at": "timestamp_ntz",
    "age_days": "int",
    "stale": "boolean",
    "days_since_update": "int",
    "quality_score": "double",
    "performance_score": "double",
}
_FACT_DEFAULTS = {
    "stale": False,
    "days_since_update": UNKNOWN_FEATURE_AGE_DAYS,
    "quality_score": 0.0,
    "performance_score": 0.0,
}
_SECONDS_PER_DAY = 86_400


def compute_model_ages(versions: DataFrame, now: datetime) -> DataFrame:
    """Return the latest training times and model age per ticker.

    Age is based on the short-horizon model and is null unless both horizons have a model.
    """
    latest_training = versions.groupBy("ticker").agg(
        *[
            F.max(F.when(F.col("horizon") == horizon, F.col("trained_at"))).alias(
                f"{horizon}_trained_at"
            )
            for horizon in ("short", "long")
        ]
    )
    has_both_models = all_not_null(["short_trained_at", "long_trained_at"])
    age_seconds = (timestamp_literal(now) - F.col("short_trained_at")).cast(
        "decimal(20,6)"
    )
    model_ages = latest_training.withColumns(
        {
            "models_found": has_both_models,
            "age_days": F.when(
                has_both_models, F.floor(age_seconds / _SECONDS_PER_DAY)
            ).cast("int"),
        }
    )
    return model_ages.withColumn(
        "stale", has_both_models & (F.col("age_days") > MAX_MODEL_AGE_DAYS)
    )


def compute_quality_scores(
    features: DataFrame, tickers: DataFrame, columns: Sequence[str], today: date
) -> DataFrame:
    """Score each ticker's features on completeness and freshness. ``tickers`` with no feature rows score 0."""
    counts = features.groupBy("ticker").agg(
        F.count("*").alias("total_rows"),
        F.count_if(all_not_null(columns)).alias("complete_rows"),
        F.max("date").alias("latest_date"),
    )
    completeness = 100.0 * F.col("complete_rows") / F.col("total_rows")
    age_days = F.datediff(F.lit(today), "latest_date")
    decayed_freshness = clip(
        FRESHNESS_POINTS - FRESHNESS_PENALTY_PER_DAY * age_days, 0.0, FRESHNESS_POINTS
    )
    freshness = F.when(age_days <= MAX_FEATURE_AGE_DAYS, FRESHNESS_POINTS).otherwise(
        decayed_freshness
    )
    scores = counts.select(
        "ticker",
        "total_rows",
        "complete_rows",
        completeness.alias("completeness_pct"),
        "latest_date",
        age_days.alias("days_since_update"),
        (COMPLETENESS_WEIGHT * completeness + freshness).alias("quality_score"),
    )
    all_scores = full_outer_join_all(
        [scores, tickers.select("ticker").distinct()], ["ticker"]
    )
    return all_scores.fillna(0, ["total_rows", "complete_rows", "quality_score"])


def health_reports(
    facts: Sequence[DataFrame], now: datetime, source_errors: Sequence[str] = ()
) -> DataFrame:
    """Build one report, with an ``alerts`` array, for each ticker in any of the per-ticker ``facts`` DataFrames.

    Each of the ``source_errors`` becomes a critical alert for every ticker.
    """
    ticker_facts = full_outer_join_all(facts, ["ticker"]).fillna(_FACT_DEFAULTS)
    features_stale = F.col("days_since_update") > MAX_FEATURE_AGE_DAYS
    low_quality = F.col("quality_score") < MIN_QUALITY_SCORE
    degraded = F.col("performance_score") < MIN_PERFORMANCE_SCORE
    alerts = [
        *[
            _build_alert("unreadable_source", "critical", F.lit(None), F.lit(error))
            for error in source_errors
        ],
        _build_conditional_alert(
            "stale_model",
            "warning",
            F.col("stale"),
            "age_days",
            "The models were trained %d days ago.",
        ),
        _build_conditional_alert(
            "stale_features",
            "warning",
            features_stale,
            "days_since_update",
            "The features are %d days old.",
        ),
        _build_conditional_alert(
            "low_quality",
            "warning",
            low_quality,
            "quality_score",
            "The data quality is only %.1f of 100.",
        ),
        _build_conditional_alert(
            "degraded_model",
            "critical",
            degraded,
            "performance_score",
            "The forecasts score only %.1f of 100.",
        ),
    ]
    return ticker_facts.withColumn("alerts", F.array_compact(F.array(*alerts))).select(
        "ticker",
        timestamp_literal(now).alias("checked_at"),
        (F.col("short_trained_at").isNotNull() & ~F.col("stale")).alias(
            "models_available"
        ),
        features_stale.alias("features_stale"),
        F.col("quality_score").alias("data_quality_score"),
        "performance_score",
        _count_alerts("warning"),
        _count_alerts("critical"),
        "alerts",
    )


def _build_conditional_alert(
    rule: str, severity: str, condition: Column, value_col: str, template: str
) -> Column:
    return F.when(
        condition,
        _build_alert(
            rule, severity, F.col(value_col), F.format_string(template, value_col)
        ),
    )


def _build_alert(rule: str, severity: str, value: Column, message: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        value.cast("double").alias("value"),
        message.alias("message"),
    )


def _count_alerts(severity: str) -> Column:
    return F.size(
        F.filter("alerts", lambda alert: alert["severity"] == severity)
    ).alias(f"{severity}_alerts")
