"""Summaries of pipeline run history across all tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import to_utc_date
from candlemill.operators.datasets import all_not_null


def summarize_stages_by_month(stage_runs: DataFrame) -> DataFrame:
    """Compute run counts, failures, durations and the throughput of successful runs per stage and month."""
    has_throughput = (F.col("status") == "success") & all_not_null(
        ["rows_processed", "duration_seconds"]
    )
    total_rows, total_seconds = (
        F.sum(F.when(has_throughput, F.col(name)))
        for name in ("rows_processed", "duration_seconds")
    )
    return stage_runs.groupBy(
        "stage", F.trunc(to_utc_date("ts"), "month").alias("month")
    ).agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.try_divide(total_rows, total_seconds).alias("rows_per_second"),
    )


def summarize_model_archive(versions: DataFrame) -> DataFrame:
    """Compute each version tag's training time range and counts of models, tickers and tickers with both horizons."""
    tagged_versions = versions.where(F.col("version_tag").isNotNull())
    ticker_stats = tagged_versions.groupBy("version_tag", "ticker").agg(
        F.count("*").alias("n_models"),
        F.min("trained_at").alias("first_trained_at"),
        F.max("trained_at").alias("last_trained_at"),
        (
            F.bool_or(F.col("horizon") == "short")
            & F.bool_or(F.col("horizon") == "long")
        ).alias("is_complete"),
    )
    return ticker_stats.groupBy("version_tag").agg(
        F.sum("n_models").alias("n_models"),
        F.min("first_trained_at").alias("first_trained_at"),
        F.max("last_trained_at").alias("last_trained_at"),
        F.count("*").alias("n_tickers"),
        F.count_if("is_complete").alias("complete_tickers"),
    )
