"""Jobs to schedule every trading day: ingestion, the feature refresh, or the end-to-end pipeline."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import (
    ALL_TICKERS,
    CLEAN_DAILY,
    FEATURES,
    RAW_DAILY,
    RAW_HOURLY,
    RUN_DOCUMENTS,
)
from candlemill.errors import summarize_error
from candlemill.functions.times import timestamp_literal
from candlemill.operators.features import unbounded_window, with_features
from candlemill.operators.frames import (
    create_literal_df,
    full_outer_join_all,
    union_all,
)
from candlemill.operators.quality import run_hourly_checks_per_ticker
from candlemill.plans.cleaning import clean_daily, clean_hourly
from candlemill.plans.daily_bars import append_daily_from_hourly
from candlemill.plans.derived import build_lineage_metadata
from candlemill.plans.ingest import ingest_hourly_recent
from candlemill.plans.loading import intraday_spans
from candlemill.plans.modelling import train_trial_forests
from candlemill.plans.monitoring import health_check
from candlemill.plans.scoring import latest_forecast
from candlemill.session import run_in_parallel, materialize
from candlemill.sources.run_documents import to_run_documents, parse_stage_rows
from candlemill.workspace import Data, Workspace


def daily_forecast_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run the daily pipeline: ingest today's bars, refresh features, forecast and run health checks.

    Forecasts use the saved models without retraining. Tickers that fail the refresh are still forecast and checked.
    Every step is safe to retry, so an interrupted run can be restarted. Returns one row per ticker in the daily
    table.
    """
    workspace = Workspace.of(spark, data)
    horizons = workspace.settings.training.horizons
    if workspace.is_trial:
        train_trial_forests(workspace, horizons)
        workspace = replace(workspace, is_trial=False)
    ingest_report = daily_ingest_flow(spark, workspace)
    stage_log = refresh_run(spark, workspace)
    forecasts = latest_forecast(spark, workspace)
    health = health_check(spark, workspace)

    predicted_returns = [
        F.max(F.when(F.col("horizon") == horizon.label, F.col("pred_return"))).alias(
            f"{horizon.name}_pred"
        )
        for horizon in horizons
    ]
    summaries = [
        workspace.read(RAW_DAILY)
        .select("ticker", F.lit(True).alias("has_days"))
        .distinct(),
        ingest_report.select("ticker", "hourly_added", "daily_added"),
        stage_log.groupBy("ticker").agg(
            F.bool_and(F.col("status") == "success").alias("refreshed")
        ),
        forecasts.groupBy("ticker", "feature_date", "close").agg(*predicted_returns),
        health.select(
            "ticker",
            "features_stale",
            "data_quality_score",
            "warning_alerts",
            "critical_alerts",
        ),
    ]
    return (
        full_outer_join_all(summaries, ["ticker"])
        .where("has_days")
        .drop("has_days")
        .fillna(0, ["hourly_added", "daily_added"])
    )


def daily_ingest_flow(
    spark: SparkSession, data: Data, *, check_days_back: int = 1
) -> DataFrame:
    """Ingest today's intraday bars, extend the daily table and run quality checks on recent intraday rows.

    Each step is idempotent and also available as a standalone job, so an interrupted flow can be restarted.
    Returns inserted row counts and check results per ticker.
    """
    workspace = Workspace.of(spark, data)
    inserted_hourly = ingest_hourly_recent(spark, workspace, days_back=0)
    inserted_daily = append_daily_from_hourly(spark, workspace)
    recent_bars = workspace.read_dated(RAW_HOURLY, workspace.days_ago(check_days_back))
    summaries = [
        workspace.in_scope(intraday_spans(workspace)).select("ticker"),
        _count_per_ticker(inserted_hourly, "hourly_added"),
        _count_per_ticker(inserted_daily, "daily_added"),
        run_hourly_checks_per_ticker(recent_bars, workspace.run_time).drop("n_rows"),
    ]
    return full_outer_join_all(summaries, ["ticker"]).fillna(0)


def refresh_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run cleaning, feature engineering and validation, stopping each ticker at its first failed stage.

    Each stage processes all remaining tickers together, so durations are per stage, not per ticker. Every
    ticker's stage log is written to ``run_documents`` under the run ID, even if the run fails. Tickers that pass
    all stages also get a result document. Returns the stage log.
    """
    workspace = Workspace.of(spark, data)
    # Each stage takes the remaining tickers and returns n_rows and error_message per ticker.
    stages = {
        "data_cleaning": _clean,
        "feature_engineering": _compute_features,
        "validation": _validate,
    }
    remaining = create_literal_df(
        spark, {"ticker": "string"}, [{"ticker": ALL_TICKERS}]
    )
    stage_logs, total_seconds = [], 0.0
    try:
        for stage_no, (name, run_stage) in enumerate(stages.items(), start=1):
            start_time = time.monotonic()
            try:
                results = run_stage(workspace, remaining)
            except BaseException as error:
                results = remaining.withColumns(
                    {"n_rows": F.lit(0), "error_message": F.lit(summarize_error(error))}
                )
                raise
            finally:
                seconds = time.monotonic() - start_time
                total_seconds += seconds
                stage_logs.append(
                    _build_stage_log_rows(
                        workspace, results, stage_no, name, seconds, total_seconds
                    )
                )
            remaining = results.where(F.col("error_message").isNull())
    finally:
        documents = _upsert_run_documents(
            workspace, to_run_documents(union_all(stage_logs), workspace.run_time)
        )
    columns = [
        "ticker",
        "stage_no",
        "stage",
        "status",
        "rows_processed",
        "error_message",
        "duration_seconds",
    ]
    return parse_stage_rows(documents).select(columns)


def _upsert_run_documents(workspace: Workspace, documents: DataFrame) -> DataFrame:
    """Upsert the documents if the run ID already exists. Otherwise append, since there is nothing to replace."""
    table = workspace.table(RUN_DOCUMENTS)
    is_rerun = (
        table.exists()
        and not table.read().where(F.col("run_id") == workspace.run_id).isEmpty()
    )
    return table.upsert(documents) if is_rerun else table.append(documents)


def _clean(workspace: Workspace, _: DataFrame) -> DataFrame:
    spark = workspace.spark
    daily, hourly = run_in_parallel(
        spark, lambda job: job(spark, workspace), [clean_daily, clean_hourly]
    )
    tickers = union_all(
        workspace.read(spec).select("ticker") for spec in (RAW_DAILY, RAW_HOURLY)
    ).distinct()
    counts = full_outer_join_all(
        [
            tickers,
            _count_per_ticker(daily, "daily_rows"),
            _count_per_ticker(hourly, "hourly_rows"),
        ],
        ["ticker"],
    )
    return materialize(counts.fillna(0), "clean-counts").withColumns(
        {
            "n_rows": F.col("daily_rows") + F.col("hourly_rows"),
            "error_message": F.lit(None).cast("string"),
        }
    )


def _compute_features(workspace: Workspace, remaining: DataFrame) -> DataFrame:
    min_rows = workspace.settings.data.min_rows_required
    settings = workspace.settings.features
    # Record min_rows in the lineage so that jobs without this filter do not treat the table as complete.
    lineage = build_lineage_metadata(workspace, FEATURES, settings, min_rows)
    bars = workspace.read(CLEAN_DAILY).withColumn(
        "passes", F.count("*").over(unbounded_window()) >= min_rows
    )
    workspace.replace(
        FEATURES,
        with_features(bars.where("passes").drop("passes"), settings),
        **lineage,
    )
    counts = remaining.select("ticker", F.col("daily_rows").alias("n_rows"))
    return counts.withColumn(
        "error_message", _min_rows_error(min_rows, "Insufficient cleaned data: %d rows")
    )


def _validate(workspace: Workspace, remaining: DataFrame) -> DataFrame:
    min_rows = workspace.settings.data.min_rows_required
    counts = full_outer_join_all(
        [
            remaining.select("ticker"),
            _count_per_ticker(workspace.read(FEATURES), "n_rows"),
        ],
        ["ticker"],
    )
    counts = materialize(counts.fillna(0), "feature-counts")
    return counts.withColumn(
        "error_message", _min_rows_error(min_rows, "Insufficient features: %d rows")
    )


def _min_rows_error(min_rows: int, message_template: str) -> Column:
    return F.when(
        F.col("n_rows") < min_rows, F.format_string(message_template, "n_rows")
    )


def _count_per_ticker(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("ticker").agg(F.count("*").alias(name))


def _build_stage_log_rows(
    workspace: Workspace,
    results: DataFrame,
    stage_no: int,
    name: str,
    seconds: float,
    total_seconds: float,
) -> DataFrame:
    succeeded = F.col("error_message").isNull()
    return results.select(
        "ticker",
        F.lit(workspace.run_id).alias("run_id"),
        F.lit(stage_no).alias("stage_no"),
        timestamp_literal(workspace.run_time + timedelta(seconds=total_seconds)).alias(
            "ts"
        ),
        F.lit(name).alias("stage"),
        F.when(succeeded, "success").otherwise("failed").alias("status"),
        F.when(succeeded, F.col("n_rows")).otherwise(0).alias("rows_processed"),
        F.lit(seconds).alias("duration_seconds"),
        "error_message",
    )
