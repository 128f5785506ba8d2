"""Streaming aggregations over metric lines and logged forecasts.

The statistics are mergeable, so these are plain stateful aggregations with one small state row per output
row. There is no watermark, since late rows must still be counted. Spark commits state only when a micro-batch
is fully computed, so a replayed batch is rewritten rather than skipped; it produces the same aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import (
    LIVE_METRIC_DAYS,
    LIVE_VERSION_ERRORS,
    METRIC_LINES,
    MODEL_VERSIONS,
    PREDICTION_LOG,
)
from candlemill.operators.forecast_log import compute_version_errors
from candlemill.operators.metric_series import aggregate_daily_metrics
from candlemill.session import cached
from candlemill.sources.metric_lines import metric_points
from candlemill.streaming.runner import open_stream, run_stream
from candlemill.workspace import Data, Workspace

# The R2 below which the performance score falls under 20.
DEGRADED_R2_THRESHOLD = -0.6


def stream_metric_days(
    spark: SparkSession,
    data: Data,
    *,
    folder: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert the daily statistics of every monitored metric into ``live_metric_days``."""
    workspace = Workspace.of(spark, data)
    table = workspace.table(LIVE_METRIC_DAYS)
    daily_df = aggregate_daily_metrics(
        metric_points(open_stream(workspace, METRIC_LINES, folder))
    )
    run_stream(
        workspace,
        "metric_days",
        daily_df,
        lambda batch_df, _: table.upsert(batch_df),
        every_seconds,
    )
    table.create()
    return workspace.read(LIVE_METRIC_DAYS)


def stream_version_error(
    spark: SparkSession,
    data: Data,
    *,
    folder: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert error metrics for each known model version into ``live_version_errors``, flagging degraded versions."""
    workspace = Workspace.of(spark, data)
    table = workspace.table(LIVE_VERSION_ERRORS)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df) as errors:
            if errors.count():
                flagged = errors.withColumn(
                    "degraded",
                    F.coalesce(F.col("r2") < DEGRADED_R2_THRESHOLD, F.lit(False)),
                )
                table.upsert(
                    flagged.join(workspace.read(MODEL_VERSIONS), "version_id").select(
                        table.spec.columns
                    )
                )

    errors = compute_version_errors(open_stream(workspace, PREDICTION_LOG, folder))
    run_stream(workspace, "version_error", errors, upsert_batch, every_seconds)
    table.create()
    return workspace.read(LIVE_VERSION_ERRORS)
