"""Pipeline monitoring: model and feature health, metrics and run history."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import (
    ALL_TICKERS,
    HEALTH_REPORTS,
    METRIC_LINES,
    METRIC_POINTS,
    MODEL_VERSIONS,
    RAW_DAILY,
    RUN_DOCUMENTS,
    STAGE_LEDGER,
)
from candlemill.errors import (
    SPARK_FAILURES,
    InvalidOptionError,
    MissingTableError,
    summarize_error,
)
from candlemill.functions.times import timestamp_literal
from candlemill.operators import health, metric_series, run_records
from candlemill.operators.frames import create_literal_df, full_outer_join_all
from candlemill.plans.derived import get_complete_features
from candlemill.plans.forecast_reports import drift_score
from candlemill.session import run_in_parallel, materialize
from candlemill.sources.folders import read_metric_folder, read_run_folder
from candlemill.sources.metric_lines import (
    to_store_rows,
    metric_points,
    parse_metric_points_after,
    read_stored_points_after,
)
from candlemill.sources.run_documents import get_latest_runs, parse_stage_rows
from candlemill.workspace import Data, Workspace

log = logging.getLogger(__name__)


def feature_quality(spark: SparkSession, data: Data) -> DataFrame:
    """Score each ticker's features from 0 to 100 by completeness and freshness."""
    workspace = Workspace.of(spark, data)
    columns = workspace.settings.features.table_columns
    return health.compute_quality_scores(
        get_complete_features(workspace),
        workspace.read(RAW_DAILY),
        columns,
        workspace.today,
    )


def model_staleness(spark: SparkSession, data: Data) -> DataFrame:
    """Find the tickers whose models are missing or more than a week old."""
    workspace = Workspace.of(spark, data)
    model_ages = health.compute_model_ages(
        workspace.read(MODEL_VERSIONS), workspace.run_time
    )
    tickers = workspace.read(RAW_DAILY).select("ticker").distinct()
    return full_outer_join_all([model_ages, tickers], ["ticker"]).fillna(False)


def health_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """List every alert raised by the health rules, with its severity and the value that triggered it."""
    workspace = Workspace.of(spark, data)
    facts = [load_facts() for load_facts in _fact_sources(workspace).values()]
    return health.health_reports(facts, workspace.run_time).select(
        "ticker", F.inline("alerts")
    )


def health_check(spark: SparkSession, data: Data) -> DataFrame:
    """Build a health report for each ticker and append the reports, with their alerts, to ``health_reports``.

    An unreadable source produces a critical alert, and the remaining sources are still evaluated.
    """
    workspace = Workspace.of(spark, data)
    sources = _fact_sources(workspace)

    def try_load_facts(name: str) -> DataFrame | str:
        try:
            return materialize(sources[name](), "health-facts")
        except (MissingTableError, *SPARK_FAILURES) as error:
            log.error("The %s cannot be read: %s", name, summarize_error(error))
            return f"The {name} cannot be read: {summarize_error(error)}"

    results = run_in_parallel(spark, try_load_facts, sources)
    facts = [result for result in results if isinstance(result, DataFrame)]
    errors = [result for result in results if isinstance(result, str)]
    # Supply the columns of unreadable sources, plus a placeholder row for the alerts if every source failed.
    facts.append(
        create_literal_df(
            spark, health.FACT_TYPES, [] if facts else [{"ticker": ALL_TICKERS}]
        )
    )
    reports = health.health_reports(facts, workspace.run_time, errors)
    return workspace.table(HEALTH_REPORTS).append(reports).drop("alerts")


def metric_history(
    spark: SparkSession,
    data: Data,
    *,
    days: int = 7,
    name: str | None = None,
    folder: str | None = None,
    store: bool = False,
) -> DataFrame:
    """Read the metric points from the last ``days`` days, optionally filtered by metric ``name``.

    The source is the metric lines table, a ``folder`` of JSON Lines files, or the metric store if ``store`` is set.
    """
    workspace = Workspace.of(spark, data)
    cutoff = workspace.run_time - timedelta(days=days)
    if store:
        points = read_stored_points_after(workspace.read(METRIC_POINTS), cutoff, name)
    else:
        points = parse_metric_points_after(
            _read_metric_lines(workspace, folder), cutoff
        )
    return points if name is None else points.where(F.col("name") == name)


def metrics_report(
    spark: SparkSession,
    data: Data,
    *,
    days: int = 30,
    folder: str | None = None,
    store: bool = False,
) -> DataFrame:
    """Summarize each metric over the last ``days`` days: latest value, range, mean, spread and trend."""
    points = metric_history(spark, data, days=days, folder=folder, store=store)
    return metric_series.summarize_metrics(
        points, "append_order" if store else "line_seq"
    )


def store_metric_points(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Append all valid points to the JSON Lines store ``metric_points`` and return a summary of its contents."""
    workspace = Workspace.of(spark, data)
    lines = _read_metric_lines(workspace, folder)
    stored_count = _append_points(workspace, metric_points(lines)).count()
    skipped_count = lines.count() - stored_count
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "Stored %d metric points and skipped %d lines",
        stored_count,
        skipped_count,
    )
    return metric_series.summarize_metric_store(workspace.read(METRIC_POINTS))


def save_metric(
    spark: SparkSession,
    data: Data,
    *,
    ticker: str,
    name: str,
    value: float,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Append one point to the metric store, timestamped with the run time. Tags use the format ``key=value``."""
    if not math.isfinite(value) or not all("=" in tag for tag in tags):
        raise InvalidOptionError(
            "A metric point needs a finite value, and tags of the form key=value"
        )
    point = {
        "ticker": ticker,
        "name": name,
        "value": float(value),
        "tags": dict(tag.split("=", 1) for tag in tags),
    }
    column_types = {column: METRIC_POINTS.types[column] for column in point}
    return _append_current_points(
        Workspace.of(spark, data), create_literal_df(spark, column_types, [point])
    )


def record_health_metrics(
    spark: SparkSession, data: Data, *, days: int = 30, history_days: int = 7
) -> DataFrame:
    """Save each ticker's feature quality and next-day R2 as metric points, then summarize the updated store.

    If the store does not exist yet, it is first backfilled from the metric lines table.
    """
    workspace = Workspace.of(spark, data)
    if (
        not workspace.table(METRIC_POINTS).exists()
        and workspace.table(METRIC_LINES).exists()
    ):
        store_metric_points(spark, replace(workspace, tickers=None))

    def to_points(
        df: DataFrame, name: str, value_column: str, tag_key: str, tag_value: str
    ) -> DataFrame:
        tags = F.create_map(F.lit(tag_key), F.lit(tag_value)).alias("tags")
        return df.select(
            "ticker",
            F.lit(name).alias("name"),
            F.col(value_column).alias("value"),
            tags,
        ).dropna()

    quality_points = to_points(
        feature_quality(spark, workspace),
        "quality_score",
        "quality_score",
        "layer",
        "features",
    )
    _append_current_points(
        workspace,
        quality_points.union(
            to_points(
                drift_score(spark, workspace), "test_r2", "r2", "horizon", "short"
            )
        ),
    )
    is_recent = F.col("ts") > timestamp_literal(
        workspace.run_time - timedelta(days=history_days)
    )
    return metric_series.summarize_metrics(
        metric_history(spark, workspace, days=days, store=True),
        "append_order",
        F.count_if(is_recent).alias("history_points"),
        *[
            F.max_by(column, "append_order").alias(f"latest_{column}")
            for column in ("ts", "tags")
        ],
    )


def run_history(
    spark: SparkSession, data: Data, *, count: int = 10, folder: str | None = None
) -> DataFrame:
    """List each ticker's latest refresh runs with status, duration and number of stages."""
    return get_latest_runs(
        _read_run_documents(Workspace.of(spark, data), folder), count
    )


def run_stage_ledger(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Rebuild ``run_stage_ledger``, one typed row per stage, from the JSON documents of all previous runs."""
    workspace = Workspace.of(spark, data)
    return workspace.replace(
        STAGE_LEDGER, parse_stage_rows(_read_run_documents(workspace, folder))
    )


def stage_statistics(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Return monthly failure and performance statistics for each refresh stage."""
    return run_records.summarize_stages_by_month(
        parse_stage_rows(_read_run_documents(Workspace.of(spark, data), folder))
    )


def model_archive(spark: SparkSession, data: Data) -> DataFrame:
    """List the logged model version tags and the number of tickers that can be fully rolled back to each."""
    return run_records.summarize_model_archive(
        Workspace.of(spark, data).read(MODEL_VERSIONS)
    )


def _fact_sources(workspace: Workspace) -> dict[str, Callable[[], DataFrame]]:
    return {
        "model versions": lambda: health.compute_model_ages(
            workspace.read(MODEL_VERSIONS), workspace.run_time
        ),
        "daily prices": lambda: feature_quality(workspace.spark, workspace),
        "prediction log": lambda: drift_score(workspace.spark, workspace),
    }


def _append_points(workspace: Workspace, points: DataFrame) -> DataFrame:
    store = workspace.table(METRIC_POINTS)
    return store.append(to_store_rows(points, store.manifest().number + 1))


def _append_current_points(workspace: Workspace, points: DataFrame) -> DataFrame:
    """Append points timestamped with the run time. They share a ``line_seq``, so pass at most one per series."""
    timestamped_points = points.withColumns(
        {"ts": timestamp_literal(workspace.run_time), "line_seq": F.lit(0)}
    )
    return _append_points(workspace, timestamped_points)


def _read_metric_lines(workspace: Workspace, folder: str | None) -> DataFrame:
    return (
        workspace.in_scope(read_metric_folder(workspace.spark, folder))
        if folder
        else workspace.read(METRIC_LINES)
    )


def _read_run_documents(workspace: Workspace, folder: str | None) -> DataFrame:
    return (
        workspace.in_scope(read_run_folder(workspace.spark, folder))
        if folder
        else workspace.read(RUN_DOCUMENTS)
    )
