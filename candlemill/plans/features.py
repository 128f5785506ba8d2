"""Jobs that build and incrementally update the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import (
    CLEAN_DAILY,
    FEATURES,
    RAW_DAILY,
    RAW_HOURLY,
    latest_features_table,
)
from candlemill.operators import features
from candlemill.operators.cleaning import clean_daily_bars, clean_hourly_bars
from candlemill.operators.feature_updates import recompute_stale_features
from candlemill.plans.cleaning import clean_daily
from candlemill.plans.derived import (
    get_clean_daily,
    build_lineage_metadata,
    get_source_prices_version,
)
from candlemill.plans.ingest import backfill_daily
from candlemill.plans.modes import Mode, apply_output_mode
from candlemill.session import materialize
from candlemill.workspace import Data, Workspace


def features_daily(
    spark: SparkSession, data: Data, *, mode: Mode = "write"
) -> DataFrame:
    """Rebuild ``features_daily``: every clean bar with its returns, moving averages, momentum and volatility."""
    workspace = Workspace.of(spark, data)
    lineage = build_lineage_metadata(workspace, FEATURES, workspace.settings.features)
    features_df = features.with_features(
        get_clean_daily(workspace), workspace.settings.features
    )
    return apply_output_mode(workspace, FEATURES, features_df, mode, **lineage)


def incremental_features(
    spark: SparkSession, data: Data, *, years: int = 10
) -> DataFrame:
    """Load the landed daily bars and upsert only the feature rows that are missing or stale.

    This also picks up dates that other jobs added or corrected, and keeps the clean table in sync if it exists. The
    update is driven by the bars written since the last feature update; if there are none, no history is read. Falls
    back to a full rebuild if bars may have been deleted, or if the features were built with different settings or a
    minimum-row filter. Returns the rows that were missing or stale.
    """
    workspace = Workspace.of(spark, data)
    settings = workspace.settings.features
    table = workspace.table(FEATURES)
    if not table.exists():
        features_daily(spark, workspace)
    backfill_daily(spark, workspace, years=years)

    source_version = get_source_prices_version(workspace, FEATURES, settings)
    lineage = build_lineage_metadata(workspace, FEATURES, settings)
    changed_bars = workspace.table(RAW_DAILY).read_written_since(source_version)
    bars = clean_daily_bars(workspace.read(RAW_DAILY))
    stored_features = workspace.read(FEATURES)
    updates = materialize(
        recompute_stale_features(bars, stored_features, changed_bars, settings),
        "outdated-features",
    )

    if (
        changed_bars is not None
        and get_source_prices_version(workspace, CLEAN_DAILY) == source_version
    ):
        workspace.table(CLEAN_DAILY).upsert(
            updates, **build_lineage_metadata(workspace, CLEAN_DAILY)
        )
    elif workspace.table(CLEAN_DAILY).exists():
        clean_daily(spark, workspace)
    if changed_bars is not None:
        table.upsert(updates, **lineage)
    else:
        features_daily(spark, workspace)
    return updates.select("ticker", "date", "action", "close", *settings.table_columns)


def latest_features(spark: SparkSession, data: Data) -> DataFrame:
    """Publish each ticker's latest model inputs as the CSV table ``features_latest``."""
    workspace = Workspace.of(spark, data)
    settings = workspace.settings.features
    latest_inputs = features.get_latest_model_inputs(
        features.get_model_input_history(get_clean_daily(workspace), settings), settings
    )
    spec = latest_features_table(settings)
    return workspace.replace(spec, latest_inputs.select(spec.columns))


def rolling_volatility(
    spark: SparkSession, data: Data, *, periods: Sequence[int] = (14, 30)
) -> DataFrame:
    """Compute the volatility of daily log returns over several window lengths."""
    return features.compute_volatilities(
        get_clean_daily(Workspace.of(spark, data)), periods
    )


def intraday_features(spark: SparkSession, data: Data) -> DataFrame:
    """Compute rolling features over the clean intraday bars per ticker and interval."""
    workspace = Workspace.of(spark, data)
    closes = clean_hourly_bars(workspace.read(RAW_HOURLY)).select(
        "ticker", "interval", "ts", "close"
    )
    return features.with_intraday_features(closes, workspace.settings.features)
