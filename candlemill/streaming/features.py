"""Streaming features from daily bars. The only state kept per ticker is its most recent bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY, RAW_DAILY, live_features_table
from candlemill.operators.features import get_latest_model_inputs, unbounded_window
from candlemill.operators.keys import first_per_key
from candlemill.settings import FeatureSettings
from candlemill.streaming.runner import open_stream, run_stream
from candlemill.workspace import Data, Workspace

_BAR_COLUMNS = ["date", "close", "volume"]


def stream_latest_features(
    spark: SparkSession,
    data: Data,
    *,
    folder: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert ``live_features`` as daily bars arrive, in any order. Redelivered dates are ignored."""
    workspace = Workspace.of(spark, data)
    settings = workspace.settings.features
    table = workspace.table(live_features_table(settings))
    table.create()

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        bars = batch_df.where(F.col("close").isNotNull()).select(
            "ticker", *_BAR_COLUMNS, F.lit(True).alias("is_new")
        )
        existing_df = table.read().join(
            bars.select("ticker").distinct(), "ticker", "left_semi"
        )
        bars = bars.union(
            existing_df.select("ticker", F.inline("history"), F.lit(False))
        )
        table.upsert(
            _inputs_with_history(bars, settings).select(table.spec.columns), batch_id
        )

    run_stream(
        workspace,
        "latest_features",
        open_stream(workspace, RAW_DAILY, folder),
        upsert_batch,
        every_seconds,
    )
    return workspace.read(table.spec).drop("history")


def _inputs_with_history(bars: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return each ticker's latest model inputs and bar ``history``. Older bars are dropped before the shuffle."""
    recency_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    ranked = bars.withColumn("recency", F.dense_rank().over(recency_window))
    latest = first_per_key(
        ranked.where(F.col("recency") <= settings.model_lookback + 1),
        DAILY_KEY,
        "is_new",
        *_BAR_COLUMNS,
    )
    history = F.collect_list(F.struct(*_BAR_COLUMNS)).over(unbounded_window())
    return get_latest_model_inputs(latest.withColumn("history", history), settings)
