"""Read tables as streams and run checkpointed queries that can be stopped and restarted at any point."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill import files
from candlemill.catalog import TableSpec
from candlemill.errors import InvalidOptionError, MissingTableError
from candlemill.workspace import Workspace

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_PART = 100_000
# By default Spark ignores files modified over a week before the latest file, even if they have only just arrived.
MAX_FILE_AGE = "36500d"


def open_stream(workspace: Workspace, spec: TableSpec, folder: str | None) -> DataFrame:
    """Stream Parquet files from ``folder``, or replay the source table in micro-batches if it is None."""
    files_per_batch = MAX_FILES_PER_BATCH
    if folder is None:
        folder, n_files = _prepare_replay_files(workspace, spec)
        files_per_batch = min(
            files_per_batch, max(1, math.ceil(n_files / REPLAY_BATCHES))
        )
    reader = workspace.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return workspace.in_scope(reader.schema(spec.schema).parquet(folder))


def run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, str], object],
    every_seconds: int | None,
) -> None:
    """Call ``on_batch`` with each micro-batch's new or updated rows and a batch ID that is stable across replays.

    The query stops once all available data is processed, or polls until stopped if ``every_seconds`` is set. Its
    checkpoint is stored in the warehouse under ``streams/<name>`` and must be kept together with its output tables.
    """
    _require_same_tickers(workspace, name)
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
    writer = writer.foreachBatch(
        lambda batch_df, epoch_id: on_batch(batch_df, f"{name}-{epoch_id}")
    )
    query = writer.start(checkpointLocation=f"{workspace.warehouse}/streams/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _prepare_replay_files(workspace: Workspace, spec: TableSpec) -> tuple[str, int]:
    """Return the folder to replay the source table from, and its file count.

    Micro-batches consist of whole files, so a single-file table is split once; restarts reuse the same part files.
    """
    spark = workspace.spark
    folder = workspace.table(spec).source
    if folder is None or not files.exists(spark, folder):
        raise MissingTableError(
            f"There is no {spec.name} in the source folder to replay; name a folder to follow"
        )
    source_df = spark.read.schema(spec.schema).parquet(folder)
    if len(source_df.inputFiles()) == 1:
        folder = _get_or_persist_value(
            workspace,
            f"{spec.name}.parts",
            lambda: _split_into_files(workspace, source_df),
        )
    return folder, len(spark.read.schema(spec.schema).parquet(folder).inputFiles())


def _split_into_files(workspace: Workspace, df: DataFrame) -> str:
    folder = f"{workspace.warehouse}/streams/parts-{uuid.uuid4().hex[:8]}"
    rows_per_file = min(math.ceil(df.count() / REPLAY_BATCHES), MAX_ROWS_PER_PART)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder


def _require_same_tickers(workspace: Workspace, name: str) -> None:
    """Raise if the tickers changed. Files are never reprocessed, so a new ticker would silently miss earlier rows."""
    tickers = json.dumps(
        "all" if workspace.tickers is None else sorted(set(workspace.tickers))
    )
    initial_tickers = _get_or_persist_value(
        workspace, f"{name}.tickers", lambda: tickers
    )
    if tickers != initial_tickers:
        raise InvalidOptionError(
            f"The stream {name} must keep the tickers that it started with: {initial_tickers}"
        )


def _get_or_persist_value(
    workspace: Workspace, key: str, compute_value: Callable[[], str]
) -> str:
    """Return the value stored in the warehouse under ``key``, computing and persisting it on first use."""
    path = f"{workspace.warehouse}/streams/_{key}"
    if not files.exists(workspace.spark, path):
        files.create_text(workspace.spark, path, compute_value())
    return files.read_text(workspace.spark, path)
