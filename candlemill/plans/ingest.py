"""Jobs that load landed bars into the raw price tables.

Except for the unchecked append, loads insert only new keys and are therefore idempotent.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import (
    BAR_VALUE_COLUMNS,
    DAILY_INTERVAL,
    DAILY_KEY,
    HOURLY_KEY,
    LANDED_DAILY,
    LANDED_HOURLY,
    QUOTE_FILES,
    RAW_DAILY,
    RAW_HOURLY,
    SKIPPED_FILES,
    TableSpec,
)
from candlemill.errors import SPARK_FAILURES, summarize_error
from candlemill.functions.times import in_date_range, to_utc_date
from candlemill.operators import loads
from candlemill.operators.keys import first_per_key, exclude_existing_keys
from candlemill.operators.pruning import read_matching_ticker_days
from candlemill.plans.loading import (
    assign_ingest_seq_from_landing,
    assign_ingest_seq,
    stored_bars,
)
from candlemill.session import run_in_parallel, materialize
from candlemill.sources.folders import read_quote_folder
from candlemill.sources.landed import (
    get_loadable_daily,
    get_loadable_hourly,
    get_loadable_hourly_between,
    with_load_status,
)
from candlemill.sources.quote_files import audit_quote_files, parse_quote_files
from candlemill.workspace import Data, Workspace

log = logging.getLogger(__name__)

DAYS_PER_YEAR = 365


def coerce_landed_bars(spark: SparkSession, data: Data) -> DataFrame:
    """Return every landed row cast to the target types, with its load status."""
    workspace = Workspace.of(spark, data)
    return with_load_status(workspace.read(LANDED_HOURLY), workspace.read(LANDED_DAILY))


def backfill_daily(spark: SparkSession, data: Data, *, years: int = 10) -> DataFrame:
    """Load landed daily bars from the last ``years`` years without overwriting existing bars.

    Returns the daily table after the load, with ``inserted`` set to true for new rows.
    """
    workspace = Workspace.of(spark, data)
    date_filter = in_date_range(
        "date", workspace.days_ago(years * DAYS_PER_YEAR), workspace.today
    )
    incoming_bars = get_loadable_daily(workspace.read_as_delivered(LANDED_DAILY)).where(
        date_filter
    )
    existing_bars = stored_bars(workspace, RAW_DAILY)
    candidate_matches = read_matching_ticker_days(
        partial(workspace.read_dated, RAW_DAILY), incoming_bars
    )
    new_bars = exclude_existing_keys(
        first_per_key(incoming_bars, DAILY_KEY, "landing_seq"),
        candidate_matches,
        DAILY_KEY,
    )
    inserted_bars = workspace.table(RAW_DAILY).append(new_bars.drop("landing_seq"))
    return existing_bars.withColumn("inserted", F.lit(False)).unionByName(
        inserted_bars.withColumn("inserted", F.lit(True))
    )


def ingest_hourly_recent(
    spark: SparkSession, data: Data, *, days_back: int = 600
) -> DataFrame:
    """Load landed intraday bars from the last ``days_back`` days and return the inserted rows."""
    _, inserted_bars = _load_hourly(Workspace.of(spark, data), days_back)
    return inserted_bars.drop("ingest_seq")


def ingest_hourly_today(spark: SparkSession, data: Data) -> DataFrame:
    """Load today's intraday bars and report the number of new bars per ticker and interval."""
    return loads.build_load_report(
        *_load_hourly(Workspace.of(spark, data), days_back=0)
    )


def backfill_hourly_chunked(
    spark: SparkSession, data: Data, *, years: int = 10, chunk_days: int = 365
) -> DataFrame:
    """Backfill intraday bars in date-range chunks and report the results per ticker and chunk.

    New bars are identified in a single pass and staged, partitioned by chunk. Each chunk is committed independently,
    so a failed chunk does not block the others and a rerun loads only the missing bars.
    """
    workspace = Workspace.of(spark, data)
    chunks = loads.DateChunks(
        workspace.days_ago(years * DAYS_PER_YEAR), workspace.today, chunk_days
    )
    incoming_bars, new_bars = _find_new_hourly_bars(workspace, chunks.first_day)
    staged_bars = materialize(
        new_bars.withColumn("chunk_no", chunks.number_of("ts")),
        "chunks",
        partition_by=["chunk_no"],
    )
    failed_chunks = []
    for (chunk_no,) in sorted(staged_bars.select("chunk_no").distinct().collect()):
        try:
            workspace.table(RAW_HOURLY).append(
                staged_bars.where(F.col("chunk_no") == chunk_no).drop("chunk_no")
            )
        except SPARK_FAILURES as error:
            log.error(
                "Chunk %d failed and is skipped: %s", chunk_no, summarize_error(error)
            )
            failed_chunks.append(chunk_no)
    return loads.build_chunk_report(incoming_bars, staged_bars, chunks, failed_chunks)


def append_hourly_unchecked(spark: SparkSession, data: Data) -> DataFrame:
    """Append all landed intraday bars without deduplication and count the duplicate keys that need repair."""
    workspace = Workspace.of(spark, data)
    incoming_bars = get_loadable_hourly(workspace.read_as_delivered(LANDED_HOURLY))
    existing_bars = stored_bars(workspace, RAW_HOURLY)
    sequenced_bars = assign_ingest_seq(workspace, incoming_bars, ["landing_seq"])
    return loads.build_append_report(
        existing_bars, workspace.table(RAW_HOURLY).append(sequenced_bars)
    )


def normalize_quote_files(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Parse the downloaded quote files, from their table or a landing folder, into a common bar schema."""
    return parse_quote_files(_read_quote_files(Workspace.of(spark, data), folder))


def quote_file_audit(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Audit the quote files for failed downloads, empty content and missing columns."""
    return audit_quote_files(_read_quote_files(Workspace.of(spark, data), folder))


def load_quote_files(
    spark: SparkSession, data: Data, *, folder: str | None = None
) -> DataFrame:
    """Load the downloaded quote files into both price tables and return the inserted bars.

    Duplicate keys are resolved by keeping the earliest line of the earliest file. Files that yield no bars are
    recorded in ``skipped_files``.
    """
    workspace = Workspace.of(spark, data)
    files = _read_quote_files(workspace, folder)
    bars = materialize(
        first_per_key(parse_quote_files(files), HOURLY_KEY, "file_id", "line_no"),
        "quote-bars",
    )
    bars = bars.withColumn("date", to_utc_date("ts"))
    is_daily = F.col("interval") == DAILY_INTERVAL
    tasks = [
        lambda: _insert_quotes(workspace, RAW_DAILY, bars.where(is_daily)),
        lambda: _insert_quotes(workspace, RAW_HOURLY, bars.where(~is_daily)),
        lambda: _record_skipped_quote_files(workspace, files),
    ]
    inserted_daily, inserted_hourly, _ = run_in_parallel(
        spark, lambda task: task(), tasks
    )
    columns = ["ticker", "interval", "ts", *BAR_VALUE_COLUMNS, "file_id"]
    return inserted_daily.select(columns).union(inserted_hourly.select(columns))


def _find_new_hourly_bars(
    workspace: Workspace, first_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the loadable rows from ``first_day`` through today, and the deduplicated subset to insert."""
    landed_bars = workspace.read_as_delivered(LANDED_HOURLY)
    incoming_bars = get_loadable_hourly_between(landed_bars, first_day, workspace.today)
    existing_bars = stored_bars(workspace, RAW_HOURLY, first_day).where(
        F.col("date") <= workspace.today
    )
    new_bars = exclude_existing_keys(
        first_per_key(incoming_bars, HOURLY_KEY, "landing_seq"),
        existing_bars,
        HOURLY_KEY,
    )
    return incoming_bars, assign_ingest_seq_from_landing(
        workspace, new_bars, landed_bars
    )


def _load_hourly(workspace: Workspace, days_back: int) -> tuple[DataFrame, DataFrame]:
    incoming_bars, new_bars = _find_new_hourly_bars(
        workspace, workspace.days_ago(days_back)
    )
    return incoming_bars, workspace.table(RAW_HOURLY).append(new_bars)


def _read_quote_files(workspace: Workspace, folder: str | None) -> DataFrame:
    return (
        workspace.in_scope(read_quote_folder(workspace.spark, folder))
        if folder
        else workspace.read(QUOTE_FILES)
    )


def _insert_quotes(workspace: Workspace, spec: TableSpec, bars: DataFrame) -> DataFrame:
    new_bars = exclude_existing_keys(
        bars,
        read_matching_ticker_days(partial(stored_bars, workspace, spec), bars),
        spec.key,
    )
    if "ingest_seq" in spec.columns:
        new_bars = assign_ingest_seq(workspace, new_bars, ["file_id", "line_no"])
    return workspace.table(spec).append(new_bars)


def _record_skipped_quote_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    skipped_files = audit_quote_files(files).where(
        ~F.col("status").isin("ok", "warning")
    )
    return workspace.record(
        SKIPPED_FILES, skipped_files.withColumn("kind", F.lit("quotes"))
    )
