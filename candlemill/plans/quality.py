"""Data quality checks, profiling and repair for the raw price tables."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import files
from candlemill.catalog import (
    CLEAN_HOURLY,
    LANDED_DAILY,
    MARKET_HOLIDAYS,
    MARKETS,
    RAW_DAILY,
    RAW_HOURLY,
    REPAIR_REPORTS,
    INGESTED_DAILY,
    TableSpec,
)
from candlemill.operators import profiles, quality, sessions
from candlemill.operators.frames import union_all
from candlemill.operators.repair import apply_repairs, plan_repairs
from candlemill.plans.derived import get_clean_daily
from candlemill.plans.loading import intraday_spans
from candlemill.session import materialize
from candlemill.settings import read_bundled_config
from candlemill.sources.landed import get_loadable_daily
from candlemill.workspace import Data, Workspace

_MIN_LANDING_SEQ = -(2**63)


def qc_hourly_full(spark: SparkSession, data: Data) -> DataFrame:
    """Count duplicate keys, missing prices and future timestamps in the full intraday table."""
    workspace = Workspace.of(spark, data)
    results = quality.run_hourly_checks_per_ticker(
        workspace.read(RAW_HOURLY), workspace.run_time
    )
    return quality.unpivot_check_results(results, quality.HOURLY_CHECKS)


def qc_hourly_incremental(
    spark: SparkSession, data: Data, *, days_back: int = 1
) -> DataFrame:
    """Run the intraday checks over a lookback window of ``days_back`` days."""
    workspace = Workspace.of(spark, data)
    recent_bars = workspace.read_dated(RAW_HOURLY, workspace.days_ago(days_back))
    tickers = workspace.in_scope(intraday_spans(workspace, save=False))
    results = quality.fill_missing_tickers(
        quality.run_hourly_checks_per_ticker(recent_bars, workspace.run_time), tickers
    )
    return quality.unpivot_check_results(results, quality.HOURLY_CHECKS)


def qc_daily_full(spark: SparkSession, data: Data) -> DataFrame:
    """Count duplicate dates and missing prices in the union of the stored and landed daily bars."""
    results = quality.run_daily_checks_per_ticker(
        _union_raw_and_landed_daily(Workspace.of(spark, data))
    )
    return quality.unpivot_check_results(results, quality.DAILY_CHECKS)


def qc_daily_incremental(
    spark: SparkSession, data: Data, *, days_back: int = 1
) -> DataFrame:
    """Run the daily checks over a lookback window of ``days_back`` days."""
    workspace = Workspace.of(spark, data)
    results = quality.run_daily_checks_per_ticker(
        _union_raw_and_landed_daily(workspace), workspace.days_ago(days_back)
    )
    return quality.unpivot_check_results(results, quality.DAILY_CHECKS)


def custom_qc_checks(
    spark: SparkSession, data: Data, *, checks_file: str | None = None
) -> DataFrame:
    """Run user-defined SQL checks on the price tables.

    ``checks_file`` is a JSON file with a list of ``checks`` and their ``parameters``. The default,
    ``config/plausibility_checks.json``, checks for invalid prices and volumes and illustrates the format.
    """
    workspace = Workspace.of(spark, data)
    suite = json.loads(
        files.read_text(spark, checks_file)
        if checks_file
        else read_bundled_config("plausibility_checks")
    )
    tables = {spec.name: workspace.read(spec) for spec in (RAW_DAILY, RAW_HOURLY)}
    checks = [quality.Check(**check) for check in suite["checks"]]
    return quality.run_custom_checks(spark, checks, tables, suite.get("parameters", {}))


def repair_hourly(spark: SparkSession, data: Data) -> DataFrame:
    """Delete any incomplete or duplicate intraday rows found by the checks, and return the repaired table.

    Deletion counts per ticker and rule are recorded in ``repair_reports``.
    """
    workspace = Workspace.of(spark, data)
    bars = workspace.read(RAW_HOURLY)
    plan = materialize(plan_repairs(bars, RAW_HOURLY.key), "repair-plan")
    if not plan.isEmpty():
        bars = workspace.replace(
            RAW_HOURLY, apply_repairs(bars, plan, RAW_HOURLY.key, "ingest_seq")
        )
        _record_deletions(workspace, RAW_HOURLY, plan)
    return bars.select(*CLEAN_HOURLY.columns, "ingest_seq")


def repair_daily(spark: SparkSession, data: Data) -> DataFrame:
    """Merge landed bars into the daily table, delete incomplete or duplicate rows, and return the repaired table.

    Deduplication keeps the latest row per ticker and date. Each landed row is ingested exactly once, so a rerun cannot
    restore deleted rows. ``landed_daily_bars_taken`` tracks ingested rows by repair number; its entries are committed
    only once the daily table is published with that number. Bars from landed rows are returned with their ``landing_seq``.
    """
    workspace = Workspace.of(spark, data)
    ledger = workspace.table(INGESTED_DAILY)
    last_repair_no = workspace.table(RAW_DAILY).manifest().notes.get("repairs", 0)
    ledger.create()
    committed_entries = ledger.read().where(F.col("repair_no") <= last_repair_no)
    pending_bars = get_loadable_daily(workspace.read(LANDED_DAILY)).join(
        committed_entries, "landing_seq", "left_anti"
    )
    bars = union_all([workspace.read(RAW_DAILY), materialize(pending_bars, "fetched")])
    bars = bars.withColumn(
        "arrival", F.coalesce("landing_seq", F.lit(_MIN_LANDING_SEQ))
    )
    plan = materialize(plan_repairs(bars, RAW_DAILY.key), "repair-plan")

    new_bars = bars.where(F.col("landing_seq").isNotNull())
    retained_hashes = apply_repairs(new_bars, plan, RAW_DAILY.key, "arrival").select(
        "landing_seq", _bar_hash()
    )
    new_entries = (
        new_bars.select("landing_seq", "ticker")
        .distinct()
        .join(retained_hashes, "landing_seq", "left")
    )
    ledger.replace(
        committed_entries.unionByName(
            new_entries.withColumn("repair_no", F.lit(last_repair_no + 1))
        )
    )
    valid_bars = apply_repairs(bars, plan, RAW_DAILY.key, "arrival").drop("arrival")
    repaired_bars = workspace.replace(RAW_DAILY, valid_bars, repairs=last_repair_no + 1)
    _record_deletions(workspace, RAW_DAILY, plan)

    latest_seq = F.max_by("landing_seq", "repair_no").alias("earlier_seq")
    prior_lineage = (
        committed_entries.where(F.col("bar_hash").isNotNull())
        .groupBy("ticker", "bar_hash")
        .agg(latest_seq)
    )
    bars_with_lineage = repaired_bars.select("*", _bar_hash()).join(
        prior_lineage, ["ticker", "bar_hash"], "left"
    )
    return bars_with_lineage.select(
        *RAW_DAILY.columns,
        F.coalesce("landing_seq", "earlier_seq").alias("landing_seq"),
    )


def duplicate_bar_keys(spark: SparkSession, data: Data) -> DataFrame:
    """List duplicate intraday keys and whether their rows have conflicting values."""
    return profiles.find_duplicate_keys(Workspace.of(spark, data).read(RAW_HOURLY))


def daily_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """List the gaps in each ticker's clean daily history, where a "one-day" return spans several days."""
    return profiles.find_trading_gaps(get_clean_daily(Workspace.of(spark, data)))


def session_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each session's intraday bars with those expected from the market hours and bar interval."""
    workspace = Workspace.of(spark, data)
    market_hours = sessions.build_market_hours(
        workspace.read(MARKETS), workspace.read(MARKET_HOLIDAYS)
    )
    return sessions.compute_coverage(
        workspace.read(RAW_HOURLY),
        materialize(market_hours, "market-hours"),
        workspace.run_time,
    )


def raw_price_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile both raw price tables per ticker: row count, time range, duplicate timestamps and nulls."""
    workspace = Workspace.of(spark, data)
    return union_all(
        profiles.profile_bars(workspace.read(spec), spec.time).select(
            F.lit(grain).alias("grain"), "*"
        )
        for grain, spec in {"daily": RAW_DAILY, "hourly": RAW_HOURLY}.items()
    )


def approx_hourly_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the intraday table by month, using approximate distinct counts for speed."""
    return profiles.profile_by_month(Workspace.of(spark, data).read(RAW_HOURLY))


def _union_raw_and_landed_daily(workspace: Workspace) -> DataFrame:
    return union_all(
        [workspace.read(RAW_DAILY), get_loadable_daily(workspace.read(LANDED_DAILY))]
    )


def _bar_hash() -> Column:
    return F.xxhash64(*RAW_DAILY.columns).alias("bar_hash")


def _record_deletions(workspace: Workspace, spec: TableSpec, plan: DataFrame) -> None:
    workspace.record(REPAIR_REPORTS, plan.withColumn("table_name", F.lit(spec.name)))
