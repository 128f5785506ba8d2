"""Tests for physical plan properties that affect scalability: scans, shuffles, sorts and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from candlemill import Workspace
from candlemill.catalog import RAW_DAILY, RAW_HOURLY
from candlemill.plans import (
    daily_bars,
    datasets,
    features,
    forecast_reports,
    lookups,
    quality,
)
from candlemill.plans.upkeep import compact_tables
from tests.rows import NOW, make_hourly_row


def count_scanned_rows(df) -> int:
    df = df.select("*")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture
def plan_of(spark, snapshots):
    """Return a function that runs a job and returns its final physical plan as a string."""

    def get_executed_plan(job, **options) -> str:
        result_df = job(spark, str(snapshots / "sf0.001"), **options)
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )

    return get_executed_plan


@pytest.mark.parametrize(
    ("job", "options", "shuffles"),
    [
        (features.features_daily, {"mode": "run"}, 1),
        (datasets.dataset_long, {"mode": "run"}, 1),
        (datasets.configured_dataset, {}, 1),
        (datasets.purged_split, {}, 1),
        (datasets.naive_baseline_metrics, {}, 1),
        (forecast_reports.residual_histogram, {}, 2),
    ],
)
def test_windows_share_one_scan_and_one_sort(plan_of, job, options, shuffles):
    plan = plan_of(job, **options)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        shuffles,
        1,
    )
    assert "SinglePartition" not in plan and "Python" not in plan


def test_intraday_features_scan_once_and_reuse_exchange(plan_of):
    plan = plan_of(features.intraday_features)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "volume" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of(daily_bars.hourly_to_daily_ohlcv).rpartition("Exchange")[
        2
    ]
    assert re.search(r"HashAggregate.*partial_min_by", pre_shuffle_plan)


def test_latest_bars_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(lookups.latest_hourly_bars).rpartition("Exchange")[2],
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(ticker,ZYQX.RQ)" in plan_of(lookups.ticker_hourly_history)
    assert "GreaterThanOrEqual(ts,2026-03-19T00:00)" in plan_of(
        quality.qc_hourly_incremental
    )


def test_date_filter_prunes_most_of_intraday_table(spark, workspace_with):
    workspace = workspace_with(
        raw_hourly_prices=[make_hourly_row(0, "A", "2026-03-20 23:59")]
    )
    minute_offsets = F.explode(F.shuffle(F.sequence(F.lit(0), F.lit(200 * 1440 - 1))))
    bars_df = workspace.read(RAW_HOURLY).withColumn("ingest_seq", minute_offsets)
    workspace.replace(
        RAW_HOURLY,
        bars_df.withColumn("ts", F.col("ts") - F.make_dt_interval(mins="ingest_seq")),
    )

    today_df = workspace.read_dated(RAW_HOURLY).where(F.col("date") == workspace.today)
    assert len(today_df.collect()) == 1440
    assert count_scanned_rows(today_df) < 20 * 1440


def test_ticker_or_date_filter_prunes_most_of_compacted_table(spark, sample, tmp_path):
    workspace = Workspace(spark, str(tmp_path), sample, NOW)
    compact_tables(spark, workspace, tables=[RAW_DAILY.name, RAW_HOURLY.name])
    for spec in (RAW_DAILY, RAW_HOURLY):
        table = workspace.table(spec)
        n_rows, ticker = table.read().agg(F.count("*"), F.min("ticker")).first()
        assert 0 < count_scanned_rows(table.read([ticker])) < n_rows / 4
        assert 0 < count_scanned_rows(table.read_dated(workspace.today)) < n_rows / 4


def test_daily_rollup_does_not_sort(plan_of):
    assert "Sort" not in plan_of(daily_bars.hourly_to_daily_ohlcv)
