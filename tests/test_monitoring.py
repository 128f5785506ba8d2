"""Tests for health reports, metric logs and run documents. The malformed lines and documents are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from candlemill.catalog import HEALTH_REPORTS, METRIC_POINTS, PREDICTION_LOG
from candlemill.plans import monitoring
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.rows import (
    NOW,
    make_daily_row,
    make_price_history,
    make_log_row,
    moment,
    values,
    version,
)


@pytest.fixture
def workspace(workspace_with):
    model_ages = {
        "FINE": timedelta(days=7, hours=23),
        "OLD": timedelta(days=8),
        "EARLY": -timedelta(hours=1),
    }
    models = [
        (ticker, NOW - age, horizon)
        for ticker, age in model_ages.items()
        for horizon in ("short", "long")
    ]
    models.append(("HALF", NOW - timedelta(days=99), "short"))
    return workspace_with(
        raw_daily_prices=[
            *make_price_history("FINE", 70),
            *make_price_history("OLD", 14, "2026-03-17"),
            make_daily_row("NULL", "2026-03-20", None),
        ],
        model_versions=[version(seq, *model) for seq, model in enumerate(models)],
        prediction_log=[
            make_log_row(1, "FINE", "2026-03-01", 0.1, 0.1),
            make_log_row(2, "FINE", "2026-03-02", 0.2, 0.3),
        ],
    )


def test_health_rules_at_threshold_boundaries(spark, workspace):
    assert_matches_reference(
        monitoring.model_staleness(spark, workspace),
        workspace.source,
        "model_staleness",
    )
    alerts_df = monitoring.health_alerts(spark, workspace).where(
        "ticker IN ('FINE', 'OLD', 'HALF')"
    )
    assert values(alerts_df, "ticker", "rule", "value") == [
        ("HALF", "degraded_model", 0.0),
        ("HALF", "low_quality", 0.0),
        ("HALF", "stale_features", 999.0),
        ("OLD", "degraded_model", 0.0),
        ("OLD", "stale_features", 3.0),
        ("OLD", "stale_model", 8.0),
    ]


def test_health_check_alerts_on_unreadable_source_and_keeps_earlier_reports(
    spark, workspace
):
    assert_matches_reference(
        monitoring.health_check(spark, workspace), workspace.source, "health_check"
    )
    Path(workspace.table(PREDICTION_LOG).source).write_text("not Parquet at all")
    monitoring.health_check(
        spark, replace(workspace, run_time=NOW + timedelta(minutes=1))
    )
    healthy, unhealthy = (
        workspace.read(HEALTH_REPORTS)
        .where("ticker = 'FINE'")
        .orderBy("checked_at")
        .collect()
    )
    assert (healthy.critical_alerts, healthy.alerts) == (0, [])
    assert unhealthy.models_available and unhealthy.alerts[0].severity == "critical"
    assert unhealthy.alerts[0].message.startswith("The prediction log cannot be read")


def test_health_check_reports_when_all_sources_are_missing(spark, workspace_with):
    assert values(
        monitoring.health_check(spark, workspace_with()), "ticker", "critical_alerts"
    ) == [("*", 4)]


def make_metric_line(
    timestamp: str, value: object, name: object = "loss", **extra_fields
) -> str:
    return json.dumps(
        {"timestamp": timestamp, "name": name, "value": value, **extra_fields}
    )


def make_metric_line_rows(lines: list[str]) -> list[dict]:
    return [
        {"line_seq": seq, "ticker": "A", "line": line} for seq, line in enumerate(lines)
    ]


def test_metric_history_returns_only_valid_recent_points(spark, workspace_with):
    recent_ts = "2026-03-19T10:00:00"
    lines = [
        make_metric_line("2026-03-13T22:00:00.000001", 1, tags={"k": "v"}),
        make_metric_line("2026-03-12T23:30:00-23:00", 2.5, tags=None),
        '{"value": 3, "tags": [], "name": "dur\\u00e9e", "timestamp": "2027-01-01T00:00:00"}',
        make_metric_line("2026-03-13T22:00:00", 4),
        *[
            make_metric_line(recent_ts, value)
            for value in (None, float("nan"), "5", True)
        ],
        *[
            make_metric_line(recent_ts, 1, name=7),
            make_metric_line("unknown", 1),
            make_metric_line(recent_ts, 1)[:-1],
            make_metric_line(recent_ts, 1) * 2,
            "",
        ],
    ]
    points_df = monitoring.metric_history(
        spark, workspace_with(metric_lines=make_metric_line_rows(lines))
    )
    assert_same_rows(
        points_df.drop("ticker"),
        [
            (0, "loss", moment("2026-03-13 22:00:00.000001"), 1.0, {"k": "v"}),
            (1, "loss", moment("2026-03-13 22:30"), 2.5, {}),
            (2, "durée", moment("2027-01-01"), 3.0, {}),
        ],
    )


def test_latest_value_and_trend_use_file_line_order(spark, workspace_with, tmp_path):
    (tmp_path / "ticker=A").mkdir()
    lines = [
        make_metric_line("2026-03-19T10:00:00", 3),
        make_metric_line("2026-03-20T10:00:00", 1),
        make_metric_line("2026-03-18T10:00:00", 2),
    ]
    (tmp_path / "ticker=A" / "loss.jsonl").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    try:
        report_rows = monitoring.metrics_report(
            spark, workspace_with(), folder=str(tmp_path)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(report_rows, [("A", "loss", 3, 2.0, 1.0, 3.0, 2.0, 1.0, "down")])


def test_metric_store_partitions_by_name_and_keeps_existing_points(
    spark, workspace_with, caplog
):
    names = ["fetch_ms", "Fetch_MS", "durée", "durèe", "", "a/b=c", "x" * 400]
    ts = "2026-03-01T09:00:00.250001"
    workspace = workspace_with(
        metric_lines=make_metric_line_rows(
            [*[make_metric_line(ts, 1, name, tags={"k": ""}) for name in names], "{"]
        )
    )
    monitoring.store_metric_points(spark, workspace)
    summary_df = monitoring.store_metric_points(spark, workspace)
    assert_same_rows(
        summary_df, [("A", name, 2, 2, moment(ts), moment(ts)) for name in names]
    )
    partition_dirs = {
        Path(path).parent.name.lower()
        for path in workspace.read(METRIC_POINTS).inputFiles()
    }
    assert len(partition_dirs) == len(names)
    assert "skipped 1 lines" in caplog.text


def test_saved_metric_is_latest_in_history_and_report(spark, workspace_with):
    lines = [
        make_metric_line("2026-03-01T09:00:00", 1, "fetch_ms"),
        make_metric_line("2027-01-01T09:00:00", 5, "fetch_ms"),
    ]
    workspace = workspace_with(metric_lines=make_metric_line_rows(lines))
    monitoring.store_metric_points(spark, workspace)
    monitoring.save_metric(spark, workspace, ticker="A", name="fetch_ms", value=0.5)
    monitoring.save_metric(
        spark, workspace, ticker="A", name="fetch_ms", value=3, tags=["by=a=b"]
    )
    recent_points = (
        monitoring.metric_history(spark, workspace, name="fetch_ms", store=True)
        .orderBy("append_order")
        .collect()
    )
    assert [(row.value, row.tags) for row in recent_points] == [
        (5.0, {}),
        (0.5, {}),
        (3.0, {"by": "a=b"}),
    ]
    report_df = monitoring.metrics_report(spark, workspace, store=True)
    assert values(report_df, "n_points", "latest_value", "trend") == [(4, 3.0, "up")]
    assert monitoring.metric_history(
        spark, workspace, name="Fetch_MS", store=True
    ).isEmpty()


def test_duplicate_json_keys_use_last_value(spark, workspace_with):
    line = '{"timestamp": "2026-03-20T09:00:00", "name": "a", "value": 1, "value": 2, "tags": {"k": "x", "k": "y"}}'
    (point,) = monitoring.metric_history(
        spark, workspace_with(metric_lines=make_metric_line_rows([line]))
    ).collect()
    assert (point.value, point.tags) == (2.0, {"k": "y"})


def test_malformed_run_document_is_treated_as_missing(spark, workspace_with, tmp_path):
    message = 'a "long"\nübertrag ' * 500
    stages = [
        {
            "stage": "a",
            "rows_processed": "many",
            "timestamp": "soon",
            "error_message": message,
        },
        None,
    ]
    stages.append({"rows_processed": 2**53 + 1, "duration_seconds": 2})
    result_json = json.dumps(
        {
            "status": "success",
            "total_duration_seconds": 1.5,
            "timestamp": "2026-03-01T09:00:00",
        }
    )
    stages_json = json.dumps(stages, indent=2)
    runs = {
        "1": (stages_json, result_json),
        "2": (stages_json[:-1], result_json[:-1]),
        "3": (result_json, "[]"),
    }
    for run_id, documents in runs.items():
        run_dir = tmp_path / "ticker=A" / f"run_id={run_id}"
        run_dir.mkdir(parents=True)
        for filename, document in zip(["metrics.json", "results.json"], documents):
            (run_dir / filename).write_text(document)

    workspace = workspace_with()
    assert_same_rows(
        monitoring.run_stage_ledger(spark, workspace, folder=str(tmp_path)),
        [
            ("A", "1", 1, None, "a", None, None, None, message),
            ("A", "1", 2, None, None, None, None, None, None),
            ("A", "1", 3, None, None, None, 2**53 + 1, 2.0, None),
        ],
    )
    assert_same_rows(
        monitoring.run_history(spark, workspace, folder=str(tmp_path)),
        [
            ("A", "1", 3, "success", 1.5, 3, moment("2026-03-01 09:00")),
            ("A", "2", 2, "unknown", 0.0, 0, None),
            ("A", "3", 1, "unknown", 0.0, 0, None),
        ],
    )
