"""Tests for the command-line interface."""

import pytest

from candlemill import cli
from candlemill.catalog import FEATURES
from tests.rows import day, make_price_history, make_landed_row, values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_job(workspace, command: str) -> int:
        return cli.main(
            [
                *command.split(),
                "--warehouse",
                workspace.warehouse,
                "--source",
                workspace.source,
            ]
        )

    return run_job


def test_job_applies_options_run_time_and_ticker_filter(
    spark, workspace_with, run, tmp_path
):
    landed_rows = [
        make_landed_row(1, "A", "2019-06-01"),
        make_landed_row(2, "A", "2018-06-01"),
        make_landed_row(3, "A", "2020-01-02"),
    ]
    workspace = workspace_with(
        landed_daily_bars=[*landed_rows, make_landed_row(4, "B", "2019-06-01")]
    )
    command = f"backfill_daily --years 1 --run-time 2020-01-02T03:00+09:00 --tickers A C --output {tmp_path}/result"
    assert run(workspace, command) == 0
    assert values(spark.read.parquet(f"{tmp_path}/result"), "ticker", "date") == [
        ("A", day("2019-06-01"))
    ]


def test_preview_uses_config_and_does_not_write(workspace_with, run, tmp_path, capsys):
    workspace = workspace_with(raw_daily_prices=make_price_history("A", 30))
    (tmp_path / "settings.json").write_text('{"features": {"sma_periods": [3]}}')
    assert (
        run(
            workspace,
            f"features_daily --mode preview --config {tmp_path}/settings.json",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "sma_3" in stdout and stdout.count("|A ") == 5
    assert not workspace.table(FEATURES).exists()


def test_expected_failure_prints_error_and_exits_nonzero(workspace_with, run, capsys):
    assert run(workspace_with(), "clean_daily") == 1
    assert "There is no table raw_daily_prices" in capsys.readouterr().err
