"""Test stored tables: atomic writes on top of a read-only source."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill import Settings, files
from candlemill.catalog import RAW_DAILY, TableSpec
from candlemill.errors import SPARK_FAILURES, MissingColumnsError, MissingTableError
from candlemill.operators.frames import create_literal_df
from candlemill.plans.upkeep import compact_tables, init_tables, read_table
from tests.comparing import assert_same_rows
from tests.rows import make_daily_row, make_price_history, moment, values


@pytest.fixture
def workspace(workspace_with):
    return workspace_with(
        raw_daily_prices=[
            make_daily_row("A", "2026-01-01", 1.0),
            make_daily_row("B", "2026-01-01", 2.0),
        ]
    )


@pytest.fixture
def bars(spark):
    return lambda *rows: create_literal_df(spark, RAW_DAILY.types, rows)


def test_writes_apply_in_order_without_affecting_earlier_snapshots(workspace, bars):
    table = workspace.table(RAW_DAILY)
    snapshot_df = table.read()
    table.append(bars(make_daily_row("A", "2026-01-02", 3.0)))
    table.upsert(
        bars(
            make_daily_row("A", "2026-01-01", 4.0),
            make_daily_row("A", "2026-01-02", 5.0),
        )
    )
    table.upsert(bars(make_daily_row("A", "2026-01-02", 6.0)))
    assert values(table.read(), "close") == [2.0, 4.0, 6.0]
    table.replace(table.read().where("close > 2"))
    assert values(table.read(), "close") == [4.0, 6.0]
    assert values(snapshot_df, "close") == [1.0, 2.0]


def test_replace_overwrites_only_selected_tickers(workspace, bars):
    written_df = replace(workspace, tickers=["A"]).replace(
        RAW_DAILY, bars(make_daily_row("A", "2026-02-01", 9.0))
    )
    workspace.table(RAW_DAILY).append(bars(make_daily_row("A", "2026-02-02", 10.0)))
    assert written_df.count() == 1
    assert values(workspace.read(RAW_DAILY), "ticker", "close") == [
        ("A", 9.0),
        ("A", 10.0),
        ("B", 2.0),
    ]


def test_failed_write_leaves_table_unchanged(workspace, bars):
    table = workspace.table(RAW_DAILY)
    with pytest.raises(SPARK_FAILURES):
        table.replace(table.read().withColumn("close", F.raise_error("lost")))
    table.append(bars(make_daily_row("C", "2026-01-01", 3.0)))
    assert values(table.read(), "close") == [1.0, 2.0, 3.0]


def test_read_ignores_files_without_manifest(workspace, bars):
    table = workspace.table(RAW_DAILY)
    bars(make_daily_row("C", "2026-01-01")).write.parquet(
        f"{table.path}/write=1_00000000"
    )
    assert values(table.read(), "ticker") == ["A", "B"]


def test_append_is_idempotent_for_replayed_batch(workspace, bars):
    table = workspace.table(RAW_DAILY)
    for _ in range(2):
        assert values(
            table.append(bars(make_daily_row("C", "2026-01-01")), batch="stream-7"),
            "ticker",
        ) == ["C"]
    assert values(table.read(), "ticker") == ["A", "B", "C"]


def test_write_rejects_missing_schema_columns(workspace):
    with pytest.raises(MissingColumnsError, match="volume"):
        workspace.replace(RAW_DAILY, workspace.read(RAW_DAILY).drop("volume"))


def test_compaction_preserves_rows_and_superseded_files(spark, workspace, bars):
    workspace.table(RAW_DAILY).upsert(bars(make_daily_row("A", "2026-01-01", 4.0)))
    (superseded_dir,) = values(
        compact_tables(spark, workspace, tables=[RAW_DAILY.name]), "superseded_folder"
    )
    assert Path(superseded_dir).is_dir() and Path(superseded_dir).name.startswith(
        "write=1_"
    )
    assert values(read_table(spark, workspace, table=RAW_DAILY.name), "close") == [
        2.0,
        4.0,
    ]


def test_reading_missing_table_raises_until_initialized(spark, workspace_with):
    workspace = workspace_with()
    with pytest.raises(MissingTableError):
        workspace.read(RAW_DAILY)
    assert values(init_tables(spark, workspace), "created") == [True, True]
    assert values(init_tables(spark, workspace), "created") == [False, False]
    assert dict(workspace.read(RAW_DAILY).dtypes) == RAW_DAILY.types
    assert workspace.read(RAW_DAILY).isEmpty()


def test_init_without_source_does_not_shadow_source_data(spark, workspace):
    init_tables(spark, replace(workspace, source=None))
    assert values(workspace.read(RAW_DAILY), "ticker") == ["A", "B"]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip(spark, workspace, file_format):
    spec = TableSpec(
        "awkward",
        {"ticker": "string", "value": "double", "ts": "timestamp_ntz"},
        format=file_format,
    )
    # Synthetic tickers that cover text serialization edge cases.
    tickers = [
        " padded ",
        "",
        None,
        'say "a,b"',
        "two\nlines",
        "a\r\nb\rc",
        "back\\slash",
        "#hash",
        "Ünï&CO.NQ",
    ]
    rows = [
        {
            "ticker": ticker,
            "value": 0.1 + 0.2,
            "ts": moment("2026-03-08 02:30:00.000001"),
        }
        for ticker in tickers
    ]
    input_df = create_literal_df(spark, spec.types, [*rows, {"ticker": "no values"}])
    workspace.replace(spec, input_df)
    assert_same_rows(workspace.read(spec), input_df)
    assert set(values(workspace.read(spec), "value")) == {0.1 + 0.2, None}


def test_upsert_rewrites_only_affected_partition_and_reads_do_not_shuffle(
    workspace, bars
):
    table = workspace.table(RAW_DAILY)
    table.replace(
        bars(
            *[
                make_daily_row(ticker, f"{year}-01-01")
                for ticker in "ABCDEF"
                for year in (2016, 2026)
            ]
        )
    )
    files_before = set(table.read().inputFiles())
    for price in (1.0, 2.0, 3.0):
        table.upsert(bars(make_daily_row("A", "2026-01-01", price)))
    result_df = table.read()
    assert (
        len(files_before - set(result_df.inputFiles()))
        == len(set(result_df.inputFiles()) - files_before)
        == 1
    )
    assert values(result_df, "close") == [3.0] + [10.0] * 11
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_new_partition_settings_apply_only_after_full_replace(workspace, bars):
    workspace.replace(
        RAW_DAILY, bars(*make_price_history("A", 3), *make_price_history("B", 3))
    )
    fine_grained_settings = Settings.from_json(
        '{"storage": {"ticker_buckets": 101, "daily_period_days": 1}}'
    )
    table = replace(workspace, settings=fine_grained_settings).table(RAW_DAILY)
    table.upsert(
        bars(make_daily_row("A", "2026-03-20"), make_daily_row("A", "2026-03-21"))
    )
    assert table.read(["A"]).count() == 4
    table.replace(table.read())
    assert table.read(["A"]).count() == 4 and len(table.read().inputFiles()) == 7


def test_finds_last_file_number(spark, tmp_path):
    for count in range(10):
        assert (
            files.find_last_file_number(spark, lambda number: f"{tmp_path}/{number}")
            == count
        )
        (tmp_path / str(count + 1)).touch()
