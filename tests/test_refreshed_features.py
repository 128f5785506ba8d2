"""Tests that refreshed features are encoded efficiently and reused by the health check without recomputation."""

import pyarrow.parquet as pq
import pytest

from candlemill.catalog import FEATURES, RAW_DAILY
from candlemill.operators.frames import create_literal_df
from candlemill.plans.daily_run import refresh_run
from candlemill.plans.features import features_daily
from candlemill.plans.monitoring import feature_quality
from tests.comparing import assert_same_rows
from tests.rows import make_daily_row, make_price_history, values


@pytest.mark.parametrize("nameless_bars", [20, 105])
def test_feature_quality_reuses_stored_features_until_prices_change(
    spark, workspace_with, nameless_bars
):
    null_ticker_bars = [
        bar | {"ticker": None} for bar in make_price_history("N", nameless_bars)
    ]
    bars = (
        make_price_history("A", 120, "2026-03-19")
        + make_price_history("B", 30)
        + null_ticker_bars
    )
    workspace = workspace_with(raw_daily_prices=bars, raw_hourly_prices=[])
    expected = feature_quality(spark, workspace).collect()

    refresh_run(spark, workspace)
    scores_df = feature_quality(spark, workspace)
    assert_same_rows(scores_df, expected)
    feature_files = set(workspace.read(FEATURES).inputFiles())
    assert feature_files and feature_files <= set(scores_df.inputFiles())

    workspace.table(RAW_DAILY).append(
        create_literal_df(spark, RAW_DAILY.types, [make_daily_row("A", "2026-03-20")])
    )
    assert ("A", 121) in values(
        feature_quality(spark, workspace), "ticker", "total_rows"
    )


def test_dictionary_encoding_applies_to_prices_but_not_features(spark, workspace_with):
    workspace = workspace_with(
        raw_daily_prices=[bar | {"close": 10.0} for bar in make_price_history("A", 60)]
    )
    paths = features_daily(spark, workspace).inputFiles()
    columns = [
        column
        for path in paths
        for column in pq.read_metadata(path).row_group(0).to_dict()["columns"]
    ]
    dict_encoded_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert {"ticker", "close"} <= dict_encoded_columns
    assert dict_encoded_columns.isdisjoint(workspace.settings.features.table_columns)
