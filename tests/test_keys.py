"""Tests for the key-based operators, including code paths used only for large or skewed data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candlemill.catalog import RAW_DAILY
from candlemill.operators import keys, pruning
from candlemill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.rows import make_daily_row, day, values


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.sql(
        "VALUES ('k', 1, 2, NULL), ('k', 2, 1, 5.0D), ('k', 3, 1, 6.0D) AS t(key, a, b, value)"
    )
    assert values(keys.first_per_key(df, ["key"], "a"), "a", "value") == [(1, None)]
    assert values(keys.last_per_key(df, ["key"], "a"), "a", "value") == [(3, 6.0)]
    assert values(keys.first_per_key(df, ["key"], "b", "a"), "a", "value") == [(2, 5.0)]


def test_join_lookup_matches_left_join_with_and_without_broadcast(spark, monkeypatch):
    skewed_df = spark.range(600).select(
        "id", F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 9).alias("key")
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("fact")
    )
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert_same_rows(
        keys.join_lookup(skewed_df, lookup_df, ["key"], ["id"]), expected_df
    )
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 10)
    assert_same_rows(
        keys.join_lookup(skewed_df, lookup_df, ["key"], ["id"]), expected_df
    )


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_pruning_returns_only_rows_matching_batch_keys(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_BYTES", max_bytes)
    dates = [day("2020-01-01") + timedelta(offset) for offset in range(1000)]
    stored_df = create_literal_df(
        spark,
        RAW_DAILY.types,
        [make_daily_row(ticker, date) for ticker in "AB" for date in dates],
    )
    batch_keys = [("A", dates[i * i]) for i in range(30)]
    batch_df = create_literal_df(
        spark, RAW_DAILY.types, [make_daily_row(*key) for key in batch_keys]
    )
    matched_df = pruning.read_matching_ticker_days(
        lambda since: stored_df.where(F.col("date") >= since), batch_df
    )
    assert values(matched_df, "ticker", "date") == batch_keys
    assert pruning.read_matching_ticker_days(
        lambda _: stored_df, batch_df.limit(0)
    ).isEmpty()


def test_increasing_ids_are_unique_and_ordered_with_duplicate_sort_keys(spark):
    df = spark.range(900, numPartitions=5).select(
        F.greatest(F.lit(0), (F.col("id") * 37) % 100 - 50).alias("order")
    )
    rows_with_ids = values(
        keys.with_increasing_id(df, "number", 1000, ["order"]), "number", "order"
    )
    ids, sort_keys = zip(*rows_with_ids)
    assert len(set(ids)) == 900 and ids[0] > 1000
    assert list(sort_keys) == sorted(sort_keys)
