"""Exact and approximate profiling of price tables: row counts, ranges, duplicates, gaps and nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.catalog import BAR_VALUE_COLUMNS, HOURLY_KEY
from candlemill.functions.tickers import extract_market
from candlemill.functions.times import to_utc_date
from candlemill.operators.features import daily_window, unbounded_window
from candlemill.operators.frames import full_outer_join_all
from candlemill.operators.quality import has_missing_price

NULL_COUNT_COLUMNS = [f"null_{name}" for name in BAR_VALUE_COLUMNS]
# 2**14 HyperLogLog registers give a standard error of 0.8 percent using at most 8 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def profile_bars(bars: DataFrame, time_col: str) -> DataFrame:
    """Compute each ticker's row count, time range, duplicate timestamp count and per-column null counts.

    The distinct count shuffles only the ticker and time columns; the other statistics are pre-aggregated map-side.
    """
    totals = bars.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        F.min(time_col).cast("timestamp_ntz").alias("first_ts"),
        F.max(time_col).cast("timestamp_ntz").alias("last_ts"),
        *[
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in BAR_VALUE_COLUMNS
        ],
    )
    distinct_counts = bars.groupBy("ticker").agg(
        F.count_distinct(time_col).alias("n_times")
    )
    duplicate_count = (F.col("n_rows") - F.col("n_times")).alias("duplicate_timestamps")
    joined = full_outer_join_all([totals, distinct_counts], ["ticker"])
    return joined.select(
        "ticker", "n_rows", "first_ts", "last_ts", duplicate_count, *NULL_COUNT_COLUMNS
    )


def summarize_cleaning(raw: DataFrame, clean: DataFrame, time_col: str) -> DataFrame:
    """Return each raw ticker's row counts before and after cleaning, with a profile of its cleaned rows."""
    raw_counts = raw.groupBy("ticker").agg(F.count("*").alias("raw_rows"))
    clean_profile = profile_bars(clean, time_col).withColumnRenamed(
        "n_rows", "clean_rows"
    )
    return full_outer_join_all([raw_counts, clean_profile], ["ticker"]).fillna(0)


def find_duplicate_keys(hourly: DataFrame) -> DataFrame:
    """Return duplicate intraday keys with their number of distinct versions and their first and last close."""
    versions = hourly.groupBy(*HOURLY_KEY, *BAR_VALUE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("ingest_seq").alias("least"),
        F.max("ingest_seq").alias("greatest"),
    )
    key_stats = versions.groupBy(*HOURLY_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("least").alias("first_seq"),
        F.max("greatest").alias("last_seq"),
        F.min_by("close", "least").alias("first_close"),
        F.max_by("close", "greatest").alias("last_close"),
    )
    return key_stats.where(F.col("n_rows") > 1)


def find_trading_gaps(daily: DataFrame) -> DataFrame:
    """Find gaps of missed trading days between a ticker's consecutive bars, and report the ``calendar`` used.

    The 'market' calendar is every date with any bar in that market, so no weekend or holiday list is needed. A ticker
    that is alone in its market, or has none, uses 'own_weekdays': the days of the week on which it has any bar.
    """
    bars = daily.select("ticker", "date", extract_market("ticker").alias("market"))
    market_dates = bars.groupBy("market", "date").agg(
        F.min("ticker").alias("least"), F.max("ticker").alias("greatest")
    )
    market_window = Window.partitionBy("market")
    has_multiple_tickers = F.min("least").over(market_window) < F.max("greatest").over(
        market_window
    )
    day_no = F.when(
        has_multiple_tickers, F.row_number().over(market_window.orderBy("date"))
    )
    bar_pairs = bars.join(
        market_dates.select("market", "date", day_no.alias("day_no")),
        ["market", "date"],
        "left",
    ).select(
        "ticker",
        F.lag("date").over(daily_window()).alias("last_before"),
        F.col("date").alias("first_after"),
        (F.col("day_no") - F.lag("day_no").over(daily_window()) - 1).alias(
            "market_days"
        ),
        F.collect_set(F.weekday("date")).over(unbounded_window()).alias("weekdays"),
    )
    date_range = F.sequence("last_before", "first_after")
    expected_dates = F.filter(
        date_range, lambda day: F.array_contains("weekdays", F.weekday(day))
    )
    return bar_pairs.select(
        "ticker",
        "last_before",
        "first_after",
        F.coalesce("market_days", F.array_size(expected_dates) - 2).alias(
            "missed_days"
        ),
        F.when(F.col("market_days").isNull(), "own_weekdays")
        .otherwise("market")
        .alias("calendar"),
    ).where(F.col("missed_days") > 0)


def profile_by_month(hourly: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct counts per interval and month. Only sketches are shuffled."""
    return hourly.groupBy(
        "interval", F.trunc(to_utc_date("ts"), "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_missing_price()).alias("null_prices"),
        _approx_count_distinct("ticker").alias("n_tickers"),
        _approx_count_distinct("ticker", to_utc_date("ts")).alias("n_ticker_days"),
        _approx_count_distinct("ticker", "ts").alias("n_bars"),
    )


def compute_approx_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles in one pass, as rows of group, ``feature``, ``percentile``, ``n_rows`` and ``value``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in columns
    ]
    group_stats = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), F.array(*sketches).alias("sketches")
    )
    estimates = F.arrays_zip(F.lit(list(percentiles)), "estimates")
    return (
        group_stats.select(group_col, "n_rows", F.inline("sketches"))
        .select("*", F.inline(estimates).alias("percentile", "value"))
        .select(group_col, "feature", "percentile", "n_rows", "value")
    )


def _approx_count_distinct(*columns: str | Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS))
