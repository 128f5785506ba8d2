"""Roll up intraday bars to daily bars and reconcile them with the daily table."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.catalog import BAR_VALUE_COLUMNS, DAILY_KEY
from candlemill.functions.numbers import composite_sort_key, relative_change
from candlemill.functions.tickers import extract_market
from candlemill.functions.times import to_utc_date, to_epoch_micros
from candlemill.operators.cleaning import deduplicate_bars
from candlemill.operators.frames import full_outer_join_all, union_all
from candlemill.operators.keys import join_lookup, exclude_existing_keys
from candlemill.operators.pruning import read_matching_ticker_days


def aggregate_ohlcv(bars: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate OHLCV values and ``n_bars`` per group. ``bars`` must not contain duplicate keys.

    Bars are ordered by timestamp, then by ingestion order. Nulls are ignored.
    """

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("position"))

    with_sort_key = bars.withColumn(
        "position",
        composite_sort_key(to_epoch_micros(F.col("ts")), F.col("ingest_seq")),
    )
    return with_sort_key.groupBy(*group_cols).agg(
        F.min_by("open", sort_key_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", sort_key_if_not_null("close")).alias("close"),
        F.max_by("adj_close", sort_key_if_not_null("adj_close")).alias("adj_close"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        F.count("*").alias("n_bars"),
    )


def aggregate_by_utc_day(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and UTC ``date``."""
    return aggregate_ohlcv(bars.withColumn("date", to_utc_date("ts")), DAILY_KEY)


def aggregate_by_session_day(bars: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and local date in its market's time zone.

    The market is the ticker's suffix after the last dot. Unknown markets default to UTC.
    """
    with_time_zone = join_lookup(
        bars.withColumn("market", extract_market("ticker")),
        markets,
        ["market"],
        spread_by=["ticker", "ts"],
    )
    with_time_zone = with_time_zone.fillna({"time_zone": "UTC"})
    local_date = to_utc_date(F.convert_timezone(F.lit("UTC"), F.col("time_zone"), "ts"))
    return aggregate_ohlcv(
        with_time_zone.withColumn("session_date", local_date),
        ["ticker", "session_date", "time_zone"],
    )


def find_days_after_last_stored(date_ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each ticker's dates in the intraday ``date_ranges`` after its last daily bar, or all if it has none."""
    joined = full_outer_join_all(
        [date_ranges, daily.groupBy("ticker").agg(F.max("date").alias("last_stored"))],
        ["ticker"],
    )
    start_date = F.greatest("first_day", F.date_add("last_stored", 1))
    stale_tickers = joined.where(start_date <= F.col("last_day"))
    return stale_tickers.select(
        "ticker", F.explode(F.sequence(start_date, "last_day")).alias("date")
    )


def find_missing_days(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return ticker-date pairs with intraday rows but no daily row, regardless of age. Reads only key columns."""
    return exclude_existing_keys(hourly.select(*DAILY_KEY).distinct(), daily, DAILY_KEY)


def build_daily_bars(
    read_hourly_since: Callable[[date | None], DataFrame], ticker_days: DataFrame
) -> DataFrame:
    """Build daily bars for the given ticker-date pairs. The rollup shuffles only the matching intraday rows."""
    return aggregate_by_utc_day(
        deduplicate_bars(read_matching_ticker_days(read_hourly_since, ticker_days))
    ).drop("n_bars")


def find_daily_upserts(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the rolled-up bars to upsert into the daily table, with ``action`` set to 'inserted' or 'updated'.

    A stored daily bar with less volume than its intraday bars was written before its session ended.
    """
    stored = daily.select(
        *DAILY_KEY,
        F.col("volume").alias("stored_volume"),
        F.lit(True).alias("is_stored")
    )
    action = F.when(F.col("is_stored").isNull(), "inserted").when(
        F.col("stored_volume") < F.col("volume"), "updated"
    )
    with_action = rollup.join(stored, list(DAILY_KEY), "left").select(
        *DAILY_KEY, *BAR_VALUE_COLUMNS, action.alias("action")
    )
    return with_action.where(F.col("action").isNotNull())


def reconcile(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare the daily table with the rolled-up bars per ticker, within that ticker's rollup date range.

    Both sides are shuffled once, by ticker, so group size is bounded by the number of calendar days. The date
    range window, date matching and totals all reuse that partitioning.
    """
    values = F.struct("close", "volume")
    combined = union_all(
        [
            rollup.select(*DAILY_KEY, values.alias("rolled")),
            daily.select(*DAILY_KEY, values.alias("stored")),
        ]
    )
    in_rollup = F.col("rolled").isNotNull()
    in_daily = F.col("stored").isNotNull()
    rollup_date = F.when(in_rollup, F.col("date"))
    ticker_window = Window.partitionBy("ticker")
    in_date_range = F.col("date").between(
        F.min(rollup_date).over(ticker_window), F.max(rollup_date).over(ticker_window)
    )
    ticker_days = (
        combined.withColumn("in_span", in_date_range)
        .where("in_span")
        .groupBy(*DAILY_KEY)
        .agg(
            *[
                F.any_value(side, ignoreNulls=True).alias(side)
                for side in ("rolled", "stored")
            ]
        )
    )
    return ticker_days.groupBy("ticker").agg(
        F.count_if(in_rollup & in_daily).alias("days_both"),
        F.count_if(~in_daily).alias("days_hourly_only"),
        F.count_if(~in_rollup).alias("days_daily_only"),
        F.count_if(F.col("stored.volume") < F.col("rolled.volume")).alias(
            "days_short_volume"
        ),
        F.max(
            F.abs(relative_change(F.col("stored.close"), F.col("rolled.close")))
        ).alias("max_close_gap"),
    )
