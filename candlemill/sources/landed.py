"""Parse raw landed bars, which have string timestamps and double values, into typed bars."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import BAR_VALUE_COLUMNS, DAILY_INTERVAL, PRICE_COLUMNS
from candlemill.functions.numbers import finite_or_null, whole
from candlemill.functions.times import in_date_range, parse_bar_time, parse_written_day
from candlemill.operators.frames import (
    lower_case_columns,
    find_missing_columns,
    require_columns,
    with_column_evaluated_once,
)

log = logging.getLogger(__name__)

REQUIRED_VALUE_COLUMNS = [name for name in BAR_VALUE_COLUMNS if name != "adj_close"]


def parse_landed_hourly(landed_df: DataFrame) -> DataFrame:
    """Parse all landed intraday rows, with ``ts`` in UTC or null if invalid. Raise if a required column is missing."""
    landed_df = _validate_hourly_schema(landed_df)
    parsed_df = with_column_evaluated_once(
        landed_df, "ts", parse_bar_time(F.col("ts_text"))
    )
    return parsed_df.select(
        "ticker", "ts", "interval", *_bar_value_columns(landed_df), "landing_seq"
    )


def parse_landed_daily(landed_df: DataFrame) -> DataFrame:
    """Parse all landed daily rows, with ``date`` null if invalid. Missing value columns only log a warning."""
    landed_df = lower_case_columns(landed_df)
    require_columns(
        landed_df, ["landing_seq", "ticker", "date_text"], "the fetched daily bars"
    )
    if missing := find_missing_columns(landed_df, BAR_VALUE_COLUMNS):
        log.warning("The fetched daily bars lack %s", ", ".join(missing))
        landed_df = landed_df.withColumns(
            {name: F.lit(None) for name in missing if name in REQUIRED_VALUE_COLUMNS}
        )
    parsed_df = with_column_evaluated_once(
        landed_df, "date", parse_written_day(F.col("date_text"))
    )
    return parsed_df.select(
        "ticker", "date", *_bar_value_columns(landed_df), "landing_seq"
    )


def get_loadable_hourly(landed_df: DataFrame) -> DataFrame:
    """Return the typed intraday rows that have a ticker and a timestamp, including duplicates."""
    return parse_landed_hourly(landed_df).where(_has_ticker() & F.col("ts").isNotNull())


def get_loadable_hourly_between(
    landed_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the loadable intraday rows within a UTC date range.

    UTC offsets are less than a day, so a string range filter at the scan drops most other rows before parsing.
    """
    lower_bound = str(start_date - timedelta(days=1))
    upper_bound = str(end_date + timedelta(days=2))
    candidates_df = _validate_hourly_schema(landed_df).where(
        F.col("ts_text").between(lower_bound, upper_bound)
    )
    return get_loadable_hourly(candidates_df).where(
        in_date_range("ts", start_date, end_date)
    )


def get_loadable_daily(landed_df: DataFrame) -> DataFrame:
    """Return the typed daily rows that have a ticker and a date, including duplicates."""
    return parse_landed_daily(landed_df).where(
        _has_ticker() & F.col("date").isNotNull()
    )


def with_load_status(
    landed_hourly_df: DataFrame, landed_daily_df: DataFrame
) -> DataFrame:
    """Return the distinct typed rows of both grains, with a ``status`` indicating whether each can be loaded."""
    hourly_df = (
        parse_landed_hourly(landed_hourly_df)
        .distinct()
        .withColumn("grain", F.lit("hourly"))
    )
    daily_df = parse_landed_daily(landed_daily_df).distinct()
    daily_df = daily_df.withColumns(
        {
            "grain": F.lit("daily"),
            "interval": F.lit(DAILY_INTERVAL),
            "ts": F.col("date").cast("timestamp_ntz"),
        }
    )
    status = (
        F.when(~_has_ticker(), "no_ticker")
        .when(F.col("ts").isNull(), "bad_time")
        .otherwise("ok")
    )
    columns = [
        "grain",
        "landing_seq",
        "ticker",
        "interval",
        "ts",
        *BAR_VALUE_COLUMNS,
        status.alias("status"),
    ]
    return hourly_df.select(columns).union(daily_df.select(columns))


def _validate_hourly_schema(landed_df: DataFrame) -> DataFrame:
    landed_df = lower_case_columns(landed_df)
    required = ["landing_seq", "ticker", "interval", "ts_text", *REQUIRED_VALUE_COLUMNS]
    require_columns(landed_df, required, "the fetched intraday bars")
    return landed_df


def _has_ticker() -> Column:
    return F.col("ticker").isNotNull() & (F.col("ticker") != "")


def _bar_value_columns(landed_df: DataFrame) -> list[Column]:
    """Build the typed value columns. An absent ``adj_close`` column falls back to ``close``; nulls are not filled."""
    values = {
        name: F.col(name if name in landed_df.columns else "close").try_cast("double")
        for name in BAR_VALUE_COLUMNS
    }
    return [
        *(finite_or_null(values[name]).alias(name) for name in PRICE_COLUMNS),
        whole(values["volume"]).alias("volume"),
    ]
