"""Clean raw bars for feature computation: one row per key, with a non-null close and adjusted close.

Caller-supplied bars may have string or timezone-aware timestamps. Rows with a null or unparseable time are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import BAR_VALUE_COLUMNS, CLEAN_DAILY, DAILY_KEY, HOURLY_KEY
from candlemill.functions.times import (
    to_utc_date,
    parse_bar_time,
    parse_written_day,
    without_zone,
)
from candlemill.operators.frames import (
    lower_case_columns,
    find_missing_columns,
    require_columns,
)
from candlemill.operators.keys import first_per_key


def deduplicate_bars(hourly_df: DataFrame) -> DataFrame:
    """Keep the first ingested row for each intraday bar, dropping later revisions and duplicates."""
    return first_per_key(hourly_df, HOURLY_KEY, "ingest_seq")


def clean_daily_bars(daily_df: DataFrame) -> DataFrame:
    """Return daily bars with a valid date and a non-null close. Anomalous values are left to the data quality checks."""
    daily_df = lower_case_columns(daily_df)
    require_columns(daily_df, [*DAILY_KEY, "close"], "the daily bars")
    bar_date = (
        parse_written_day(F.col("date"))
        if dict(daily_df.dtypes)["date"] == "string"
        else to_utc_date("date")
    )
    valid_date_df = daily_df.withColumn("date", bar_date).where(
        F.col("date").isNotNull()
    )
    return _filter_bars_with_close(valid_date_df).select(*DAILY_KEY, *BAR_VALUE_COLUMNS)


def clean_hourly_bars(hourly_df: DataFrame) -> DataFrame:
    """Keep the first ingested row of each intraday bar, with its ``ingest_seq``, unless that row's close is null."""
    hourly_df = lower_case_columns(hourly_df)
    require_columns(
        hourly_df, [*HOURLY_KEY, "ingest_seq", "close"], "the intraday bars"
    )
    if to_utc := {"string": parse_bar_time, "timestamp": without_zone}.get(
        dict(hourly_df.dtypes)["ts"]
    ):
        hourly_df = hourly_df.withColumn("ts", to_utc(F.col("ts")))
    valid_ts_df = hourly_df.where(F.col("ts").isNotNull())
    return _filter_bars_with_close(deduplicate_bars(valid_ts_df)).select(
        *HOURLY_KEY, *BAR_VALUE_COLUMNS, "ingest_seq"
    )


def _filter_bars_with_close(df: DataFrame) -> DataFrame:
    missing_cols = {
        name: F.lit(None).cast(CLEAN_DAILY.types[name])
        for name in find_missing_columns(df, BAR_VALUE_COLUMNS)
    }
    filled_df = df.withColumns(missing_cols).withColumn(
        "adj_close", F.coalesce("adj_close", "close")
    )
    return filled_df.where(F.col("close").isNotNull())
