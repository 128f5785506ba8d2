"""Date and time expressions. All timestamps are timezone-naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Without this option, Spark's JSON and CSV writers truncate timestamps to milliseconds.
TEXT_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_DATE_ONLY_PATTERN = rf"\A{_DATE_PATTERN}\z"
_BAR_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d+)?{_UTC_OFFSET_PATTERN}?)?\z"
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, truncated to seconds."""
    return as_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that, unlike ``lit``, does not depend on the system time zone."""
    return F.lit(as_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def without_zone(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    # Compute from the epoch, since converting through local time is ambiguous when daylight saving time ends.
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(instant)


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def to_utc_date(time_col: str | Column) -> Column:
    """Return the UTC date of a date or timestamp column."""
    return (F.col(time_col) if isinstance(time_col, str) else time_col).cast("date")


def in_date_range(time_col: str, start_date: date, end_date: date) -> Column:
    """Return whether a date or timestamp column falls within the inclusive date range."""
    return to_utc_date(time_col).between(start_date, end_date)


def parse_day(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string as a date, or return null if invalid."""
    return F.when(text.rlike(_DATE_ONLY_PATTERN), text.try_cast("date"))


def parse_written_day(text: Column) -> Column:
    """Parse the date part of a bar timestamp, ignoring the UTC offset so that the trading day does not shift."""
    return F.when(
        text.rlike(_BAR_TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_bar_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[( |T)HH:MM:SS[Z|+HH:MM|-HH:MM]]`` into a UTC timestamp, or return null if invalid."""
    return F.when(text.rlike(_BAR_TIMESTAMP_PATTERN), _to_utc(text))


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp like ``parse_bar_time``, but also accept fractional seconds."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), _to_utc(text))


def _to_utc(text: Column) -> Column:
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) > len("YYYY-MM-DD")) & sign.isin("+", "-")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.make_dt_interval(mins=F.when(sign == "-", -minutes).otherwise(minutes))
    local_ts = F.left(text, F.length(text) - len("+HH:MM")).try_cast("timestamp_ntz")
    return F.when(has_offset, local_ts - offset).otherwise(
        F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")
    )
