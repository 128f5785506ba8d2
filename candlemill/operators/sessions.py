"""Intraday bar coverage against expected *slots*: a market's session open and every interval after it.

Slots are counted arithmetically rather than generated, so cost scales with the row count even for one-second bars.
Each bar or slot is assigned to its calendar date in the market's time zone, even if its session spans midnight.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.catalog import HOURLY_KEY
from candlemill.functions.tickers import extract_market
from candlemill.functions.times import to_utc_date, to_epoch_micros, timestamp_literal
from candlemill.operators.keys import join_lookup

INTERVAL_SECONDS = {"60m": 3600, "30m": 1800, "15m": 900, "1s": 1}
MINUTES_PER_DAY = 1440
SATURDAY = 5

_MICROS_PER_SECOND = 1_000_000
_SERIES_KEY = ["ticker", "interval"]


def build_market_hours(markets: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``holidays`` array to each market. The array size is bounded by the calendar."""
    return markets.join(
        holidays.groupBy("market").agg(F.collect_set("date").alias("holidays")),
        "market",
        "left",
    )


def compute_coverage(
    hourly_bars: DataFrame, market_hours: DataFrame, now: datetime
) -> DataFrame:
    """Count expected slots before ``now``, filled slots and unmatched bars per ticker, interval and local date.

    Dates with no bars are included if they have slots and fall between the first and last bar of the series. Unknown
    markets default to UTC. Unknown markets and unknown intervals have no slots.
    """
    bars = _with_market_hours(
        hourly_bars.select(*HOURLY_KEY).distinct(), market_hours, "ts"
    )
    local_time = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), "ts")
    bars = bars.withColumns(
        {"session_date": to_utc_date(local_time), "at": to_epoch_micros(F.col("ts"))}
    )

    def matches_slot(session: Column) -> Column:
        in_session = (session["start"] <= F.col("at")) & (F.col("at") < session["stop"])
        return in_session & ((F.col("at") - session["opens"]) % F.col("step") == 0)

    counts = bars.groupBy(*_SERIES_KEY, F.col("session_date").alias("bar_date")).agg(
        F.count("*").alias("n_bars"),
        F.count_if(F.exists(_sessions(now), matches_slot)).alias("present_bars"),
    )
    days = _with_market_hours(_fill_missing_days(counts), market_hours, "session_date")
    expected = F.col("expected_bars")
    present = F.col("present_bars")
    slot_count = F.aggregate(
        _sessions(now),
        F.lit(0).cast("bigint"),
        lambda acc, session: acc + _count_slots(session),
    )
    return (
        days.withColumn("expected_bars", slot_count)
        .where(F.col("n_bars") + expected > 0)
        .select(
            *_SERIES_KEY,
            "session_date",
            expected,
            present,
            (expected - present).alias("missing_bars"),
            (F.col("n_bars") - present).alias("stray_bars"),
            F.try_divide(present, expected).alias("coverage"),
        )
    )


def _with_market_hours(
    df: DataFrame, market_hours: DataFrame, time_col: str
) -> DataFrame:
    seconds_by_interval = F.create_map(
        *[F.lit(item) for pair in INTERVAL_SECONDS.items() for item in pair]
    )
    step_micros = (
        seconds_by_interval[F.col("interval")].cast("bigint") * _MICROS_PER_SECOND
    )
    keyed_df = df.withColumns({"market": extract_market("ticker"), "step": step_micros})
    return join_lookup(
        keyed_df, market_hours, ["market"], spread_by=["ticker", time_col]
    ).fillna({"time_zone": "UTC"})


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    next_date = F.lead("bar_date").over(
        Window.partitionBy(*_SERIES_KEY).orderBy("bar_date")
    )
    date_ranges = counts.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "bar_date")
    )
    days = date_ranges.withColumn(
        "session_date", F.explode(F.sequence("bar_date", "until"))
    )
    has_bars = F.col("session_date") == F.col("bar_date")
    return days.withColumns(
        {
            name: F.when(has_bars, F.col(name)).otherwise(0)
            for name in ("n_bars", "present_bars")
        }
    )


def _sessions(now: datetime) -> Column:
    """Return an array of the sessions that overlap ``session_date``.

    Each struct holds the open time (``opens``) and the bounds (``start``, ``stop``) clipped to that date and ``now``.
    """
    session_date = F.col("session_date")
    session_minutes = F.col("session_minutes")

    def build_session(day: Column) -> Column:
        is_holiday = F.coalesce(F.array_contains("holidays", day), F.lit(False))
        is_trading_day = ~is_holiday & (
            (F.weekday(day) < SATURDAY) | (session_minutes == MINUTES_PER_DAY)
        )
        open_time = _to_epoch_micros(day, F.col("opens_minute"))
        close_time = (
            open_time + session_minutes.cast("bigint") * 60 * _MICROS_PER_SECOND
        )
        start = F.greatest(open_time, _to_epoch_micros(session_date, F.lit(0)))
        stop = F.least(
            close_time,
            _to_epoch_micros(session_date, F.lit(MINUTES_PER_DAY)),
            to_epoch_micros(timestamp_literal(now)),
        )
        return F.when(
            is_trading_day,
            F.struct(
                open_time.alias("opens"), start.alias("start"), stop.alias("stop")
            ),
        )

    overnight = F.when(
        F.col("opens_minute") + session_minutes > MINUTES_PER_DAY,
        build_session(F.date_sub(session_date, 1)),
    )
    return F.array_compact(F.array(overnight, build_session(session_date)))


def _to_epoch_micros(day: Column, minute_of_day: Column) -> Column:
    """Convert a local date and minute of day to microseconds since the epoch."""
    local_time = day.cast("timestamp_ntz") + F.make_dt_interval(mins=minute_of_day)
    return to_epoch_micros(
        F.convert_timezone(F.col("time_zone"), F.lit("UTC"), local_time)
    )


def _count_slots(session: Column) -> Column:
    """Count the slots between a session's ``start`` and ``stop``. Returns 0 for an unknown market or interval."""
    stop_index, start_index = (
        F.ceil((session[bound] - session["opens"]) / F.col("step"))
        for bound in ("stop", "start")
    )
    return F.greatest(stop_index - start_index, F.lit(0))
