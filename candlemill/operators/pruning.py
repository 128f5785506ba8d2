"""Prune a large table to the dates present in a small one, before any shuffle.

Both sides need a ``date`` column. The small side's distinct dates (at most one row per calendar day) are collected
and converted to a few literal range predicates, because only literals let a scan skip files and pages.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_KEY
from candlemill.operators.keys import MAX_BROADCAST_BYTES

MAX_DAY_RANGES = 16
ROW_OVERHEAD_BYTES = 64
EPOCH = date(1970, 1, 1)


def build_date_filter(df: DataFrame) -> Column:
    """Build a predicate that matches every date in ``df``. It may also match some dates in between."""
    return _build_date_range_predicate(
        [day for (day,) in df.select(F.unix_date("date")).distinct().collect()]
    )


def read_matching_ticker_days(
    read_since: Callable[[date | None], DataFrame], batch: DataFrame
) -> DataFrame:
    """Read only the stored rows whose ticker and date are in ``batch``. ``read_since`` reads from a given start date.

    The join keys are broadcast if their estimated size is small enough; otherwise a shuffle join is used.
    """
    ticker_days = batch.select(*DAILY_KEY).distinct()
    row_bytes = F.octet_length("ticker") + ROW_OVERHEAD_BYTES
    bytes_per_day = dict(
        ticker_days.groupBy(F.unix_date("date")).agg(F.sum(row_bytes)).collect()
    )
    first_day = min(bytes_per_day, default=0)
    pruned = read_since(EPOCH + timedelta(first_day) if first_day > 0 else None).where(
        _build_date_range_predicate(list(bytes_per_day))
    )
    if sum(bytes_per_day.values()) <= MAX_BROADCAST_BYTES:
        ticker_days = F.broadcast(ticker_days)
    return pruned.join(ticker_days, list(DAILY_KEY), "left_semi")


def _build_date_range_predicate(days: list[int]) -> Column:
    """Build a predicate of date ranges that cover the given epoch days, split at the widest gaps."""
    days = sorted(days)
    gaps = [
        (next_day - day, index)
        for index, (day, next_day) in enumerate(pairwise(days), start=1)
    ]
    widest_gaps = sorted(gaps, reverse=True)[: MAX_DAY_RANGES - 1]
    split_indices = sorted(
        {0, len(days), *(index for width, index in widest_gaps if width > 1)}
    )
    ranges = [
        F.col("date").between(_as_date(days[start]), _as_date(days[end - 1]))
        for start, end in pairwise(split_indices)
    ]
    return reduce(operator.or_, ranges, F.lit(False))


def _as_date(epoch_day: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))
