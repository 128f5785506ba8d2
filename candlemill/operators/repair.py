"""Per-ticker repairs for failed data quality checks.

If a ticker has a missing price, all its incomplete bars are dropped. Keys are then deduplicated, keeping the last row.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import BAR_VALUE_COLUMNS
from candlemill.operators.keys import last_per_key, join_lookup
from candlemill.operators.quality import has_missing_price


def plan_repairs(bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows to delete (``deleted_incomplete`` and ``deleted_repeats``) for each ticker that needs repair."""
    key_stats = bars.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_complete()).alias("n_complete"),
        F.bool_or(has_missing_price()).alias("lacks_price"),
    )
    has_null_prices = F.bool_or("lacks_price")
    incomplete_count = F.sum(F.col("n_rows") - F.col("n_complete"))
    complete_duplicate_count = F.sum(F.greatest(F.col("n_complete") - 1, F.lit(0)))
    plan = key_stats.groupBy("ticker").agg(
        F.when(has_null_prices, incomplete_count)
        .otherwise(0)
        .alias("deleted_incomplete"),
        F.when(has_null_prices, complete_duplicate_count)
        .otherwise(F.sum(F.col("n_rows") - 1))
        .alias("deleted_repeats"),
    )
    return plan.where(F.col("deleted_incomplete") + F.col("deleted_repeats") > 0)


def apply_repairs(
    bars: DataFrame, plan: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Drop incomplete and duplicate bars according to ``plan``. Only tickers with duplicate keys are shuffled."""
    with_plan = join_lookup(bars, plan, ["ticker"], spread_by=[*key, order_col])
    with_plan = with_plan.fillna(0, ["deleted_incomplete", "deleted_repeats"])
    filtered = with_plan.where((F.col("deleted_incomplete") == 0) | _is_complete())
    unique_bars = filtered.where(F.col("deleted_repeats") == 0).select(bars.columns)
    bars_to_deduplicate = filtered.where(F.col("deleted_repeats") > 0).select(
        bars.columns
    )
    return unique_bars.union(last_per_key(bars_to_deduplicate, key, order_col))


def _is_complete() -> Column:
    return reduce(
        operator.and_, [F.col(name).isNotNull() for name in BAR_VALUE_COLUMNS]
    )
