"""Parsing for ticker symbols such as ``BCDFG.NQ``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_market(ticker_col: str) -> Column:
    """Return the market code after the last dot, or null if the ticker has no dot."""
    return F.when(
        F.col(ticker_col).contains("."), F.substring_index(ticker_col, ".", -1)
    )
