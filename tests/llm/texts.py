"""Synthetic edge-case texts and shared test helpers."""

import random
from collections import Counter

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces \n and\ttabs\r\n\n end  ",
    "it's they'll I'M 'quoted' don't",
    "3.14 and 1,000,000 or ½ ٣",
    "naïve Straße 日本語のテキスト 🙂🙂 é",
    "no break   thin space 　wide \u0085next   line \x1c\x1f \x00 nul",
    "<|endoftext|> <s> </s> <unk> ▁mark",
    "a" * 5000,
    " " * 300 + "!" * 300,
]
LONG_TEXT = " ".join(f"word{i % 9973}," for i in range(500_000))
# All edge-case texts, plus a very long text, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, LONG_TEXT),
    *[(60, "twin row")] * 2,
    (60, "same id"),
    (None, "no id"),
]
EDGE_CASE_CHARACTERS = "ab th'sel 1.\n\t\r  \u0085\x1cé€語▁"


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def multiset(rows) -> Counter:
    """Count rows as hashable tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
