"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikalek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The second pass
propagates labels to undecided blocks from their nearest decided neighbours. Semantic markup is used where present:
boilerplate is labelled bad up front, and the boundaries of a marked article count as good neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import sanitize_text
from candlemill.llm.html_blocks import Block, parse_blocks

# The most common function words in each language.
STOP_WORDS = {
    "de": "aber als an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in ist mit "
    "nach nicht noch oder sich sie sind um und von war werden wie wird zu zum",
    "en": "a about all an and are as at be been but by can for from had has have he her his i if in is it its not of "
    "on or she so that the their there they this to was we were when which who will with would you",
    "es": "a al como con de del el en entre es esta este ha la las le lo los más no o para pero por que se sin sobre "
    "su sus un una y ya",
    "fr": "à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour "
    "que qui se son sont sur un une vous",
}


class Label(Enum):
    GOOD = "good"
    BAD = "bad"
    LIKELY = "undecided, but reads like prose"
    UNCLEAR = "undecided"
    UNLIKELY = "undecided, and long without reading like prose"


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters.

    Link density is the fraction of characters in links; stop-word density is the fraction of words that are stop words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())

    def classify(self, block: Block, in_article: bool) -> Label:
        """Assign a first-pass label. Rules are relaxed in a marked article to keep tables, code and other languages."""
        length = len(block.text)
        link_threshold = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.is_furniture or (
            block.link_chars > link_threshold * length
            and not (in_article and block.is_heading)
        ):
            return Label.BAD
        if length < self.short_length:
            return Label.UNCLEAR
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density >= self.high_stop_density and length >= self.long_length:
            return Label.GOOD
        if stop_density >= self.low_stop_density:
            return Label.LIKELY
        return Label.UNCLEAR if in_article else Label.UNLIKELY


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text`` (the good blocks of the full ``html``, space-joined) and ``n_chars`` (its length in code points).

    Null or empty pages, and pages with no good block, produce an empty string. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, without deduplication. Existing ``text`` and ``n_chars``
    columns are overwritten; all other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), rules) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract_udf(sanitize_text("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html)
    content = [block for block in blocks if not block.is_furniture]
    article = [block for block in content if block.in_article]
    # Teaser lists are also marked up as articles, so fall back to the main element.
    if (
        all(
            block.link_chars and len(block.text) < rules.short_length
            for block in article
        )
        and content != article
    ):
        article = [block for block in content if block.in_main]
    blocks = article or blocks
    labels = [rules.classify(block, in_article=bool(article)) for block in blocks]
    labels = propagate_labels(blocks, labels, edge=Label.GOOD if article else Label.BAD)
    return " ".join(
        block.text for block, label in zip(blocks, labels) if label is Label.GOOD
    )


def propagate_labels(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[Label]:
    """Label undecided blocks from the nearest decided block on each side, or ``edge`` at a boundary (second pass).

    If the two sides disagree, a block is good if it looks like prose, is a heading above good text, or is grouped with
    the good side in the markup. If a page has no GOOD block, its LIKELY blocks are promoted to GOOD.
    """
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.LIKELY else label for label in labels]
    inner_lca_depths = [block.joined_at for block in blocks[1:]]
    min_depth = min(inner_lca_depths, default=0)
    lca_depths = [min_depth, *inner_lca_depths, min_depth]
    prev_neighbours = _nearest_decided(blocks, labels, lca_depths, edge)
    next_neighbours = list(
        _nearest_decided(blocks[::-1], labels[::-1], lca_depths[::-1], edge)
    )[::-1]

    def resolve_label(
        block: Block, label: Label, before: _Neighbour, after: _Neighbour
    ) -> Label:
        if label in (Label.GOOD, Label.BAD):
            return label
        if before.label is after.label:
            return before.label
        good, bad = (before, after) if before.label is Label.GOOD else (after, before)
        if (
            label is Label.LIKELY
            or edge is Label.GOOD
            or (block.is_heading and good is after)
        ):
            return Label.GOOD
        are_siblings = max(block.depth, good.depth) <= good.joined_at + 1
        is_closer_to_good = label is Label.UNCLEAR and good.joined_at > bad.joined_at
        return Label.GOOD if are_siblings or is_closer_to_good else Label.BAD

    return list(map(resolve_label, blocks, labels, prev_neighbours, next_neighbours))


class _Neighbour(NamedTuple):
    """A block's nearest decided neighbour. ``joined_at`` is the depth of their lowest common ancestor (LCA)."""

    label: Label
    depth: int
    joined_at: int


def _nearest_decided(
    blocks: list[Block], labels: list[Label], lca_depths: list[int], edge: Label
) -> Iterator[_Neighbour]:
    nearest = _Neighbour(edge, lca_depths[0], lca_depths[0])
    for block, label, lca_depth in zip(blocks, labels, lca_depths):
        nearest = nearest._replace(joined_at=min(nearest.joined_at, lca_depth))
        yield nearest
        if label in (Label.GOOD, Label.BAD):
            nearest = _Neighbour(label, block.depth, block.depth)
