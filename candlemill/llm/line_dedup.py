"""Deduplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is a minimal run of lines that is long enough to remove. Every longer run is covered by windows.

1. Select each window's minimum line hash as its fingerprint. Identical windows select the same line, so every repeated
   run is guaranteed to share a fingerprint with its earlier occurrence.
2. Join positions on their fingerprint. Most fingerprints are unique and are dropped here.
3. Extend each match in both directions to the windows that selected it, and group identical windows. Each is compared
   only with its group's earliest position, which avoids a quadratic join on very common lines.
4. Remove the later windows in each group. Overlapping windows together cover the whole repeated run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.frames import (
    document_key,
    as_lookup_table,
    materialize_compacted,
    sanitize_text,
)
from candlemill.llm.memory import limit_buffers, releases_memory
from candlemill.llm.ragged import slice_batches
from candlemill.session import materialize

_WINDOW_TYPE = pa.struct(
    {"first": pa.int32(), "last": pa.int32(), "content": pa.binary()}
)
_FINGERPRINT_SCHEMA = pa.schema(
    {
        "identity": pa.struct({"doc_id": pa.int64(), "text_key": pa.string()}),
        "fingerprint": pa.int64(),
        "windows": pa.list_(_WINDOW_TYPE),
    }
)


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove repeated runs of lines from ``text``, keeping the first occurrence, and add a ``lines_removed`` count.

    A run is a sequence of consecutive lines with at least ``min_lines`` lines or ``min_words`` words. It is removed if
    the same lines appear in a document with a smaller ``doc_id``, or earlier in the same document without overlapping.
    Every distinct line is therefore kept at least once, and short recurring lines such as headings are preserved.
    Matching ignores leading and trailing whitespace and blank lines. Blank lines are only removed from inside a
    removed window.

    A null or empty ``text`` is unchanged. A null ``doc_id`` sorts last. Ties on ``doc_id`` are broken by text hash, and
    rows equal in both are treated as one document and get the same result. An existing ``lines_removed`` column is
    overwritten; all other columns are preserved.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    limit_buffers(documents.sparkSession)
    texts = documents.select(
        document_key().alias("identity"), sanitize_text("text").alias("text")
    )
    winnow = partial(_fingerprint_batches, min_lines=min_lines, min_words=min_words)
    fingerprints = materialize(
        texts.mapInArrow(winnow, from_arrow_schema(_FINGERPRINT_SCHEMA)), "fingerprints"
    )
    # Deduplicate windows so row size is bounded by document size, regardless of how many copies of the document exist.
    removals = (
        _find_duplicate_windows(_extend_matches(fingerprints))
        .groupBy("identity")
        .agg(F.collect_set(F.struct("first", "last")).alias("windows"))
    )
    rows = documents.select(
        F.struct("*").alias("row"), document_key().alias("identity")
    )
    return (
        rows.join(materialize_compacted(removals, "cuts"), "identity", "left")
        .select(
            "row", _remove_windows(F.col("row.text"), F.col("windows")).alias("cut")
        )
        .select(
            F.col("row")
            .withField("text", F.coalesce("cut.text", "row.text"))
            .withField("lines_removed", F.coalesce("cut.lines_removed", F.lit(0)))
            .alias("row")
        )
        .select("row.*")
    )


def find_minimal_windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> set[range]:
    """Return the shortest runs that start or end at each line and reach ``min_lines`` or ``min_words``.

    A window depends only on the lines it contains, so identical runs produce identical windows.
    """
    word_offsets = [0, *accumulate(word_counts)]
    windows = set()
    for boundary, offset in enumerate(word_offsets):
        stop = min(boundary + min_lines, bisect_left(word_offsets, offset + min_words))
        start = max(
            boundary - min_lines, bisect_right(word_offsets, offset - min_words) - 1
        )
        if stop <= len(word_counts):
            windows.add(range(boundary, stop))
        if start >= 0:
            windows.add(range(start, boundary))
    return windows


def winnow_lines(text: str, min_lines: int, min_words: int) -> list[dict]:
    """Return a text's fingerprints, each with the windows that selected it. Ties go to the rightmost hash."""
    lines = {
        line_no: stripped
        for line_no, line in enumerate(text.split("\n"))
        if (stripped := line.strip())
    }
    line_numbers = list(lines)
    hashes = [xxhash.xxh3_128_digest(line.encode()) for line in lines.values()]
    windows_by_position: dict[int, list[dict]] = {}
    for window in find_minimal_windows(
        [len(line.split(None, min_words)) for line in lines.values()],
        min_lines,
        min_words,
    ):
        content_hash = xxhash.xxh3_128_digest(
            b"".join(hashes[window.start : window.stop])
        )
        window_record = {
            "first": line_numbers[window[0]],
            "last": line_numbers[window[-1]],
            "content": content_hash,
        }
        windows_by_position.setdefault(
            min(reversed(window), key=hashes.__getitem__), []
        ).append(window_record)
    return [
        {
            "fingerprint": int.from_bytes(hashes[position][8:], "big", signed=True),
            "windows": windows,
        }
        for position, windows in windows_by_position.items()
    ]


@releases_memory
def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], min_lines: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        rows = [
            fingerprint | {"identity": document["identity"]}
            for document in batch.to_pylist()
            for fingerprint in winnow_lines(document["text"], min_lines, min_words)
        ]
        yield pa.RecordBatch.from_pylist(rows, _FINGERPRINT_SCHEMA)


def _extend_matches(fingerprints: DataFrame) -> DataFrame:
    matched = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where(F.col("count") > 1)
        .select("fingerprint")
    )
    positions = fingerprints.join(
        as_lookup_table(materialize_compacted(matched, "matched")),
        "fingerprint",
        "left_semi",
    )
    return materialize_compacted(
        positions.select("identity", F.inline("windows")), "extensions"
    )


def _find_duplicate_windows(candidates: DataFrame) -> DataFrame:
    def sort_key(line_col: str) -> Column:
        return F.struct(
            F.col("identity.doc_id").isNull().alias("lacks_id"),
            "identity",
            F.col(line_col).alias("line"),
        )

    groups = candidates.groupBy("content").agg(
        F.min(sort_key("last")).alias("earliest_end"), F.count("*").alias("count")
    )
    duplicate_groups = materialize_compacted(
        groups.where(F.col("count") > 1), "earliest"
    )
    return candidates.join(as_lookup_table(duplicate_groups), "content").where(
        sort_key("first") > F.col("earliest_end")
    )


def _remove_windows(text: Column, windows: Column) -> Column:
    """Return a struct of the remaining text and the number of lines removed. Both are null if ``windows`` is null."""
    # Mark the UDF nondeterministic so it is not inlined into a downstream filter, which would add a second Python worker.
    remove_lines_udf = F.arrow_udf(
        _remove_lines_batch, "text string, lines_removed long"
    ).asNondeterministic()
    return remove_lines_udf(
        F.when(windows.isNotNull(), F.make_valid_utf8(text)), windows
    )


def _remove_lines_batch(texts: pa.Array, windows: pa.Array) -> pa.Array:
    results = [
        _remove_lines(text.as_py(), spans.as_py()) if spans.is_valid else {}
        for text, spans in zip(texts, windows)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "lines_removed": pa.int64()})
    )


def _remove_lines(text: str, windows: list[dict]) -> dict:
    to_remove = {
        line_no
        for window in windows
        for line_no in range(window["first"], window["last"] + 1)
    }
    remaining_lines = [
        line
        for line_no, line in enumerate(text.split("\n"))
        if line_no not in to_remove
    ]
    return {"text": "\n".join(remaining_lines), "lines_removed": len(to_remove)}
