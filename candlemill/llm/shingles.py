"""Hashed word shingle sets and per-text counts of singletons (shingles found in no other text of the corpus)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from candlemill.llm.memory import releases_memory
from candlemill.llm.ragged import Ragged, slice_batches

HASH_BITS = 56
BATCH_TEXT_BYTES = 1 << 20
BUCKET_SHINGLES = 1_000_000
MIN_BUCKETS = 64

_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[list(b" \t\n\v\f\r")] = False
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Also the sentinel row index for a shingle shared by multiple texts in one batch.
_MAX_BATCH_ROWS = np.iinfo(np.uint16).max
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted hashes of HASH_BITS bits.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words yields one
    shingle, and a text with no words yields none.
    """
    words = _hash_words(Ragged.of_binary(texts))
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        for multiplier in _HASH_MULTIPLIERS:
            hashes ^= hashes >> np.uint64(29)
            hashes *= multiplier
    hashes = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    ends = starts + np.maximum(words.lengths - width + 1, words.lengths > 0)
    sets = [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return Ragged.of_lengths(
        np.concatenate([hashes[:0], *sets]), [len(shingles) for shingles in sets]
    )


def count_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and the singleton-count join keys ``batch`` and ``seat`` (row index)."""
    schema = "doc_id long, text_key string, n_shingles long, batch string, seat int"
    return texts.mapInArrow(partial(_count_batch_shingles, width=width), schema)


def count_singletons(texts: DataFrame, width: int, total_shingles: int) -> DataFrame:
    """Return ``n_singletons``, a lower bound on the shingles unique to each text, keyed by ``batch`` and ``seat``.

    Every shingle in the corpus is counted, at a shuffle cost of six bytes: 32 hash bits and its text's row index in
    the batch (``seat``). Shingles are deduplicated per batch to avoid hot keys. Shingles that collide in those bits
    count as shared. Batches are keyed by a content hash, so a batch whose boundaries change on recomputation matches
    no count. Both effects can only lower the bound.
    """
    buckets = max(MIN_BUCKETS, math.ceil(total_shingles / BUCKET_SHINGLES))
    partition_fn = partial(_partition_shingles, width=width, buckets=buckets)
    return (
        texts.mapInArrow(
            partition_fn, "bucket int, batch string, hashes binary, seats binary"
        )
        .groupBy("bucket")
        .applyInArrow(_find_singleton_rows, "batch string, seats binary")
        .groupBy("batch")
        .applyInArrow(
            _count_singletons_per_row, "batch string, seat int, n_singletons long"
        )
    )


def _hash_words(texts: Ragged) -> Ragged:
    in_word = _IS_WORD_BYTE.take(texts.values)
    prev_in_word = np.concatenate(([False], in_word))
    prev_in_word[texts.offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_bytes = _LOWER_CASE.take(texts.values[in_word])
    words = (
        Ragged(word_bytes, np.flatnonzero(np.append(is_start[in_word], True)))
        .to_binary()
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return Ragged(
        hashes.take(words.indices.to_numpy()),
        np.searchsorted(np.flatnonzero(is_start), texts.offsets),
    )


def _run_boundary_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus a trailing True for the end of the array."""
    mask = np.ones(len(sorted_values) + 1, bool)
    mask[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_run_boundary_mask(values)[:-1]]


def _iter_keyed_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch_slice in slice_batches(batches, "text", BATCH_TEXT_BYTES):
        for start in range(0, len(batch_slice), _MAX_BATCH_ROWS):
            batch = batch_slice.slice(start, _MAX_BATCH_ROWS)
            yield xxhash.xxh3_128_hexdigest(
                Ragged.of_binary(batch["text_key"]).values
            ), batch


@releases_memory
def _count_batch_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch_key, batch in _iter_keyed_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": shingle_sets(batch["text"], width).lengths,
                "batch": pa.repeat(batch_key, len(batch)),
                "seat": np.arange(len(batch), dtype=np.int32),
            }
        )


@releases_memory
def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch_key, batch in _iter_keyed_batches(batches):
        sets = shingle_sets(batch["text"], width)
        order = np.argsort(sets.values)
        hashes = sets.values[order]
        row_indices = np.repeat(np.arange(len(sets), dtype=np.uint16), sets.lengths)[
            order
        ]
        is_boundary = _run_boundary_mask(hashes)
        row_indices[~is_boundary[1:]] = _MAX_BATCH_ROWS
        hashes = hashes[is_boundary[:-1]]
        row_indices = row_indices[is_boundary[:-1]]
        bucket_ids = hashes // ((1 << HASH_BITS) // buckets + 1)
        offsets = np.flatnonzero(_run_boundary_mask(bucket_ids))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "batch": pa.repeat(batch_key, len(offsets) - 1),
                "hashes": Ragged(hashes.astype(np.uint32), offsets).to_binary(),
                "seats": Ragged(row_indices, offsets).to_binary(),
            }
        )


def _find_singleton_rows(bucket: pa.Table) -> pa.Table:
    hashes = Ragged.of_binary(bucket["hashes"].combine_chunks(), np.uint32).values
    row_indices = Ragged.of_binary(bucket["seats"].combine_chunks(), np.uint16)
    # Sorting hash and position packed into one integer is several times faster than argsort.
    packed = np.sort(
        hashes.astype(np.uint64) << np.uint64(32)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    is_boundary = _run_boundary_mask(packed >> np.uint64(32))
    is_singleton = np.zeros(len(hashes), bool)
    is_singleton[packed.astype(np.uint32)] = is_boundary[:-1] & is_boundary[1:]
    singleton_rows = row_indices.where(
        is_singleton & (row_indices.values != _MAX_BATCH_ROWS)
    )
    return pa.table({"batch": bucket["batch"], "seats": singleton_rows.to_binary()})


def _count_singletons_per_row(batch: pa.Table) -> pa.Table:
    counts = np.bincount(
        Ragged.of_binary(batch["seats"].combine_chunks(), np.uint16).values
    )
    row_indices = np.arange(len(counts), dtype=np.int32)
    return pa.table(
        {
            "batch": pa.repeat(batch["batch"][0], len(counts)),
            "seat": row_indices,
            "n_singletons": counts,
        }
    )
