"""Split texts into word-sized chunks so that expensive work runs once per distinct chunk."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.ragged import Ragged

MEMO_CHUNKS = 1_000_000
CACHE_BYTES = 64 << 20
CACHE_SLOT_BITS = 23
_SPACE, _LINE_FEED = 0x20, 0x0A

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def split_at(texts: Ragged, is_start: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split UTF-8 texts before each byte flagged in ``is_start``. Return the chunks and per-text chunk offsets."""
    is_boundary = np.append(is_start, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(texts.values, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


def split_before_words(texts: Ragged) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split before a word's leading space or line feed, and between a letter and a comma or full stop.

    The byte-level split pattern never matches across these boundaries.
    """
    data = texts.values
    is_start = _word_boundary_mask(texts)
    punctuation_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_start[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
    return split_at(texts, is_start)


def strung_together(chunks: Ragged, most: int) -> list[str]:
    """Concatenate up to ``most`` chunks per text, only at boundaries that ``split_before_words`` would restore."""
    is_text_start = ~_word_boundary_mask(chunks)[chunks.offsets[:-1]]
    is_text_start[::most] = True
    return [
        text.decode()
        for text in chunks.merged(
            np.flatnonzero(np.append(is_text_start, True))
        ).to_bytes()
    ]


def split_before_spaces(texts: Ragged) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split before every run of spaces."""
    is_space = texts.values == _SPACE
    return split_at(texts, is_space & ~np.roll(is_space, 1))


def _word_boundary_mask(texts: Ragged) -> np.ndarray:
    """Flag each space or line feed that directly precedes a non-whitespace character in the same text."""
    data = texts.values
    # Bytes that cannot start a whitespace character. Non-ASCII whitespace starts with 0xC2 or 0xE1 to 0xE3.
    starts_non_whitespace = (
        (data > _SPACE) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    )
    is_inner_non_whitespace = np.append(starts_non_whitespace, False)
    is_inner_non_whitespace[texts.offsets] = False
    return ((data == _SPACE) | (data == _LINE_FEED)) & is_inner_non_whitespace[1:]


class Lexicon:
    """Assigns zero-based ids to words in order of first appearance."""

    def __init__(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)

    def __len__(self) -> int:
        return len(self._numbers)

    def __iter__(self) -> Iterator[str]:
        return iter(self._numbers)

    def number(self, words: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self._numbers.__getitem__, words), np.uint32)


class ChunkMemo:
    """Memoizes the uint32 values that ``compute`` returns for each chunk. Resets when full.

    New chunks are passed to ``compute`` in descending frequency, so any ids it assigns are smallest for common chunks.
    """

    def __init__(self, compute: Callable[[list[str]], Ragged]) -> None:
        self._compute = compute
        self._start_over()

    def _start_over(self) -> None:
        self._chunks = Lexicon()
        self._results = pa.array([], pa.binary())

    def __call__(self, chunks: pa.BinaryArray) -> Ragged:
        if len(self._chunks) > MEMO_CHUNKS:
            self._start_over()
        encoded = chunks.dictionary_encode()
        frequency_order = np.argsort(
            -np.bincount(encoded.indices.to_numpy()), kind="stable"
        )
        distinct_chunks = (
            encoded.dictionary.take(frequency_order)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        chunk_ids = self._chunks.number(distinct_chunks)
        new_chunks = distinct_chunks[chunk_ids >= len(self._results)].tolist()
        self._results = pa.concat_arrays(
            [self._results, self._compute(new_chunks).to_binary()]
        )
        ids_by_code = np.empty_like(chunk_ids)
        ids_by_code[frequency_order] = chunk_ids
        return Ragged.of_binary(
            self._results.take(ids_by_code).take(encoded.indices), np.uint32
        )


class ChunkCache:
    """Like ChunkMemo, but with no per-chunk Python objects, so it is small enough to reuse across tasks.

    Chunks are looked up by hash and then compared in full. A hash collision evicts the existing entry, so ``compute``
    may see a chunk again and must return the same values. The cache resets once it exceeds CACHE_BYTES.
    """

    def __init__(self, compute: Callable[[Ragged], Ragged]) -> None:
        self._compute = compute
        self._start_over()

    def _start_over(self) -> None:
        self._chunks, self._results = _GrowableBinaryColumn(), _GrowableBinaryColumn()
        self._row_in_slot = np.zeros(1 << CACHE_SLOT_BITS, np.int32)

    @property
    def nbytes(self) -> int:
        return self._chunks.nbytes + self._results.nbytes

    def __call__(self, chunks: pa.BinaryArray) -> Ragged:
        if self.nbytes > CACHE_BYTES:
            self._start_over()
        slots = _hash_to_slots(Ragged.of_binary(chunks))
        rows = self._row_in_slot.take(slots)
        misses = pc.indices_nonzero(
            pc.not_equal(self._chunks.take(rows), chunks)
        ).to_numpy()
        encoded_misses = chunks.take(misses).dictionary_encode()
        new_chunks = Ragged.of_binary(encoded_misses.dictionary)
        self._results.extend(self._compute(new_chunks))
        self._row_in_slot[slots[misses]] = rows[misses] = (
            len(self._chunks) + encoded_misses.indices.to_numpy()
        )
        self._chunks.extend(new_chunks)
        return Ragged.of_binary(self._results.take(rows), np.uint32)


class _GrowableBinaryColumn:
    """An append-only binary column that avoids a full copy on each append. Row 0 is empty."""

    def __init__(self) -> None:
        self._offsets = array("i", [0, 0])
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return self._offsets.itemsize * len(self._offsets) + len(self._data)

    def extend(self, rows: Ragged) -> None:
        end_offsets = pa.array(
            len(self._data) + rows.offsets[1:] * rows.values.itemsize, pa.int32()
        )
        self._offsets.frombytes(end_offsets.to_numpy().tobytes())
        self._data += rows.values.tobytes()

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


def _hash_to_slots(chunks: Ragged) -> np.ndarray:
    """Hash each chunk to CACHE_SLOT_BITS bits, using its length and its first and last eight bytes."""
    padded = np.append(chunks.values, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(chunks.values) + 1, "<u8", padded, strides=(1,))
    lengths = chunks.lengths
    width = np.minimum(lengths, 8)
    mask = _PREFIX_MASKS.take(width)
    hashes = lengths.view(np.uint64)
    for starts in (chunks.offsets[:-1], chunks.offsets[1:] - width):
        hashes += uint64_windows[starts] & mask
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return (hashes >> np.uint64(64 - CACHE_SLOT_BITS)).view(np.int64)
