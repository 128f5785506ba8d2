"""Variable-length rows stored as flat NumPy arrays, for vectorised processing of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Ragged:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> Ragged:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), np.uint32),
            [len(row) for row in rows],
        )

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """View the bytes of a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self) -> np.ndarray:
        prefix_sums = np.concatenate(([0], np.cumsum(self.values, dtype=np.int64)))
        return np.diff(prefix_sums[self.offsets])

    def merged(self, row_offsets: np.ndarray) -> Ragged:
        """Merge adjacent rows: output row ``i`` concatenates rows ``row_offsets[i]:row_offsets[i + 1]``."""
        return Ragged(self.values, self.offsets[row_offsets])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each row by a boolean ``mask``."""
        return Ragged.of_lengths(self.values[mask], Ragged(mask, self.offsets).sums())

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_bytes(self) -> list[bytes]:
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_lists(self, item_type: pa.DataType) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()),
            pa.array(self.values).cast(item_type),
        )


def split_ranges_by_size(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Return contiguous ``(start, end)`` row ranges, each with a total size of about ``limit``."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes in ``column``, to bound task memory."""
    for batch in batches:
        for start, end in split_ranges_by_size(pc.binary_length(batch[column]), limit):
            yield batch[start:end]
