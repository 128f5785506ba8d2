"""Stream VByte (Lemire, Kurz and Rupp, 2018) encoding for unsigned 32-bit integers.

Each value takes one to four little-endian data bytes. Its byte width minus one is stored separately in two bits of a
control byte, lowest bits first. Every row starts a new control byte, so rows can be moved and decoded independently.
"""

from __future__ import annotations

import numpy as np

from candlemill.llm.ragged import Ragged

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the byte width, start offset and 32-bit extraction mask of each of its four values.
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_WIDTHS, axis=1) - _WIDTHS
_MASKS = ((1 << 8 * _WIDTHS) - 1).astype(np.uint32)
_GROUP_BYTES = _WIDTHS.sum(axis=1)


def encode(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row as control bytes and data bytes, after zero-padding it to a multiple of four values."""
    padding = -rows.lengths % 4
    values = np.insert(
        rows.values.astype("<u4", copy=False), np.repeat(rows.offsets[1:], padding), 0
    )
    byte_mask = np.ones((len(values), 4), bool)
    codes = np.zeros(len(values), np.uint8)
    for byte_index in range(1, 4):
        byte_mask[:, byte_index] = needs_byte = values >= 1 << 8 * byte_index
        codes += needs_byte
    packed_codes = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    control = Ragged.of_lengths(packed_codes, (rows.lengths + padding) // 4)
    data = Ragged.of_lengths(
        np.compress(byte_mask.reshape(-1), values.view(np.uint8)),
        _GROUP_BYTES[packed_codes],
    )
    return control, data.merged(control.offsets)


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Decode rows of the given lengths from their concatenated control bytes and data bytes."""
    group_bytes = _GROUP_BYTES.take(control)
    starts = (
        _STARTS.take(control, axis=0) + (np.cumsum(group_bytes) - group_bytes)[:, None]
    )
    uint32_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    values = (uint32_windows.take(starts) & _MASKS.take(control, axis=0)).reshape(-1)
    run_lengths = np.stack([lengths, -lengths % 4], axis=1).reshape(-1)
    non_padding_mask = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    return Ragged.of_lengths(values[non_padding_mask], lengths)
