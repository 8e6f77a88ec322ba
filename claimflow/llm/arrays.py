"""Vectorized helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

# Escape code for ``delta_encode``: adds to the running total without emitting a value.
_DELTA_ESCAPE = 0xFFFF


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_sequence_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each sequence into one element of an Arrow binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32, copy=False)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a non-null binary or string column. Inverse of ``pack``."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode ascending sequences of non-negative integers as uint16 codes and ``pack`` them.

    A delta too large for one code is split across several using escape codes.
    """
    deltas = np.diff(values, prepend=0)
    sequence_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[sequence_starts] = values[sequence_starts]
    code_offsets = sizes_to_offsets(deltas // _DELTA_ESCAPE + 1)
    codes = np.full(code_offsets[-1], _DELTA_ESCAPE, np.uint16)
    codes[code_offsets[1:] - 1] = deltas % _DELTA_ESCAPE
    return pack(codes, code_offsets[offsets])


def delta_decode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``delta_encode`` into values and offsets."""
    codes, code_offsets = unpack(column, np.uint16)
    cumsum = sizes_to_offsets(codes)
    is_value = codes != _DELTA_ESCAPE
    offsets = sizes_to_offsets(is_value)[code_offsets]
    return (
        cumsum[1:][is_value] - np.repeat(cumsum[code_offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def to_struct_lists(offsets: np.ndarray, **fields) -> pa.Array:
    """Build an Arrow array with one list of structs per sequence."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
