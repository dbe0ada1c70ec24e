"""Helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def unpack(rows: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat ``dtype`` values and row offsets."""
    rows = rows.cast(pa.large_binary())
    dtype = np.dtype(dtype)
    _, byte_offsets, data = rows.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    offsets = (byte_offsets - byte_offsets[0]) // dtype.itemsize
    return np.frombuffer(data or b"", dtype, offsets[-1], byte_offsets[0]), offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow ``list<int32>`` array from flat values and row offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.astype(np.int32)
    )


def flatten(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and row offsets. Null lists are treated as empty."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def concatenate_parts(
    parts: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary ``parts`` selected by each row of ``indices`` into one value."""
    data, part_offsets = unpack(parts.take(indices), np.uint8)
    return pack(data, part_offsets[offsets])
