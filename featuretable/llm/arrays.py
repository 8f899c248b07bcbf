"""Utilities for ragged arrays, stored as a flat array of values plus the start offset of each row."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Added to each row's content size so that a byte limit also bounds the number of empty rows.
ROW_OVERHEAD_BYTES = 64

# Chunk size for steps that allocate many temporary arrays, regardless of row length. Does not affect results.
CHUNK_VALUES = 2**18


def iter_chunks(count: int) -> Iterator[slice]:
    """Yield slices that split ``count`` values into chunks of at most ``CHUNK_VALUES``."""
    return (
        slice(start, min(start + CHUNK_VALUES, count))
        for start in range(0, count, CHUNK_VALUES)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_row(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the positions that fall in each row. ``positions`` must be sorted in ascending order."""
    return np.diff(np.searchsorted(positions, offsets))


def run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    is_run_start = np.ones(len(ordered), bool)
    is_run_start[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(is_run_start)
    return ordered[starts], np.diff(starts, append=len(ordered))


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a read-only ``dtype`` view of a string or binary column without nulls, and its row offsets in elements."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    is_large = column.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column in which each row holds the bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`pack`, but encode non-negative, mostly small integers as LEB128 varints (seven bits per byte)."""
    starts = sizes_to_offsets(
        np.searchsorted(1 << np.arange(7, 63, 7), values, "right") + 1
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        pending = np.flatnonzero(values > 0x7F)
        data[positions] = values.astype(np.uint8)
        data[positions[pending]] |= 0x80
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return pack(data, starts[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by :func:`pack_varints` into values and row offsets."""
    data, offsets = unpack(column)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 0x7F)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] > 0x7F
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values, np.searchsorted(ends, offsets)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array in which each row holds the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_byte_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of a string or binary column, each holding at most ``max_bytes`` plus one row."""
    _, offsets = unpack(column)
    _, sizes = run_length_encode(
        (offsets[:-1] + ROW_OVERHEAD_BYTES * np.arange(len(column))) // max_bytes
    )
    return (
        slice(start, end) for start, end in pairwise(sizes_to_offsets(sizes).tolist())
    )


def _find_passage_end(window: bytes) -> int:
    """Find a split point before the last byte: after a newline in the second half, a space, or a UTF-8 character."""
    size = len(window) - 1
    end = (
        window.rfind(b"\n", size // 2, size) + 1
        or window.rfind(b" ", 0, size) + 1
        or size
    )
    while window[end] & 0xC0 == 0x80:
        end -= 1
    return end


def split_passages(texts: pa.Array, max_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Return zero-copy passages of at most ``max_bytes``, and the index of each text's first passage."""
    data, offsets = unpack(texts)
    split_points = []
    for row in np.flatnonzero(np.diff(offsets) > max_bytes):
        start = offsets[row]
        while offsets[row + 1] - start > max_bytes:
            start += _find_passage_end(data[start : start + max_bytes + 1].tobytes())
            split_points.append(start)
    passage_offsets = np.sort(np.append(offsets, np.array(split_points, np.int64)))
    return pack(data, passage_offsets).view(pa.string()), np.arange(
        len(offsets)
    ) + np.searchsorted(split_points, offsets)
