"""Indexing helpers for ragged arrays, stored as flat NumPy arrays of concatenated rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_slices(
    offsets: np.ndarray, max_elements: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_rows`` and ``max_elements``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, and the row offsets into it."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into consecutive values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def one_list(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap all values in a single-row Arrow list array."""
    return list_array(values, np.array([len(values)]))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply a per-character function to an array of code points, calling it once per distinct character."""
    distinct_codes = np.bincount(code_points).nonzero()[0]
    lookup_table = np.zeros(distinct_codes.max(initial=0) + 1, "<u4")
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
    return lookup_table.take(code_points)
