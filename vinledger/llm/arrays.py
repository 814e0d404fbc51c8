"""Ragged array helpers for executor tasks. Items are contiguous, delimited by lengths or offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    boundaries = [0, *change_indices.tolist(), len(values)] if len(values) else []
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield batch slices whose total size, excluding the last item, is less than `limit`."""
    return runs(lengths_to_offsets(sizes)[:-1] // limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow binary array at `offsets`, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow list array at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as varints (seven bits per byte), split at `offsets` as in `to_binaries`."""
    widths = np.searchsorted(128 ** np.arange(1, 9), values, side="right") + 1
    starts = lengths_to_offsets(widths)
    digits = np.repeat(values, widths) >> 7 * concat_ranges(
        np.zeros_like(widths), widths
    )
    data = digits.astype(np.uint8) | 128
    data[starts[1:] - 1] &= 127
    return to_binaries(data, starts[offsets])


def from_varints(binaries: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `to_varints` into a flat array of counts."""
    data, _ = to_bytes(binaries)
    ends = np.flatnonzero(data < 128) + 1
    widths = np.diff(ends, prepend=0)
    digits = (data & 127).astype(np.int64) << 7 * concat_ranges(
        np.zeros_like(widths), widths
    )
    return np.add.reduceat(digits, ends - widths)
