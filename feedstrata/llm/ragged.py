"""Ragged arrays stored as flat NumPy values plus offsets, with conversions to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_LIMITS = 1 << np.arange(7, 63, 7)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split non-null texts into batches of about ``max_bytes`` bytes."""
    return (
        texts[batch]
        for batch in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists; ``offsets`` index lists, not elements."""
    values, value_offsets = from_lists(lists)
    return to_lists(values, value_offsets[offsets])


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take items in order from ``first`` where the mask is true and from ``second`` elsewhere."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def from_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode lists of non-negative integers as varints, making small values cheap to shuffle."""
    starts = lengths_to_offsets(1 + np.searchsorted(_VARINT_LIMITS, values, "right"))
    data = np.empty(starts[-1], np.uint8)
    positions, remaining = starts[:-1], values
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (remaining & 127) | (has_more << 7)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_bytes(data, starts[offsets])


def from_varints(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into values and offsets."""
    data, byte_offsets = from_bytes(packed)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = (data[starts[:-1]] & 127).astype(np.int64)
    pending = np.flatnonzero(data[starts[:-1]] > 127)
    byte_index = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.int64) << (7 * byte_index)
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, byte_offsets)
