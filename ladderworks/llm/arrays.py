"""Helpers for ragged arrays within a task, stored as a flat values array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return a list array's offsets relative to its flattened values."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from byte offsets into `data`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and raw bytes of a string or binary array that has no nulls."""
    _, offsets_buffer, data_buffer = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays in order, taking from `first` where `is_first` is true and from `second` otherwise."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly `max_bytes` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    start_offsets = get_offsets_and_bytes(texts)[0][:-1]
    split_indices = [
        0,
        *(np.flatnonzero(np.diff(start_offsets // max_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(split_indices, split_indices[1:]):
        yield texts[start:end]
