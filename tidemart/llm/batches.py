"""Helpers for tasks that process Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``column``, which must be non-null.

    Intermediate arrays are many times larger than the input text, so this bounds task memory.
    Rows are never split, and slices are never empty.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        _, starts, counts = np.unique(
            lengths_to_offsets(lengths)[:-1] // target_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert to UTF-8 bytes, so ``split`` and ``lower`` only match ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying it."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def join_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an array without nulls. Inverse of :func:`split_buffer`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
