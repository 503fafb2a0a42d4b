"""NumPy helpers for ragged arrays, stored as a flat array of values plus `offsets` marking the row boundaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def among(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in `sorted_values`, which may be empty."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def read_unaligned(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a `dtype` value at every byte offset, zero-padding past the end of `data`."""
    return np.ndarray(
        len(data), dtype, np.pad(data, (0, np.dtype(dtype).itemsize)), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    chunk_counts = (lengths + 7) // 8
    offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunks = read_unaligned(data, "<u8")[
        np.repeat(starts, chunk_counts) + 8 * chunk_indices
    ]
    chunks[offsets[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
    mixed = mix64(mix64(chunks) + chunk_indices.view(np.uint64))
    return mix64(row_sums(mixed, offsets) + lengths.astype(np.uint64))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split the rows into slices of about `target_bytes`, keeping working memory independent of Spark's batch size."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 64)
    n_chunks = max(round(offsets[-1] / target_bytes), 1)
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * n_chunks // offsets[-1])
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate the arrays into non-empty batches of about `target_bytes`."""
    buffer, n_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        if (n_bytes := n_bytes + array.nbytes) >= target_bytes:
            batch = np.concatenate(buffer, dtype=array.dtype)
            buffer = []
            n_bytes = 0
            yield batch
    if n_bytes:
        yield np.concatenate(buffer, dtype=buffer[0].dtype)
