"""Exact dot products of integer vectors using bit-sliced arithmetic (O'Neil and Quass, 1997).

Bit plane i of a vector holds bit i of each element. The dot product of two vectors is the sum, over all pairs of their
planes, of the popcount of the pair's bitwise AND, weighted by a power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pileon.llm.arrays import run_start_mask


def count_planes(
    rows: np.ndarray, columns: np.ndarray, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count each (row, column) index pair and yield the bit planes of the counts, least significant first.

    Each plane is yielded as the indices of its nonzero rows and `n_words` 64-bit words for each of those rows.
    """
    flat_indices, counts = np.unique(
        rows * (64 * n_words) + columns, return_counts=True
    )
    while len(flat_indices):
        set_bits = flat_indices[counts & 1 == 1]
        word_starts = np.flatnonzero(run_start_mask(set_bits >> 6))
        row, word = np.divmod(set_bits[word_starts] >> 6, n_words)
        is_row_start = run_start_mask(row)
        plane = np.zeros((is_row_start.sum(), n_words), np.uint64)
        plane[np.cumsum(is_row_start) - 1, word] = np.bitwise_or.reduceat(
            1 << (set_bits & 63).view(np.uint64), word_starts
        )
        yield row[is_row_start], plane
        flat_indices = flat_indices[counts > 1]
        counts = counts[counts > 1] >> 1


class SignedPlanes:
    """An integer vector stored as two's complement bit planes. The most significant plane has a negative weight."""

    def __init__(self, values: np.ndarray) -> None:
        n_planes = int(max(values.max(), ~values.min())).bit_length() + 1
        bits = (
            np.pad(values, (0, -len(values) % 64)) >> np.arange(n_planes)[:, None] & 1
        )
        self._planes = np.packbits(
            bits.astype(np.uint8), axis=1, bitorder="little"
        ).view("<u8")
        self._place_values = [2**bit for bit in range(n_planes - 1)] + [
            -(2 ** (n_planes - 1))
        ]

    def sums(self, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
        """For each row, sum the vector's values at that row's indices in `columns`, including duplicates."""
        sums = np.zeros(n_rows, np.int64)
        for bit, (nonzero_rows, count_plane) in enumerate(
            count_planes(rows, columns, self._planes.shape[1])
        ):
            for plane, place_value in zip(self._planes, self._place_values):
                sums[nonzero_rows] += np.bitwise_count(count_plane & plane).sum(
                    axis=1, dtype=np.int64
                ) * (place_value << bit)
        return sums
