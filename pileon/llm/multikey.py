"""Count the frequent prefixes of many suffixes with a multikey three-way quicksort (Bentley and Sedgewick, 1997).

Only pointers are reordered. Each partition is split into suffixes whose next key is less than, equal to or greater than
a pivot. The equal partition shares one more key, so its size is the count of that prefix, and its pointers advance to
the next key. Partitions too small to contain a frequent prefix are pruned. Splits are vectorised across all partitions.
"""

from __future__ import annotations

import numpy as np

from pileon.llm.arrays import lengths_to_offsets, row_sums

END = -1


def count_prefixes(
    keys: np.ndarray,
    suffix_counts: np.ndarray,
    partial_depths: np.ndarray,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a representative row, length in keys and count for each prefix that occurs at least `min_count` times.

    Args:
        keys: one row per suffix, truncated to the maximum depth and padded with at least one `END`.
        suffix_counts: the number of suffixes each row represents.
        partial_depths: for each row, the length up to which its prefixes also occur outside this input. These prefixes
            are counted regardless of `min_count`, so the caller can sum the partial counts.
    """
    width = keys.shape[1]
    rng = np.random.default_rng(0)
    weights = np.where(
        np.arange(width) < partial_depths[:, None],
        min_count,
        suffix_counts[:, None].astype(np.int64),
    )
    keys, weights = keys.ravel(), (weights * (keys != END)).ravel()

    def select_frequent(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)
        members = pointers[indices]
        offsets = np.searchsorted(indices, bounds)
        is_frequent = row_sums(weights[members], offsets) >= min_count
        sizes = np.diff(offsets)
        return members[np.repeat(is_frequent, sizes)], sizes[is_frequent]

    pointers, results = np.arange(0, len(keys), width), [np.empty((2, 0), np.int64)]
    sizes = np.array([len(pointers)])
    while len(pointers):
        bounds, current = lengths_to_offsets(sizes), keys[pointers]
        pivot_candidates = current[
            bounds[:-1] + rng.integers(sizes, size=(3, len(sizes)))
        ]
        pivots = np.repeat(np.sort(pivot_candidates, axis=0)[1], sizes)
        (less, n_less), (greater, n_greater) = select_frequent(
            current < pivots
        ), select_frequent(current > pivots)
        equal, n_equal = select_frequent(current == pivots)
        offsets = lengths_to_offsets(n_equal)
        results.append(
            [
                equal[offsets[:-1]],
                row_sums(suffix_counts[equal // width].astype(np.int64), offsets),
            ]
        )
        pointers, sizes = np.concatenate([less, equal + 1, greater]), np.concatenate(
            [n_less, n_equal, n_greater]
        )
    last_key_indices, counts = np.hstack(results)
    return last_key_indices // width, last_key_indices % width + 1, counts
