"""Find repeated passages within each text using a word-level suffix array, built once per batch of texts."""

from __future__ import annotations

import numpy as np

from pileon.llm.arrays import run_start_mask, row_indices


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    suffix_array = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    unresolved = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(unresolved):
        key_order = np.argsort(keys)
        suffixes = suffix_array[unresolved] = suffix_array[unresolved[key_order]]
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(unresolved * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unresolved = unresolved[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in `suffix_array`.

    If both are preceded by the same symbol, their LCP is one less than that of the pair one position to the left.
    Only the remaining (irreducible) pairs are compared, which takes O(n log n) steps in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    irreducible = np.flatnonzero(
        ~run_start_mask(symbols[suffix_array])
        & run_start_mask(symbols[suffix_array - 1])
    )
    suffixes = suffix_array[irreducible]
    predecessors = suffix_array[irreducible - 1]
    match_ends = np.arange(len(symbols))
    prefix_length = 1
    while len(suffixes):
        offsets = np.arange(prefix_length, 2 * prefix_length)
        matches = symbols.take(
            suffixes[:, None] + offsets, mode="clip"
        ) == symbols.take(predecessors[:, None] + offsets, mode="clip")
        match_ends[suffixes] = suffixes + prefix_length + matches.argmin(axis=1)
        all_match = matches.all(axis=1)
        suffixes = suffixes[all_match]
        predecessors = predecessors[all_match]
        prefix_length = 2 * prefix_length
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(
    codes: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of the maximal word spans that are repeated within their own text.

    `word_offsets` holds each text's offset into `codes`. The suffixes that begin with a repeat form an interval of the
    suffix array, and the deepest interval containing a suffix gives the longest repeat starting at that position.
    """
    lengths = np.diff(word_offsets) + 1
    # Give each text its own alphabet and end sentinel so that matches cannot cross text boundaries.
    text_indices = row_indices(lengths)
    alphabet_size = int(codes.max(initial=0)) + 2
    symbols = text_indices * alphabet_size + np.insert(codes + 1, word_offsets[1:], 0)
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(run_start_mask(ends) & (ends > np.arange(len(ends))))
    return starts - text_indices[starts], ends[starts] - text_indices[starts]


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Both `starts` and `ends` must be in ascending order."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
