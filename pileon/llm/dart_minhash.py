"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020), computed for batches of texts.

Each possible shingle defines a (weight, rank) plane of deterministic pseudorandom points, which the paper calls darts.
A text accepts the darts that fall below its weight for that shingle. Every dart maps to one signature coordinate, and
each coordinate keeps the accepted dart with the minimum rank. Two signatures then agree in a coordinate with a
probability equal to the weighted Jaccard similarity. Only the lowest-ranked darts need to be generated, so the cost is
about n + k log k for n shingles and k coordinates, instead of n * k.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pileon.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    hash_spans,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    mix64,
    get_text_buffers,
)

_UNIT = 2**16
_NO_DART = np.iinfo(np.uint64).max
_POISSON_BOUNDS = np.cumsum(
    [_UNIT / math.e / math.factorial(count) for count in range(9)]
)
_DARTS_IN_AREA = np.searchsorted(_POISSON_BOUNDS, np.arange(_UNIT) + 0.5).astype(
    np.uint8
)


class WeightedSets(NamedTuple):
    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def build_weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Return each text's hashed shingles, weighted 1 + ln n for n occurrences so that repeated text cannot dominate.

    Texts are lowercased and split on ASCII whitespace. A text with too few words, or none, produces a single shingle.
    """
    data, offsets = get_text_buffers(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    starts, ends = np.flatnonzero(np.diff(is_space, append=True)).reshape(-1, 2).T + 1
    word_hashes = np.pad(hash_spans(data, starts, ends - starts), (0, shingle_words))
    word_offsets = np.searchsorted(starts, offsets)
    shingle_counts = np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
    shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    words_left = np.repeat(word_offsets[1:], shingle_counts) - shingle_starts
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for step in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[shingle_starts + step] * (
            words_left > step
        )

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[shingle_offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts, append=len(shingles)))
    return WeightedSets(
        shingles[run_starts], weights, np.searchsorted(run_starts, shingle_offsets)
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a signature of `num_hashes` 32-bit values for each set.

    Each shingle's plane is divided into unit-weight strips, and each strip into unit-rank areas with a
    Poisson-distributed number of darts. Areas are visited in rank order until every coordinate of a set is filled.
    """
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    element_idx = row_indices(strip_counts)
    level = concat_ranges(0, strip_counts)
    strip_hashes = mix64(mix64(sets.elements)[element_idx] + level.view(np.uint64))
    weight_limits = (np.minimum(sets.weights[element_idx] - level, 1) * _UNIT).astype(
        np.uint64
    )
    set_idx = row_indices(np.diff(sets.offsets))[element_idx]
    stride = np.ceil(
        num_hashes
        * (math.log(num_hashes) + 1)
        / 2
        / row_sums(sets.weights, sets.offsets)
    ).astype(np.int64)

    min_ranks = np.full((len(stride), num_hashes), _NO_DART)
    pending = np.arange(len(strip_hashes))
    iteration = 0
    while len(pending):
        counts = stride[set_idx[pending]]
        strip_idx = np.repeat(pending, counts)
        rank = concat_ranges(iteration * counts, counts).view(np.uint64)
        area_hashes = mix64(strip_hashes[strip_idx] + rank)
        dart_counts = _DARTS_IN_AREA[(area_hashes >> 48).view(np.int64)]
        area_idx = row_indices(dart_counts)
        # Bit layout of a 64-bit dart: rank within the area (32), coordinate (16), weight within the strip (16).
        darts = mix64(
            area_hashes[area_idx] + concat_ranges(0, dart_counts).view(np.uint64)
        )
        strip_idx = strip_idx[area_idx]
        ranks = np.where(
            darts & (_UNIT - 1) < weight_limits[strip_idx],
            rank[area_idx] << 32 | darts >> 32,
            _NO_DART,
        )
        coordinates = ((darts >> 16 & (_UNIT - 1)) * num_hashes >> 16).view(np.int64)
        np.minimum.at(
            min_ranks.ravel(), set_idx[strip_idx] * num_hashes + coordinates, ranks
        )
        pending = pending[(min_ranks == _NO_DART).any(axis=1)[set_idx[pending]]]
        iteration = iteration + 1
    return min_ranks.astype(np.int32)


def make_jaccard_scorer(sets: WeightedSets) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes the exact weighted Jaccard similarity between one set and several others."""
    distinct, codes = np.unique(sets.elements, return_inverse=True)
    sizes = np.diff(sets.offsets)
    totals = row_sums(sets.weights, sets.offsets)
    query_weights = np.zeros(len(distinct))

    def compute_similarity(query: int, candidates: np.ndarray) -> np.ndarray:
        query_pos = slice(sets.offsets[query], sets.offsets[query + 1])
        candidate_pos = concat_ranges(sets.offsets[candidates], sizes[candidates])
        query_weights[codes[query_pos]] = sets.weights[query_pos]
        intersection = row_sums(
            np.minimum(
                query_weights[codes[candidate_pos]], sets.weights[candidate_pos]
            ),
            lengths_to_offsets(sizes[candidates]),
        )
        query_weights[codes[query_pos]] = 0
        return intersection / (totals[query] + totals[candidates] - intersection)

    return compute_similarity
