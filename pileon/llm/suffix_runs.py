"""Map and reduce sides of the distributed suffix sort: build front-coded sorted runs and merge them to find repeats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pileon.llm.anchors import Anchors, Window
from pileon.llm.arrays import (
    to_binary_array,
    run_start_mask,
    coalesce_arrays,
    hash_spans,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    get_text_buffers,
)
from pileon.llm.loser_tree import decode_front_coded, merge_runs

RUNS_SCHEMA = "bucket int, heads binary, tails binary, befores binary, settled binary"
SPANS_SCHEMA = "id long, key long, start int, end int"

# Big-endian with the id's sign bit flipped, so that bytewise comparison orders locations from earliest to latest.
_LOCATION_DTYPE = np.dtype([("id", ">i8"), ("key", ">i8"), ("position", ">i4")])
_SIGN_BIT = np.iinfo(np.int64).min
_HEAD_DTYPE = np.dtype(
    [("common", "u2"), ("behind", "u2"), ("ahead", "u2"), ("place", _LOCATION_DTYPE)]
)
_SPAN_DTYPE = np.dtype([("id", "i8"), ("key", "i8"), ("start", "i4"), ("end", "i4")])
_RUN_BYTES = 2**23
_SPLIT_BATCH_SIZE = 2**10


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows[0].nbytes}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each matrix row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]


def _build_spans(
    locations: np.ndarray, lookbehind: np.ndarray, lookahead: np.ndarray
) -> np.ndarray:
    columns = [
        locations["id"] ^ _SIGN_BIT,
        locations["key"],
        locations["position"] - lookbehind,
        locations["position"] + lookahead,
    ]
    return np.asarray(np.rec.fromarrays(columns, dtype=_SPAN_DTYPE))


def _sort_and_deduplicate(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort records in place and deduplicate those that differ only in location, keeping the earliest.

    Return the unique records and the spans of the later duplicates, which are already known to be repeats. A passage
    therefore takes the same space in a run no matter how often it occurs.
    """
    _as_strings(records).sort(kind="stable")
    lcp = _common_prefix_lengths(records.view(np.uint8).reshape(len(records), -1))
    is_duplicate = lcp >= records.itemsize - _LOCATION_DTYPE.itemsize
    duplicates = records[is_duplicate & (lcp < records.itemsize)]
    return records[~is_duplicate], _build_spans(
        duplicates["place"], duplicates["behind"], duplicates["ahead"]
    )


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts anchored suffixes by their first `window.size` bytes, hash-partitioned by anchor key into `buckets`.

    Each suffix stores its left context in reverse, because its windows start up to `reach` bytes earlier. A hot anchor
    would overload one bucket, so each of its windows is partitioned separately as a suffix of its own.
    """

    window: Window
    buckets: int

    def records(
        self, anchors: Anchors, is_hot: np.ndarray, ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Build one record per anchor, laid out so a bytewise sort orders by bucket, suffix, context and location."""
        window_size = self.window.size
        context_width = self.window.reach + 1
        fields = [
            ("bucket", ">u4"),
            ("suffix", "u1", (window_size,)),
            ("before", "u1", (context_width,)),
            *_HEAD_DTYPE.descr[1:],
        ]
        records = np.empty(len(anchors.at), fields)
        padded = np.pad(anchors.data, (context_width, window_size))
        records["bucket"] = np.where(is_hot, self.buckets, anchors.hash % self.buckets)
        records["suffix"] = sliding_window_view(padded, window_size)[
            anchors.at + context_width
        ] * _prefix_mask(anchors.ahead, window_size)
        records["before"] = sliding_window_view(padded, context_width)[
            anchors.at, ::-1
        ] * _prefix_mask(anchors.behind, context_width)
        records["behind"], records["ahead"] = anchors.behind, anchors.ahead
        locations = records["place"]
        locations["id"], locations["key"], locations["position"] = (
            ids[anchors.row] ^ _SIGN_BIT,
            keys[anchors.row],
            anchors.position,
        )
        return records

    def runs(self, records: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Sort a task's records into memory-bounded runs, and yield each run as a batch with one row per bucket."""
        resolved_spans = []

        def split_hot_anchors() -> Iterator[np.ndarray]:
            for chunk in coalesce_arrays(records, _RUN_BYTES):
                hot_records = chunk[chunk["bucket"] == self.buckets]
                yield chunk[chunk["bucket"] < self.buckets]
                if len(hot_records):
                    hot_records, spans = _sort_and_deduplicate(hot_records)
                    resolved_spans.append(spans)
                for start in range(0, len(hot_records), _SPLIT_BATCH_SIZE):
                    yield self._single_windows(
                        hot_records[start : start + _SPLIT_BATCH_SIZE]
                    )

        for run, spans in map(
            _sort_and_deduplicate, coalesce_arrays(split_hot_anchors(), _RUN_BYTES)
        ):
            yield self._front_coded(run, np.concatenate([*resolved_spans, spans]))
            resolved_spans.clear()

    def _single_windows(self, records: np.ndarray) -> np.ndarray:
        window_size = self.window.size
        min_shifts = window_size - records["ahead"].astype(np.int64)
        window_counts = records["behind"] - min_shifts + 1
        record_indices = row_indices(window_counts)
        shifts = concat_ranges(min_shifts, window_counts)
        contexts = sliding_window_view(
            np.hstack([records["before"][:, ::-1], records["suffix"]]),
            window_size,
            axis=1,
        )
        windows = contexts[record_indices, -1 - shifts]
        window_records = records[record_indices]
        hashes = hash_spans(
            windows.ravel(),
            window_size * np.arange(len(windows)),
            np.full(len(windows), window_size),
        )
        window_records["bucket"], window_records["suffix"], window_records["before"] = (
            hashes % self.buckets,
            windows,
            0,
        )
        window_records["behind"], window_records["ahead"] = 0, window_size
        window_records["place"]["position"] -= shifts
        return window_records

    def _front_coded(
        self, records: np.ndarray, resolved_spans: np.ndarray
    ) -> pa.RecordBatch:
        """Front-code a run into one row per non-empty bucket, so cost scales with run size rather than bucket count.

        Each suffix stores only the bytes after its common prefix. The rows also carry `resolved_spans`, partitioned by
        text key.
        """
        resolved_spans = resolved_spans[
            np.argsort(resolved_spans["key"] % self.buckets, kind="stable")
        ]
        window_size = self.window.size
        span_buckets = resolved_spans["key"] % self.buckets
        bucket_ids = np.append(
            np.union1d(records["bucket"].astype(np.int64), span_buckets), self.buckets
        )
        bucket_offsets = np.searchsorted(records["bucket"], bucket_ids)
        lcp = _common_prefix_lengths(records["suffix"]) * ~run_start_mask(
            records["bucket"]
        )
        headers = np.rec.fromarrays(
            [lcp, records["behind"], records["ahead"], records["place"]],
            dtype=_HEAD_DTYPE,
        )
        tails = records["suffix"][
            _prefix_mask(records["ahead"], window_size)
            & ~_prefix_mask(lcp, window_size)
        ]
        left_contexts = records["before"][
            _prefix_mask(records["behind"], self.window.reach + 1)
        ]
        columns = {
            "bucket": bucket_ids[:-1].astype(np.int32),
            "heads": to_binary_array(headers, bucket_offsets),
            "tails": to_binary_array(
                tails,
                lengths_to_offsets(np.maximum(records["ahead"] - lcp, 0))[
                    bucket_offsets
                ],
            ),
            "befores": to_binary_array(
                left_contexts, lengths_to_offsets(records["behind"])[bucket_offsets]
            ),
            "settled": to_binary_array(
                resolved_spans, np.searchsorted(span_buckets, bucket_ids)
            ),
        }
        return pa.record_batch(columns)

    def repeats(self, runs: pa.Table) -> pa.Table:
        """Merge the runs of one bucket and return the spans covered by its repeated windows."""
        headers, _ = get_text_buffers(runs["heads"].combine_chunks())
        spans = get_text_buffers(runs["settled"].combine_chunks())[0].view(_SPAN_DTYPE)
        if len(headers):
            headers = headers.view(_HEAD_DTYPE)
            context_width = self.window.reach + 1
            left_contexts = np.zeros((len(headers), context_width), np.uint8)
            left_contexts[_prefix_mask(headers["behind"], context_width)] = (
                get_text_buffers(runs["befores"].combine_chunks())[0]
            )
            suffix_array, lcp = self._merged(runs, headers)
            # A suffix can only have a repeated window if it shares its anchor key with an adjacent suffix.
            has_shared_key = (
                np.maximum(lcp, np.append(lcp[1:], 0)) >= self.window.key_bytes
            )
            if len(suffix_array := suffix_array[has_shared_key]):
                spans = np.concatenate(
                    [
                        spans,
                        self._repeated_windows(
                            headers[suffix_array],
                            left_contexts[suffix_array],
                            lcp[has_shared_key],
                        ),
                    ]
                )
        return pa.table({name: spans[name].copy() for name in _SPAN_DTYPE.names})

    def _merged(
        self, runs: pa.Table, headers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket's suffix array, as indices into `headers`, and its LCP array."""
        window_size = self.window.size
        run_offsets = (
            get_text_buffers(runs["heads"].combine_chunks())[1] // _HEAD_DTYPE.itemsize
        )
        streams = [
            decode_front_coded(
                run["common"].tolist(), run["ahead"].tolist(), tails, window_size
            )
            for run, tails in zip(
                np.split(headers, run_offsets[1:-1]), runs["tails"].to_pylist()
            )
            if len(run)
        ]
        run_indices, lcp = (
            np.fromiter(chain.from_iterable(merge_runs(streams, window_size)), np.int64)
            .reshape(-1, 2)
            .T
        )
        suffix_array = np.empty(len(run_indices), np.int64)
        suffix_array[np.argsort(run_indices, kind="stable")] = np.arange(
            len(run_indices)
        )
        return suffix_array, lcp

    def _repeated_windows(
        self, headers: np.ndarray, left_contexts: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return the spans covered by windows that duplicate an earlier window.

        Two windows starting `shift` bytes before their anchors are equal if those bytes match and the suffixes' common
        prefix covers the rest. All windows of a suffix overlap at its anchor, so the repeated ones form a single span.
        """
        window_size = self.window.size
        num_suffixes = len(headers)
        lookbehind = headers["behind"].copy()
        lookahead = headers["ahead"].copy()
        location_ranks = np.unique(_as_strings(headers["place"]), return_inverse=True)[
            1
        ]
        context_order = np.argsort(_as_strings(left_contexts))
        context_lcp = _common_prefix_lengths(left_contexts[context_order])
        context_ranks = np.argsort(context_order)
        min_shifts = np.full(num_suffixes, window_size)
        max_shifts = np.full(num_suffixes, -1)
        for shift in range(int(lookbehind.max()) + 1):
            active = np.flatnonzero(
                (lookbehind >= shift) & (lookahead >= window_size - shift)
            )
            suffix_groups = np.cumsum(lcp < window_size - shift)
            context_groups = np.cumsum(context_lcp < shift)
            window_groups = np.unique(
                suffix_groups[active] * (num_suffixes + 1)
                + context_groups[context_ranks[active]],
                return_inverse=True,
            )[1]
            earliest_ranks = np.full(len(active), num_suffixes)
            np.minimum.at(earliest_ranks, window_groups, location_ranks[active])
            duplicates = active[location_ranks[active] > earliest_ranks[window_groups]]
            min_shifts[duplicates], max_shifts[duplicates] = (
                np.minimum(min_shifts[duplicates], shift),
                shift,
            )
        has_repeat = max_shifts >= 0
        return _build_spans(
            headers["place"][has_repeat],
            max_shifts[has_repeat],
            window_size - min_shifts[has_repeat],
        )
