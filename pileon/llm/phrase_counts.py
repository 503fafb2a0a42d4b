"""Exact counts of all frequent phrases in a corpus, using a single shuffle of its suffixes.

Every word starts a suffix, truncated to the maximum phrase length. Suffixes are bucketed by their first word, so each
bucket holds all occurrences of its phrases and can be sorted and counted independently. If that word is a hot key that
would skew a bucket, the first two words are used, and so on. A suffix whose prefixes are all hot is salted with its
input partition id. Only hot prefixes produce partial counts that need to be summed across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned

from pileon.llm.arrays import (
    to_binary_array,
    run_start_mask,
    hash_spans,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    mix64,
    get_text_buffers,
)
from pileon.llm.frames import get_shuffle_partitions
from pileon.llm.multikey import END, count_prefixes
from pileon.llm.splitting import is_any_of, split_at

# Phrases never cross a delimiter in PIECE_ENDS; BLANKS only separate words within a phrase.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"

_PORTION_BYTES = 2**21
_SUFFIXES_AT_ONCE = 2**19
_SAMPLED_PER_BUCKET = 2048
_CROWDED_SHARE = 1 / 8
_CELL_BITS = 24
_ENTRY = np.dtype([("n_words", "u1"), ("n_crowded", "u1"), ("copies", "<u4")])


class _SuffixBatch(NamedTuple):
    """A batch of suffixes, each with its source row index, word codes padded with `END`, and prefix hashes."""

    rows: pa.RecordBatch
    row: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    vocabulary: pa.Array


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[_SuffixBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _PORTION_BYTES)
    ):
        words = split_at(pc.ascii_lower(rows["text"]), PIECE_ENDS + BLANKS)
        vocab_bytes, vocab_offsets = get_text_buffers(words.vocabulary)
        word_hashes = hash_spans(
            vocab_bytes, vocab_offsets[:-1], np.diff(vocab_offsets)
        )
        is_segment_start = np.zeros(len(words.codes) + max_words, bool)
        is_segment_start[
            np.searchsorted(
                words.starts, np.flatnonzero(is_any_of(words.data, PIECE_ENDS))
            )
        ] = True
        is_segment_start[len(words.codes)] = True
        for positions, row_idx in words.slices(_SUFFIXES_AT_ONCE):
            codes, hashes = (
                np.empty((len(positions), max_words), dtype)
                for dtype in (np.int32, np.uint64)
            )
            prefix_hash = rows["lang_hash"].to_numpy().view(np.uint64)[row_idx]
            in_segment = np.ones(len(positions), bool)
            for depth in range(max_words):
                code = words.codes.take(positions + depth, mode="clip")
                codes[:, depth] = np.where(in_segment, code, END)
                hashes[:, depth] = prefix_hash = np.where(
                    in_segment, mix64(prefix_hash ^ word_hashes[code]), prefix_hash
                )
                in_segment &= ~is_segment_start[positions + depth + 1]
            yield _SuffixBatch(rows, row_idx, codes, hashes, words.vocabulary)


def _estimate_loads(
    docs: DataFrame, max_words: int, bucket_suffixes: int
) -> tuple[float, np.ndarray]:
    """Estimate the total suffix count and find the hash slots of hot prefixes (at most 2**24 slots).

    Both come from a uniform sample of suffixes: longer texts are more likely to be sampled, but contribute a smaller
    fraction of their suffixes. The estimates affect only partitioning, never the resulting counts.
    """
    sample_rate = min(_SAMPLED_PER_BUCKET / bucket_suffixes, 1)

    def estimate_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for suffixes in _iter_suffix_batches(batches, max_words):
            is_sampled = (
                rng.random(len(suffixes.row))
                * suffixes.rows["chance"].to_numpy()[suffixes.row]
                < sample_rate
            )
            prefixes, counts = np.unique(
                suffixes.hashes[is_sampled][suffixes.codes[is_sampled] != END],
                return_counts=True,
            )
            yield pa.record_batch(
                {"prefix": prefixes.view(np.int64), "n": counts / sample_rate}
            )
            yield pa.record_batch(
                {
                    "prefix": pa.nulls(1, pa.int64()),
                    "n": [is_sampled.sum() / sample_rate],
                }
            )

    probability_expr = f"least(greatest(octet_length(text), {_SAMPLED_PER_BUCKET}) / {bucket_suffixes}, 1D) AS chance"
    sample = docs.selectExpr("*", probability_expr).where("rand(0) < chance")
    counts = (
        sample.mapInArrow(estimate_prefix_counts, "prefix long, n double")
        .groupBy("prefix")
        .agg(F.sum("n").alias("n"))
    )
    hot_prefixes = counts.where(
        f"prefix IS NULL OR n > {bucket_suffixes * _CROWDED_SHARE}"
    )
    slots, sizes = (
        hot_prefixes.groupBy(shiftrightunsigned("prefix", 64 - _CELL_BITS))
        .sum("n")
        .toArrow()
        .columns
    )
    return sum(
        sizes.filter(slots.is_null()).to_pylist()
    ), slots.drop_null().to_numpy().astype(np.int32)


def _pack_suffixes_by_bucket(
    suffixes: _SuffixBatch, is_hot_slot: np.ndarray, n_buckets: int, partition_id: int
) -> pa.RecordBatch:
    """Return one row per bucket and language, with the text of its distinct suffixes and an `_ENTRY` for each."""
    is_hot_prefix = np.logical_and.accumulate(
        is_hot_slot[(suffixes.hashes >> 64 - _CELL_BITS).view(np.int64)], axis=1
    )
    n_hot_prefixes = (is_hot_prefix & (suffixes.codes != END)).sum(axis=1)
    routing_hash = suffixes.hashes[
        np.arange(len(is_hot_prefix)),
        np.minimum(n_hot_prefixes, is_hot_prefix.shape[1] - 1),
    ]
    bucket = (
        (routing_hash >> 2).view(np.int64) + partition_id * is_hot_prefix[:, -1]
    ) % n_buckets
    langs = suffixes.rows["lang"].dictionary_encode()
    group_key = bucket * len(langs.dictionary) + langs.indices.to_numpy()[suffixes.row]

    # Sorting by hash only makes equal suffixes adjacent. Duplicates are detected by comparing word codes.
    order = np.argsort(
        group_key.view(np.uint64) << 36
        | routing_hash >> 52 << 24
        | suffixes.hashes[:, -1] & 2**24 - 1
    )
    codes = suffixes.codes[order]
    is_run_start = run_start_mask(group_key[order])
    is_run_start[1:] |= (codes[1:] != codes[:-1]).any(axis=1)
    run_starts = np.flatnonzero(is_run_start)
    codes = codes[run_starts]
    unique_idx = order[run_starts]
    entries = np.empty(len(run_starts), _ENTRY)
    entries["n_words"], entries["n_crowded"] = (codes != END).sum(
        axis=1
    ), n_hot_prefixes[unique_idx]
    entries["copies"] = np.diff(run_starts, append=len(order))

    word_bytes, word_offsets = get_text_buffers(
        pc.binary_replace_slice(suffixes.vocabulary, 0, 0, " ").take(
            codes[codes != END]
        )
    )
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(group_key[unique_idx])), len(unique_idx)
    )
    return pa.record_batch(
        {
            "bucket": bucket[unique_idx[group_offsets[:-1]]].astype(np.int32),
            "lang": suffixes.rows["lang"].take(
                suffixes.row[unique_idx[group_offsets[:-1]]]
            ),
            "words": to_binary_array(
                word_bytes,
                word_offsets[lengths_to_offsets(entries["n_words"])[group_offsets]],
            ),
            "entries": to_binary_array(entries, group_offsets),
        }
    )


def _count_bucket(
    packed_suffixes: pa.Table, max_words: int, min_count: int
) -> pa.Table:
    """Count the phrases in one bucket by sorting its suffixes, with language as the first sort key."""
    entry_bytes, entry_offsets = get_text_buffers(
        packed_suffixes["entries"].combine_chunks()
    )
    entries = entry_bytes.view(_ENTRY)
    words = split_at(packed_suffixes["words"].combine_chunks(), b" ")
    langs = packed_suffixes["lang"].combine_chunks().dictionary_encode()
    keys = np.full((len(entries), max_words + 2), END, np.int32)
    keys[:, 0] = np.repeat(
        langs.indices.to_numpy(), np.diff(entry_offsets) // _ENTRY.itemsize
    )
    keys[:, 1:-1][np.arange(max_words) < entries["n_words"][:, None]] = words.codes
    row_idx, n_keys, counts = count_prefixes(
        keys, entries["copies"].copy(), entries["n_crowded"] + 1, min_count
    )

    first_word = lengths_to_offsets(entries["n_words"])[row_idx]
    lengths = np.where(
        n_keys > 1, words.ends[first_word + n_keys - 2] - words.starts[first_word], 0
    )
    phrases = to_binary_array(
        words.data[concat_ranges(words.starts[first_word], lengths)],
        lengths_to_offsets(lengths),
    ).cast(pa.string())
    return pa.table(
        {
            "lang": langs.dictionary.take(keys[row_idx, 0]),
            "phrase": phrases,
            "count": counts,
        }
    )


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, bucket_suffixes: int
) -> DataFrame:
    """Return lang, phrase and count for all phrases of up to `max_words` words that occur at least `min_count` times.

    `docs` must have non-null `lang` and `text`. The empty phrase precedes every word, so its count is the word total.
    """
    docs = docs.selectExpr("lang", "xxhash64(lang) AS lang_hash", "text")
    n_suffixes, hot_slots = _estimate_loads(docs, max_words, bucket_suffixes)
    hot_slots_broadcast = docs.sparkSession.sparkContext.broadcast(hot_slots)
    n_partitions = get_shuffle_partitions(docs)
    n_buckets = max(math.ceil(n_suffixes / bucket_suffixes), n_partitions)

    def route_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_hot_slot = np.zeros(2**_CELL_BITS, bool)
        is_hot_slot[hot_slots_broadcast.value] = True
        for suffixes in _iter_suffix_batches(batches, max_words):
            yield _pack_suffixes_by_bucket(
                suffixes, is_hot_slot, n_buckets, TaskContext.get().partitionId()
            )

    def count_bucket_phrases(packed_suffixes: pa.Table) -> pa.Table:
        return _count_bucket(packed_suffixes, max_words, min_count)

    routed = docs.mapInArrow(
        route_suffixes, "bucket int, lang string, words binary, entries binary"
    )
    by_bucket = routed.repartitionById(n_partitions, "bucket").groupBy("bucket")
    partial_counts = by_bucket.applyInArrow(
        count_bucket_phrases, "lang string, phrase string, count long"
    )
    return (
        partial_counts.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(f"count >= {min_count}")
    )
