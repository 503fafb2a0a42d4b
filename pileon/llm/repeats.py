"""Exact substring deduplication using a distributed, longest-common-prefix (LCP) aware merge sort of suffixes.

1. Use hashes to filter out anchors whose leading bytes are unique in the corpus. This removes most anchors.
2. Each task sorts the suffixes at the remaining anchors and sends a front-coded run to each bucket.
3. Each bucket merges its runs with a loser tree and derives the repeats from the common prefixes.

Hashing is only an optimisation. Every removal is verified by byte comparison, and a collision cannot hide a repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    exists,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pileon.errors import SettingsError
from pileon.functions.sql import exprs
from pileon.llm.anchors import Window
from pileon.llm.arrays import among, run_start_mask, coalesce_arrays
from pileon.llm.frames import (
    struct_excluding,
    let,
    or_empty,
    get_shuffle_partitions,
    workspace,
)
from pileon.llm.suffix_runs import RUNS_SCHEMA, SPANS_SCHEMA, SuffixSorter
from pileon.operators.joins import join_lookup
from pileon.session import materialize, materialize_counting

_OCCURRENCE_BATCH_BYTES = 2**23
_OCCURRENCE_DTYPE = np.dtype([("anchor", "i8"), ("key", "i8")])


def _sort_deterministically(texts: DataFrame, *columns: str) -> DataFrame:
    """Sort partitions by `key`. Shuffle output depends on input order, so a retried task must see the same order."""
    return texts.select(*columns).sortWithinPartitions("key")


def _find_shared_anchors(texts: DataFrame, window: Window) -> DataFrame:
    """Return each `anchor` hash that occurs more than once, with its `total` and the `key` of each text containing it.

    Tasks pre-aggregate their counts into one row per anchor. Their other occurrences are already known to be shared
    and are also partitioned by text key, so a frequent anchor does not become a hot key.
    """

    def iter_occurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        keys = batch["key"].to_numpy()
        for anchors in window.anchors(batch["bytes"]):
            yield np.rec.fromarrays(
                [anchors.hash, keys[anchors.row]], dtype=_OCCURRENCE_DTYPE
            )

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_arrays(
            (part for batch in batches for part in iter_occurrences(batch)),
            _OCCURRENCE_BATCH_BYTES,
        ):
            order = np.argsort(chunk["anchor"], kind="stable")
            anchors = chunk["anchor"][order]
            keys = chunk["key"][order]
            is_first = run_start_mask(anchors)
            counts = np.zeros(len(chunk), np.int32)
            counts[is_first] = np.diff(np.flatnonzero(is_first), append=len(chunk))
            yield pa.record_batch({"anchor": anchors, "key": keys, "n": counts}).filter(
                is_first | run_start_mask(keys)
            )

    total_expr = "sum(n) OVER (PARTITION BY anchor, if(n = 0, key, NULL)) AS total"
    partial_counts = _sort_deterministically(texts, "key", "bytes").mapInArrow(
        count_anchors, "anchor long, key long, n int"
    )
    return partial_counts.selectExpr("anchor", "key", total_expr).where("total != 1")


def _group_anchors_by_text(
    shared_anchors: DataFrame, hot_anchors: DataFrame
) -> DataFrame:
    """Group anchors by text `key`, collecting all of them into `shared` and the hot ones into `crowded`."""
    hot_flags = hot_anchors.selectExpr("anchor", "anchor AS crowded").distinct()
    flagged_anchors = join_lookup(
        shared_anchors, hot_flags, "anchor", "left", spread_by="key", few_match=True
    )
    return flagged_anchors.groupBy("key").agg(
        *exprs("collect_set(anchor) AS shared", "collect_set(crowded) AS crowded")
    )


def _build_sorted_runs(texts: DataFrame, sorter: SuffixSorter) -> DataFrame:
    def iter_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        shared_hashes, hot_hashes = (
            np.sort(batch[name].flatten()) for name in ("shared", "crowded")
        )
        ids = batch["id"].to_numpy()
        keys = batch["key"].to_numpy()
        for anchors in sorter.window.anchors(batch["bytes"]):
            shared_anchors = anchors.where(among(anchors.hash, shared_hashes))
            yield sorter.records(
                shared_anchors, among(shared_anchors.hash, hot_hashes), ids, keys
            )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sorter.runs(
            records for batch in batches for records in iter_records(batch)
        )

    return _sort_deterministically(
        texts, "id", "key", "bytes", "shared", "crowded"
    ).mapInArrow(sort_partition, RUNS_SCHEMA)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With bounds sorted separately, a start past the previous end marks a gap."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge_sorted_bounds(bounds[0], bounds[1]))


def with_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    into: str = "repeats",
    bucket_suffixes: int = 2**15,
) -> DataFrame:
    """Add or replace the column `into` with the maximal byte ranges (start, end) of `text` that repeat earlier text.

    A byte is repeated if a substring of `min_bytes` containing it also starts earlier, either in the same document or
    in one with a smaller doc_id. Substrings may overlap but never span documents. Null text is treated as empty, and
    null doc_ids sort last. Rows with the same doc_id and text count as one document and get the same ranges; different
    texts with the same doc_id are ordered by hash. `bucket_suffixes` is the approximate number of suffixes merged at
    once and does not affect the result. Empty input returns no rows.
    """
    if not 1 <= min_bytes < 2**15:
        raise SettingsError(f"min_bytes must lie between 1 and 32767, not {min_bytes}")
    window = Window(min_bytes)
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    key_columns = [doc_id.alias("id"), xxhash64(doc_id, "text").alias("key")]
    texts = docs.select(*key_columns, or_empty("text").cast("binary").alias("bytes"))
    with workspace(docs.sparkSession) as materialize_result:
        shared_anchors, counts = materialize_counting(
            _find_shared_anchors(texts, window), suffixes="true"
        )
        num_buckets = max(math.ceil(counts["suffixes"] / bucket_suffixes), 1)
        sorter = SuffixSorter(window, num_buckets)
        # Only duplicate rows share a join key. Materializing this side lets Spark's skew join split even those.
        anchors_by_text = materialize(
            _group_anchors_by_text(
                shared_anchors, shared_anchors.where(f"total > {bucket_suffixes}")
            )
        )
        runs = _build_sorted_runs(texts.join(anchors_by_text, "key"), sorter)
        partitioned_runs = runs.repartitionById(
            min(num_buckets, get_shuffle_partitions(docs)), "bucket"
        )
        spans = partitioned_runs.groupBy("bucket").applyInArrow(
            lambda bucket: sorter.repeats(bucket), SPANS_SCHEMA
        )
        repeats = materialize_result(
            spans.groupBy("id", "key").agg(
                _merge_spans(collect_set(struct("start", "end"))).alias("spans")
            )
        )
    keyed_docs = docs.select(*key_columns, struct_excluding(docs, into).alias("row"))
    annotated_docs = keyed_docs.join(repeats, ["id", "key"], "left")
    return annotated_docs.select("row.*", coalesce("spans", array()).alias(into))


def _concat_slices(data: Column, starts: Column, ends: Column) -> Column:
    slice_starts = array_prepend(ends, 0)
    slice_ends = array_append(starts, length(data))
    slices = zip_with(
        slice_starts,
        slice_ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(slices, "")


def deduplicated_bytes(text: Column | str, repeats: Column) -> Column:
    """Return the bytes of `text` with the repeated ranges removed. This may split a multi-byte character."""
    deduplicated = let(
        or_empty(text).cast("binary"),
        lambda data: _concat_slices(data, repeats["start"], repeats["end"]),
    )
    return deduplicated.cast("binary")


def deduplicated_text(text: Column | str, repeats: Column) -> Column:
    """Return `text` without the repeated ranges, as valid UTF-8. A character is kept if its first byte is kept."""

    def remove_spans(data: Column) -> Column:
        def align_to_char_boundary(offset: Column) -> Column:
            return offset + regexp_count(
                F.hex(data.substr(offset + 1, lit(3))), lit(r"\G[89AB].")
            )

        return _concat_slices(
            data,
            *(
                transform(repeats[bound], align_to_char_boundary)
                for bound in ("start", "end")
            ),
        )

    return let(or_empty(text).cast("binary"), remove_spans)


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeats from `text` and drop fully duplicated documents. Documents without repeats are unchanged."""
    annotated_docs = with_repeats(
        docs.select("doc_id", "text", struct_excluding(docs, "text").alias("others")),
        min_bytes,
    )
    repeats = col("repeats")
    is_full_duplicate = exists(
        repeats, lambda span: span["end"] - span["start"] == octet_length("text")
    )
    text = when(size(repeats) > 0, deduplicated_text("text", repeats)).otherwise(
        col("text")
    )
    columns = [
        (text if name == "text" else col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return annotated_docs.where(~is_full_duplicate).select(*columns)
