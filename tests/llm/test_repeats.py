import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pileon.llm import queries
from pileon.llm.anchors import Window
from pileon.llm.loser_tree import decode_front_coded, merge_runs
from pileon.llm.repeats import remove_repeats, with_repeats
from pileon.llm.suffix_runs import SuffixSorter
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_words,
    with_conflicting_columns,
)


def brute_force_repeat_spans(texts, size=100):
    seen, all_spans = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - size + 1):
            if (window := data[start : start + size]) in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + size,
                    )
                )
            seen.add(window)
        all_spans.append(spans)
    return all_spans


def collect_repeat_spans(docs, *args, **kwargs):
    return [
        list(map(tuple, row.repeats))
        for row in with_repeats(docs, *args, **kwargs).sort("doc_id").collect()
    ]


def compute_common_prefix_lengths(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@given(
    st.lists(st.lists(st.text("ab\0", max_size=5), min_size=1), min_size=1, max_size=9)
)
def test_loser_tree_merges_front_coded_runs_with_correct_prefix_lengths(texts):
    runs = [sorted(text.encode().ljust(5, b"\0") for text in run) for run in texts]
    streams = []
    for run in runs:
        prefix_lengths, unpadded = compute_common_prefix_lengths(run), [
            string.rstrip(b"\0") for string in run
        ]
        suffixes = b"".join(
            string[prefix_length:]
            for string, prefix_length in zip(unpadded, prefix_lengths)
        )
        streams.append(
            decode_front_coded(prefix_lengths, map(len, unpadded), suffixes, 5)
        )
    expected = sorted(string for run in runs for string in run)
    merged = list(merge_runs(streams, 5))
    assert [runs[run_index].pop(0) for run_index, _ in merged] == expected
    assert [
        prefix_length for _, prefix_length in merged
    ] == compute_common_prefix_lengths(expected)


@pytest.mark.parametrize(
    ("size", "letters"), [(1, "abcdef"), (7, "ab\0é"), (14, "ab"), (24, "aaaaaaab")]
)
def test_dense_random_repeats_match_brute_force(spark, as_if_large, size, letters):
    rng = random.Random(size)
    texts = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(150)]
    assert collect_repeat_spans(
        documents(spark, texts, 5), size, bucket_suffixes=100
    ) == brute_force_repeat_spans(texts, size)


@pytest.mark.parametrize("bucket_suffixes", [40, 2**16])
def test_frequent_passages_near_minimum_length_match_brute_force(
    spark, bucket_suffixes
):
    rng = random.Random(0)
    source_text = " ".join(generate_words(60, 0))
    passages = [
        source_text[rng.randrange(40) :][: rng.choice([60, 99, 100, 101, 250])]
        for _ in range(300)
    ]
    texts = [
        f"{' '.join(generate_words(20, index))}{passage}{index}"
        for index, passage in enumerate(passages, 1)
    ]
    texts += [texts[0]] * 100 + EDGE_CASE_TEXTS + ["abc" * 500, "z" * 100, "z" * 99]
    assert collect_repeat_spans(
        documents(spark, texts, 7), bucket_suffixes=bucket_suffixes
    ) == brute_force_repeat_spans(texts)


@pytest.mark.parametrize("crowded", [False, True])
def test_sorted_runs_emit_rows_only_for_non_empty_buckets(crowded):
    passage = " ".join(generate_words(40, 0))
    sorter = SuffixSorter(Window(100), 10**9)
    ids = np.arange(2)
    [anchors] = sorter.window.anchors(pa.array([passage, f"new {passage}"]))
    runs = pa.Table.from_batches(
        sorter.runs(
            [sorter.records(anchors, np.full(len(anchors.at), crowded), ids, ids)]
        )
    )
    assert len(runs) < len(passage)
    buckets = [
        runs.filter(pc.field("bucket") == bucket_id)
        for bucket_id in runs["bucket"].unique()
    ]
    spans = pa.concat_tables(map(sorter.repeats, buckets)).to_pylist()
    covered = {
        (span["id"], offset)
        for span in spans
        for offset in range(span["start"], span["end"])
    }
    assert covered == {(1, offset) for offset in range(4, 4 + len(passage))}


def test_very_long_and_periodic_texts(spark):
    long_text = " ".join(generate_words(50_000, 1))
    texts = [
        long_text + long_text[1000:200_000],
        "-" * 300_000,
        long_text[-5000:] + "new",
    ]
    assert collect_repeat_spans(documents(spark, texts)) == brute_force_repeat_spans(
        texts
    )


def test_repeated_passages_query_matches_brute_force(spark):
    rows = read_test_table(spark, "documents").sort("doc_id").collect()
    expected = []
    for row, spans in zip(rows, brute_force_repeat_spans(row.text for row in rows)):
        data = row.text.encode()
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected.append(
            (
                row.doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, data_dir("sf0.01")), expected)


def test_remove_repeats_preserves_char_boundaries_extra_columns_and_duplicate_rows(
    spark,
):
    passage = " ".join(generate_words(30, 0))
    first_row = (-4, f"é{passage}é")
    rows = [
        first_row,
        first_row,
        (2, f"x©{passage}èy"),
        (3, passage),
        (None, f"{passage}!"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "repeats", "others", "spans"
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [first_row, first_row, (2, "x©y"), (None, "!"), (5, None), (6, "")],
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
