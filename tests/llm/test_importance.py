"""Tests for importance weights and sampling against a brute-force reference. All small texts are synthetic."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pileon.errors import SettingsError
from pileon.llm.bit_planes import SignedPlanes
from pileon.llm.importance import ImportanceSampler
from pileon.llm.queries import importance_draw
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_words,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets_of(text: str | None) -> list[int]:
    words = tokenize_words(text)
    return [
        crc32(b" ".join(words[i : i + n])) % 10_000
        for n in (1, 2, 3)
        for i in range(len(words) - n + 1)
    ]


def brute_force_importance(
    docs: list[tuple], target_texts: list[str], percent: int = 5
) -> list[tuple]:
    features = [buckets_of(text) for _, text in docs]
    raw_counts, target_counts = (
        Counter(b for doc in corpus for b in doc)
        for corpus in (features, map(buckets_of, target_texts))
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    rows = []
    for (doc_id, _), buckets in zip(docs, features):
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        rows.append(
            (
                doc_id,
                len(buckets),
                weight,
                weight
                + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
            )
        )
    eligible = [
        i for i, (_, text) in enumerate(docs) if len(tokenize_words(text)) >= 20
    ]
    eligible.sort(key=lambda i: (-rows[i][3], rows[i][0] is None, rows[i][0]))
    ranks = {
        i: rank for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(rows)]


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**20), 2**20), min_size=1, max_size=200),
    st.integers(0, 3000),
    st.integers(0, 99),
)
def test_bit_plane_sums_match_direct_sums(values, n_entries, seed):
    rng, values = np.random.default_rng(seed), np.array(values)
    rows = rng.integers(4, size=n_entries)
    entries = rng.zipf(1.5, n_entries) % len(values)
    expected = [values[entries[rows == row]].sum() for row in range(5)]
    assert SignedPlanes(values).sums(rows, entries, 5).tolist() == expected


def test_weights_and_ranks_match_brute_force_on_edge_cases(spark):
    texts = [
        " ".join(generate_words(15 + seed % 10, seed, "abC1É")) for seed in range(60)
    ]
    varied_length_text = " ".join("w" * length for length in (*range(1, 70), 5000))
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, varied_length_text, "ab, AB_c " * 100_000], -5
        )
    )
    rows += [rows[9], rows[9], (None, texts[9]), (2**63 - 1, texts[19])]
    target_texts = [None, "", texts[9], texts[19], varied_length_text]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(3),
        "weight",
        "rank",
        "found",
    )
    assert_rows(
        ImportanceSampler(percent=40).draw(docs, documents(spark, target_texts)),
        brute_force_importance(rows, target_texts, 40),
    )


def test_breaks_score_ties_by_smaller_id_and_accepts_empty_target(spark):
    rows = list(enumerate(["word " * 20] * 400))
    expected = brute_force_importance(rows, [], 100)
    assert len({score for _, _, _, score, _ in expected}) < len(rows)
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert_rows(
        ImportanceSampler(percent=100).draw(docs, documents(spark, [])), expected
    )


def test_resample_selects_rows_similar_to_target_and_preserves_columns(spark):
    similar_texts, unrelated_texts, target_texts = (
        [" ".join(generate_words(60, seed, letters)) for seed in seeds]
        for letters, seeds in (
            ("ab", range(10)),
            ("xy", range(10, 100)),
            ("ab", range(100, 300)),
        )
    )
    docs = with_conflicting_columns(
        documents(spark, similar_texts + unrelated_texts), "rank"
    )
    sampled_df = ImportanceSampler(percent=10).resample(
        docs, documents(spark, target_texts)
    )
    assert sampled_df.columns == docs.columns
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(10))


def test_empty_corpus_returns_no_rows_and_invalid_percent_raises(spark):
    assert (
        ImportanceSampler()
        .draw(documents(spark, []), documents(spark, ["a b"]))
        .isEmpty()
    )
    with pytest.raises(SettingsError):
        ImportanceSampler(percent=101)


def test_importance_query_matches_brute_force(spark):
    docs = read_test_table(spark, "documents").select("doc_id", "text").collect()
    actual = importance_draw(spark, data_dir("sf0.01"))
    assert actual.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows(
        actual,
        brute_force_importance(
            docs, [row.text for row in read_test_table(spark, "benchmark").collect()]
        ),
    )
