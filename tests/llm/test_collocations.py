"""Test phrase counts and collocations against brute-force and SQL references. All small texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pileon.errors import SettingsError
from pileon.llm import phrase_counts
from pileon.llm.collocations import CollocationFinder
from pileon.llm.multikey import END, count_prefixes
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns

TEXTS_SCHEMA = "lang string, text string"


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(
    rows: list[tuple], finder: CollocationFinder, per_lang: int
) -> list[tuple]:
    counts = count_ngrams(rows, finder.max_words)
    candidates = [
        (lang, words, count)
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= finder.min_count
    ]
    subsumed = {
        (lang, words[start:end])
        for lang, words, count in candidates
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= finder.absorbed_percent * counts[lang, words[start:end]]
    }
    scored, ranks = [], Counter()
    for lang, words, count in candidates:
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, split = min(
            (2_000_000 * count // sum(split), k, split)
            for k, split in enumerate(splits)
        )
        if (lang, words) not in subsumed:
            scored.append(
                (lang, " ".join(words), count, *split, counts[lang, ()], score)
            )
    ranked = []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return [row for row in ranked if row[1] <= per_lang]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "漢",
        "new york",
        "in spite of it",
        "x\ty",
        " ",
        "\x00",
        ".",
        "\r",
        "?!",
    ]
    rows = [
        (
            rng.choice(["en", "d e", "", "und", None]),
            " ".join(rng.choices(fragments, k=40)),
        )
        for _ in range(150)
    ]
    return rows + [("en", text) for text in EDGE_CASE_TEXTS * 4] + [("la", "la " * 50)]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=3), st.integers(1, 3))),
    st.integers(1, 6),
)
def test_multikey_quicksort_counts_exactly_the_frequent_prefixes(suffixes, min_count):
    keys = np.array(
        [words + [END] * (4 - len(words)) for words, _ in suffixes], np.int32
    ).reshape(-1, 4)
    weights = np.array([n for _, n in suffixes], np.int64)
    expected = Counter()
    for words, n in suffixes:
        expected.update({tuple(words[: depth + 1]): n for depth in range(len(words))})
    prefix_counts = count_prefixes(keys, weights, np.zeros_like(weights), min_count)
    actual = [(tuple(keys[row, :depth]), n) for row, depth, n in zip(*prefix_counts)]
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


@pytest.mark.parametrize(
    ("bucket_suffixes", "per_lang"), [(2**18, 7), (200, 2000)], ids=["roomy", "crowded"]
)
def test_collocations_match_brute_force(spark, as_if_large, bucket_suffixes, per_lang):
    rows = make_edge_case_corpus()
    finder = CollocationFinder(min_count=3, bucket_suffixes=bucket_suffixes)
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, TEXTS_SCHEMA).repartition(3),
        "phrase",
        "bucket",
        "a",
        "chance",
    )
    assert_rows(
        finder.strongest(docs, per_lang),
        brute_force_collocations(rows, finder, per_lang),
    )


def test_long_text_is_fully_counted_across_suffix_batches(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_SUFFIXES_AT_ONCE", 1001)
    rows = [
        ("en", " ".join(random.Random(2).choices("abc", k=100_000)) + " " + "z" * 10**6)
    ] * 2
    expected = [
        (lang, " ".join(words), n) for (lang, words), n in count_ngrams(rows, 5).items()
    ]
    assert_rows(
        CollocationFinder(5, 2, bucket_suffixes=5000).counts(
            spark.createDataFrame(rows, TEXTS_SCHEMA)
        ),
        expected,
    )


def test_hot_bigram_is_distributed_across_buckets(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_words(100, seed))
        for seed in range(200)
    ]
    batch = pa.record_batch(
        {"lang": ["en"] * 200, "lang_hash": [0] * 200, "text": texts}
    )
    num_suffixes, hot_cells = phrase_counts._estimate_loads(
        spark.createDataFrame(pa.table(batch)), 4, 3000
    )
    is_hot = np.zeros(2**phrase_counts._CELL_BITS, bool)
    is_hot[hot_cells] = True
    [buckets] = (
        phrase_counts._pack_suffixes_by_bucket(suffixes, is_hot, 20, 0)
        for suffixes in phrase_counts._iter_suffix_batches([batch], 4)
    )
    assert num_suffixes == pytest.approx(60_000, rel=0.2)
    assert (
        max(map(len, buckets["entries"].to_pylist()))
        < 4000 * phrase_counts._ENTRY.itemsize
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    trigram_count = 2**61 + 1
    counts = {
        "": 2**63 - 1,
        "x": 3 * trigram_count,
        "y": 3 * trigram_count,
        "z": 3 * trigram_count + 1,
        "x y": trigram_count + 1,
        "y z": trigram_count + 1,
        "x y z": trigram_count,
    }
    counts_df = spark.createDataFrame(
        [("en", *item) for item in counts.items()],
        "lang string, phrase string, count long",
    )
    assert_rows(
        CollocationFinder().scores(counts_df),
        [
            (
                "en",
                "x y z",
                trigram_count,
                3 * trigram_count,
                trigram_count + 1,
                2**63 - 1,
                499_999,
            )
        ],
    )


def test_empty_input_has_no_collocations_and_invalid_max_words_is_rejected(spark):
    assert (
        CollocationFinder().strongest(spark.createDataFrame([], TEXTS_SCHEMA)).isEmpty()
    )
    with pytest.raises(SettingsError):
        CollocationFinder(max_words=1)
