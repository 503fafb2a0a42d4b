"""Tests for repetition metrics and quality rules against a brute-force reference. All small texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pileon.llm.quality import QualityRules
from pileon.llm.queries import quality_verdicts
from pileon.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_words,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def brute_force_quality_metrics(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    word_chars = sum(map(len, words))
    n_repeat_words = len(find_repeated_ngram_positions(words, 8))
    repeat_chars = sum(len(words[i]) for i in find_repeated_ngram_positions(words, 5))
    longest_repeat = next(
        n
        for n in range(len(words) + 1)
        if not find_repeated_ngram_positions(words, n + 1)
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not (
            base_failed or 100 * repeat_chars > 25 * word_chars or longest_repeat > 200
        ),
        "repeat_chars": repeat_chars,
        "longest_repeat": longest_repeat,
    }


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    expected_lcp = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in pairwise(suffix_array)
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


def test_metrics_and_repeat_spans_match_brute_force(spark):
    rng = random.Random(3)
    parts = [
        "a ",
        "é😀 ",
        "b\n",
        "# ",
        "a a a ",
        "\n",
        " \r\n",
        "b ",
        "one two three four five ",
    ]
    texts = [
        "".join(rng.choices(parts[: 2 + n % 8], k=rng.randint(1, 70)))
        for n in range(400)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *texts[:9], *EDGE_CASE_TEXTS]),
        "quality",
        "found",
        "n_words",
    )
    quality_df = QualityRules().with_verdicts(docs)
    assert sorted(quality_df.columns) == sorted(docs.columns)
    for row in quality_df.collect():
        expected, word_matches = brute_force_quality_metrics(row.text), list(
            WORD_PATTERN.finditer(row.text or "")
        )
        assert {name: row.quality[name] for name in expected} == expected, row.text
        span_words = [
            word
            for start, end in row.quality.repeats
            for word in WORD_PATTERN.findall(row.text[start:end])
        ]
        assert span_words == [
            word_matches[i][0]
            for i in sorted(
                find_repeated_ngram_positions([m[0] for m in word_matches], 5)
            )
        ]


def test_each_rule_rejects_violations_and_valid_rows_are_unchanged(spark):
    clean_words = generate_words(2000, 0)
    repeated_phrase = generate_words(5, 1)
    cases = {
        None: clean_words,
        "too_short": clean_words[:19],
        "repeated_words": clean_words[:20] * 2,
        "repeated_text": [
            word for filler in clean_words[:9] for word in (filler, *repeated_phrase)
        ],
        "long_repeat": clean_words + clean_words[:201],
    }
    docs = with_conflicting_columns(
        documents(spark, map(" ".join, cases.values())), "quality", "whole"
    )
    assert_rows(
        QualityRules().with_verdicts(docs).select("doc_id", "quality.failed_rule"),
        list(enumerate(cases)),
    )
    assert (
        QualityRules().keep(docs.union(docs)).collect()
        == docs.where("doc_id = 0").collect() * 2
    )
    assert QualityRules().keep(documents(spark, [])).isEmpty()


def test_very_long_texts_are_evaluated_without_truncation(spark):
    distinct_words = [f"w{n}" for n in range(300_000)]
    texts = [
        "la " * 300_000,
        " ".join(distinct_words + distinct_words[:9]),
        "x" * 5_000_000,
    ]
    actual = QualityRules().with_verdicts(documents(spark, texts)).select("quality.*")
    expected = [
        (300_000, 300_000, 299_999, False),
        (300_009, 18, 9, True),
        (1, 0, 0, False),
    ]
    assert_rows(
        actual.select("n_words", "n_repeat_words", "longest_repeat", "kept"), expected
    )


def test_quality_query_matches_brute_force(spark):
    actual = quality_verdicts(spark, data_dir("sf0.001")).drop("failed_rule")
    docs = read_test_table(spark, "documents", "sf0.001").collect()
    assert actual.columns == ["doc_id", *brute_force_quality_metrics("")]
    assert_rows(
        actual,
        [(row.doc_id, *brute_force_quality_metrics(row.text).values()) for row in docs],
    )
