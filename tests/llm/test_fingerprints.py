import statistics

import pytest

from pileon.errors import SettingsError
from pileon.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    shingles,
    with_conflicting_columns,
)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    return [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]


def jaccard(left, right):
    left = set(shingles(left))
    right = set(shingles(right))
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    ("words", "bits"), [(8, 4), (40, 1), (40, 8), (300, 2), (3000, 4)]
)
def test_jaccard_estimate_is_unbiased_for_sparse_and_full_bins(spark, words, bits):
    pairs = []
    for seed in range(60):
        base_words = generate_words(words, seed)
        pairs.append(
            (
                " ".join(base_words),
                " ".join(
                    base_words[: words * 3 // 4]
                    + generate_words(words // 4, seed + 100)
                ),
            )
        )
    similarities = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(similarities, pairs)]
    assert abs(statistics.mean(errors)) < 0.025
    assert statistics.stdev(errors) < 0.085


def test_unrelated_single_shingle_texts_do_not_collide(spark):
    similarities = compute_similarities(
        spark, [(f"left{i}", f"right{i}") for i in range(200)]
    )
    assert 0 <= min(similarities) and max(similarities) < 0.1


def test_equal_texts_have_similarity_one_and_null_is_treated_as_empty(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("One two", "one\n two "),
    ]
    assert set(compute_similarities(spark, pairs)) == {1.0}


def test_long_text_is_not_truncated(spark):
    prefix = " ".join(generate_words(60_000, 1))
    pair = tuple(
        f"{prefix} {' '.join(generate_words(60_000, seed))}" for seed in (2, 3)
    )
    assert compute_similarities(spark, [pair]) == [pytest.approx(1 / 3, abs=0.12)]


def test_fingerprints_have_fixed_size_and_use_no_python_udfs(spark):
    fingerprinter = Fingerprinter(bins=64, bits=2)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "x", "value")
    hex_fingerprints = docs.select(as_hex(fingerprinter.fingerprint("text")))
    assert {len(row[0]) for row in hex_fingerprints.collect()} == {32}
    assert (
        "Python" not in hex_fingerprints._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        documents(spark, []).select(fingerprinter.fingerprint("text")).collect() == []
    )


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(SettingsError):
        Fingerprinter(bins=100)
