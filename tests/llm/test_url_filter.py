"""Tests for URL classification. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from pileon.llm.queries import URL_RULES
from pileon.llm.url_filter import UrlModel, classify_urls
from tests.comparing import assert_rows
from tests.llm.corpora import generate_words, with_conflicting_columns

LABELLED_SCHEMA = "url string, accepted boolean"
URL_RULE_CASES = [
    (
        "HTTP://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    (
        "http://example.com/de/http://org/fr/",
        "example.com",
        "/de/http://org/fr/",
        "example.com/de/",
        "block",
    ),
    ("http://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/", "allow"),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
    ("a://b/" + "😀x" * 50_000, "b", "/" + "😀x" * 50_000, None, None),
]


def generate_labelled_urls(count, seed):
    positive_examples = [
        (f"https://{word}.test/articles/{word}", True)
        for word in generate_words(count, seed, "aeioulmnrst")
    ]
    return positive_examples + [
        (f"https://{word}.test/win/{word}", False)
        for word in generate_words(count, seed, "xzqae0189-")
    ]


def extract_char_ngrams(url, order):
    padded = "\x02" * (order - 1) + url.lower() + "\x03"
    return [
        [(padded[pos - n : pos], padded[pos]) for n in range(order)]
        for pos in range(order - 1, len(padded))
    ]


def mean_log_likelihood(url, train_urls, order):
    next_char_counts, total = defaultdict(Counter), 0
    for context, character in (
        pair
        for train_url in set(train_urls)
        for ngrams in extract_char_ngrams(train_url, order)
        for pair in ngrams
    ):
        next_char_counts[context][character] += 1
    for ngrams in extract_char_ngrams(url, order):
        probability = 1 / 256
        for context, character in ngrams:
            if (counts := next_char_counts[context]).total() >= 3:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / len(extract_char_ngrams(url, order))


def test_scores_match_reference_witten_bell_model(spark, as_if_large):
    train_rows = generate_labelled_urls(60, 0)
    urls = [url for url, _ in generate_labelled_urls(5, 1)] + ["", "Ünseen 😀\n"]
    model = UrlModel.fit(
        spark.createDataFrame([*train_rows, ("unlabelled", None)], LABELLED_SCHEMA),
        order=4,
        held_out=0,
    )
    accepted_urls, rejected_urls = (
        [url for url, accepted in train_rows if accepted == label]
        for label in (True, False)
    )
    classified_df = classify_urls(
        spark.createDataFrame(zip(urls), "url string"), [], model
    )
    expected = {
        url: mean_log_likelihood(url, accepted_urls, 4)
        - mean_log_likelihood(url, rejected_urls, 4)
        for url in urls
    }
    assert {row.url: row.score for row in classified_df.collect()} == pytest.approx(
        expected, abs=1e-5
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_calibrated_model_classifies_unseen_urls(spark):
    model = UrlModel.fit(
        spark.createDataFrame(generate_labelled_urls(200, 0), LABELLED_SCHEMA)
    )
    predictions = classify_urls(
        spark.createDataFrame(generate_labelled_urls(100, 1), LABELLED_SCHEMA),
        [],
        model,
    ).collect()
    assert all((row.verdict == "allow") == row.accepted for row in predictions)
    assert max(abs(row.probability - row.accepted) for row in predictions) < 0.05


def test_uses_longest_matching_rule_and_falls_back_to_model(spark):
    pages = spark.createDataFrame([case[:1] for case in URL_RULE_CASES], "url string")
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host", "fit", "url_key"), URL_RULES
    )
    assert_rows(
        classified_df.selectExpr(
            "url", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
        ),
        URL_RULE_CASES,
    )
    assert classified_df.where(
        "verdict IN ('allow', 'block') AND fit = 'extra'"
    ).count() == len(URL_RULE_CASES)


def test_allows_all_urls_when_none_match_a_rule(spark):
    pages = spark.createDataFrame([("http://a.test/",)], "url string")
    assert_rows(
        classify_urls(pages, URL_RULES).select("verdict", "probability"),
        [("allow", 0.5)],
    )
    assert classify_urls(pages.limit(0), URL_RULES).collect() == []
