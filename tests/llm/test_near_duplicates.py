import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pileon.llm.components import LINKS_SCHEMA, connected_components
from pileon.llm.dart_minhash import (
    WeightedSets,
    compute_signatures,
    make_jaccard_scorer,
    build_weighted_shingles,
)
from pileon.llm.linking import Linker
from pileon.llm.near_duplicates import NearDuplicateDetector
from pileon.llm.prefix_filter import find_candidate_links
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_words,
    shingles,
    with_conflicting_columns,
)


def weights(text):
    return Counter(
        {
            shingle: 1 + math.log(count)
            for shingle, count in Counter(shingles(text)).items()
        }
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def reference_connected_components(nodes, links):
    labels = {node: node for node in nodes}
    while unmerged_links := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(rows):
    shingle_sets = {doc_id: weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return list(
        reference_connected_components(
            shingle_sets,
            [
                (a, b)
                for a, b in pairs
                if weighted_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
            ],
        ).items()
    )


def make_near_duplicate_corpus():
    """Build edited copies above and below the threshold, overlapping windows, exact duplicates and texts sharing boilerplate."""
    rng, texts = random.Random(0), []
    for seed, n_copies in enumerate([120, 9, 3, 2, 2]):
        for copy_index in range(n_copies):
            words = generate_words(150, seed)
            for position in rng.sample(range(150), rng.randint(1, 4)):
                words[position] = f"edit{copy_index % 7}"
            texts.append(" ".join(words))
    chain_words = generate_words(600, 50)
    boilerplate = generate_words(80, 51)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 500, 8)
    ] + [texts[0]] * 100
    texts += [
        " ".join(boilerplate + generate_words(rng.randint(5, 60), 100 + i))
        for i in range(60)
    ]
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS


@pytest.mark.parametrize("size", [1, 6, 200, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(size):
    rng, errors = np.random.default_rng(size), []
    for _ in range(40):
        elements = rng.integers(2**63, size=size, dtype=np.uint64)
        pair_weights = rng.uniform(0.2, 4, (2, size))
        left, right = compute_signatures(
            WeightedSets(
                np.tile(elements, 2), pair_weights.ravel(), np.arange(3) * size
            ),
            256,
        )
        errors.append(
            (left == right).mean()
            - pair_weights.min(axis=0).sum() / pair_weights.max(axis=0).sum()
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04


def test_signatures_are_independent_of_batching():
    texts = pa.array([text or "" for text in make_near_duplicate_corpus()[-30:]])
    unbatched = [
        compute_signatures(build_weighted_shingles(texts[i : i + 1], 5), 64)[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(
        compute_signatures(build_weighted_shingles(texts, 5), 64), unbatched
    )


def test_exact_jaccard_weights_repeated_shingles():
    texts = ["a b c d e " * 9, "A b c d e " * 2 + "f", "a b", "", "a  b\n"]
    scorer = make_jaccard_scorer(build_weighted_shingles(pa.array(texts), 5))
    for i, text in enumerate(texts):
        assert scorer(i, np.arange(5)) == pytest.approx(
            [weighted_jaccard(weights(text), weights(t)) for t in texts]
        )


def test_clusters_match_brute_force_on_test_corpus(spark):
    docs = read_test_table(spark, "documents")
    assert_rows(
        NearDuplicateDetector().classes(docs),
        brute_force_clusters(docs.select("doc_id", "text").collect()),
    )


def test_split_and_oversized_buckets_preserve_clusters(spark, as_if_large):
    texts = make_near_duplicate_corpus()
    actual = NearDuplicateDetector(block_rows=8, crowd=20).classes(
        documents(spark, texts)
    )
    assert_rows(actual, brute_force_clusters(enumerate(texts)))


def test_prefix_filter_does_not_split_clusters(spark):
    rows = [
        (node, text or "") for node, text in enumerate(make_near_duplicate_corpus())
    ]
    texts_df = spark.createDataFrame(rows, "node long, payload string").selectExpr(
        "*", "7L AS group"
    )
    components = reference_connected_components(
        range(len(rows)), find_candidate_links(texts_df, 5, 0.8).collect()
    )
    assert all(
        components[node] == components[cluster_id]
        for node, cluster_id in brute_force_clusters(rows)
    )
    assert len(set(components.values())) > 40


def test_documents_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    template = generate_words(104, 0)
    pair_counts = []
    original_links = Linker._links

    def count_pairs_and_link(linker, tiles):
        pair_counts[-1] += (
            tiles.groupBy("tile")
            .count()
            .selectExpr("coalesce(sum(count * count), 0)")
            .first()[0]
        )
        return original_links(linker, tiles)

    monkeypatch.setattr(Linker, "_links", count_pairs_and_link)
    for size in (400, 800):
        texts = [" ".join(template + generate_words(15, i + 1)) for i in range(size)]
        pair_counts.append(0)
        actual = NearDuplicateDetector(block_rows=4).classes(
            documents(spark, [*texts, f"{texts[9]} more"])
        )
        assert_rows(actual, [*zip(range(size), range(size)), (size, 9)])
    assert pair_counts[1] < 2.3 * pair_counts[0]


def test_relaxed_settings_detect_duplicates_with_ten_percent_of_words_changed(spark):
    rng = random.Random(0)
    originals = [generate_words(200, seed) for seed in range(100)]
    edited = [
        [word if rng.random() > 0.1 else "edit" for word in words]
        for words in originals
    ]
    detector = NearDuplicateDetector(
        shingle_words=2, threshold=0.5, bands=40, band_size=3
    )
    assert_rows(
        detector.classes(documents(spark, map(" ".join, originals + edited))),
        [(n, n % 100) for n in range(200)],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = " ".join(generate_words(100_000, 1))
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "digest", "class_id", "stays"
    )
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, f"{long_text} more"), (7, None), (None, "alone")],
    )


def test_deduplicating_empty_table_returns_no_rows(spark):
    assert NearDuplicateDetector().drop(documents(spark, [])).collect() == []


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-200, 200), 400)
    links = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(300, 600)),
        *((2000, n) for n in range(1000, 1300)),
    ]
    links += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    actual = connected_components(
        spark.createDataFrame(links, LINKS_SCHEMA), links_per_task=200
    )
    assert_rows(
        actual,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
