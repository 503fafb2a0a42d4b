import math
from collections import Counter

import numpy as np
import pytest

from pileon.llm import queries
from pileon.llm.neighbours import VectorIndex
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import read_test_table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids[:k], 1)
        )


def test_recall_and_scores_on_test_embeddings(spark):
    vectors = [
        row.embedding
        for row in read_test_table(spark, "embeddings", "sf0.1")
        .sort("vec_id")
        .collect()
    ]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = queries.nearest_neighbours(spark, data_dir("sf0.1")).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], abs=1e-12
    )


def test_search_probes_few_lists_on_skewed_clustered_vectors(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 16)) / 4
    )
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = VectorIndex.build(embeddings_df, sample_rows=1500, tile_rows=100)
    query_df = embeddings_df.where("vec_id % 5 = 0")
    assert (
        index.postings.count() == 3000
        and index.postings.where("size(lists) > 1").count() > 0
    )
    assert index.routers[16].probes < len(index.routers[16].centroids) / 4
    assert_rows(
        index.search_all(query_df),
        list(brute_force_neighbours(vectors, range(0, 3000, 5))),
    )
    assert index.recall(query_df) >= 0.95
    list_sizes = Counter(
        row.lists[0] for row in index.postings.where("vec_id % 3 != 0").collect()
    )
    assert max(list_sizes.values()) < 3 * 2000 / len(list_sizes)


def test_search_returns_k_neighbours_when_probed_lists_are_too_short(spark):
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.normal(size=(20, 16)), 20, axis=0)
        + rng.normal(size=(400, 16)) / 50
    )
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = VectorIndex.build(embeddings_df, replicas=1)
    assert index.routers[16].probes <= len(index.routers[16].centroids) / 2
    assert_rows(
        index.search(embeddings_df.where("vec_id % 50 = 0"), 350),
        list(brute_force_neighbours(vectors, range(0, 400, 50), 350)),
    )


def test_training_sample_is_not_empty_for_heavily_duplicated_rows(spark):
    embeddings_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 1.0])] * 500, EMBEDDINGS_SCHEMA
    )
    assert_rows(
        VectorIndex.build(embeddings_df, sample_rows=2).search(embeddings_df),
        [(1, 1, 2, 0.0), (2, 1, 1, 0.0)],
    )


@pytest.mark.parametrize("sample_rows", [1, 1000])
def test_search_handles_mixed_vector_dimensions(spark, sample_rows):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for dim, count in {3: 19, 2: 8, 5: 3, 4: 1}.items():
        vectors, offset = rng.normal(size=(count, dim)), len(rows)
        rows += enumerate(vectors.tolist(), offset)
        expected += [
            (offset + a, rank, offset + b, score)
            for a, rank, b, score in brute_force_neighbours(vectors, range(count))
        ]
    rows = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).repartition(2)
    assert_rows(VectorIndex.build(rows, sample_rows=sample_rows).search(rows), expected)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (9, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (2, [1e-200, 0.0]),
        (1, [0.0, 1e200]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1.0, 0.0])],
        EMBEDDINGS_SCHEMA,
    )
    embeddings_df = with_conflicting_columns(embeddings_df, "lists", "score")
    actual = VectorIndex.build(embeddings_df).search(embeddings_df.where("vec_id >= 9"))
    assert_rows(actual, [(9, 1, 2, 1.0), (9, 2, 4, 1.0), (9, 3, 1, 0.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    assert VectorIndex.build(rows).search(rows).collect() == []
