from dataclasses import replace

import numpy as np

from pileon.llm.centroids import Router

NUM_QUERIES = 200


def generate_clustered_vectors(num_vectors, clusters, spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(clusters, 16))
    vectors = centres[rng.integers(clusters, size=num_vectors)] + spread * rng.normal(
        size=(num_vectors, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors[NUM_QUERIES:], vectors[:NUM_QUERIES]


def compute_neighbour_hits(router, vectors, queries):
    """Return, for each query, which of its five exact nearest neighbours are in a probed inverted list."""
    hits = []
    for query in queries:
        probed_lists, neighbours = (
            router.lists_for(query),
            vectors[np.argsort(-(vectors @ query))[:5]],
        )
        hits.append(
            [
                np.isin(assigned_lists, probed_lists).any()
                for assigned_lists in router.homes(neighbours)
            ]
        )
    return np.array(hits)


def test_high_recall_on_separated_clusters_of_eighty_lists_each():
    vectors, queries = generate_clustered_vectors(8200, clusters=12, spread=0.05)
    router = Router.fit(vectors, 12 * 80, 3, 1.5).tuned(vectors, 5, 0.97)
    hits = compute_neighbour_hits(router, vectors, queries)
    assert hits.mean() >= 0.9 and hits.any(axis=1).all()
    assert router.probes < 80


def test_tuning_widens_beam_until_graph_search_meets_target_recall():
    vectors, queries = generate_clustered_vectors(6200, clusters=1, spread=100)
    ring_graph = [np.array([node - 1, node + 1]) % 400 for node in range(400)]
    router = replace(Router.fit(vectors, 400, 3, 1.5), graph=ring_graph).tuned(
        vectors, 5, 0.97
    )
    assert compute_neighbour_hits(router, vectors, queries).mean() >= 0.9
    assert router.beam > 2 * router.probes


def test_unreachable_list_becomes_entry_point():
    vectors, _ = generate_clustered_vectors(1000, clusters=10, spread=0.05)
    router = Router.fit(vectors, 100, 3, 1.5)
    router = replace(
        router, graph=[neighbours[neighbours != 7] for neighbours in router.graph]
    ).tuned(vectors, 5, 0.97)
    assert [router.lists_for(centroid)[0] for centroid in router.centroids] == list(
        range(100)
    )
