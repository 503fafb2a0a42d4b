"""In-memory routing layer of the vector index: balanced centroids, a neighbour graph and posting list selection.

All vectors are unit-normalized, and distance is cosine distance (1 - cosine similarity).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

_GRAPH_DEGREE = 16
_LISTS_PER_ENTRY = 16
_MIN_BEAM_WIDTH = 2 * _GRAPH_DEGREE
_MIN_PROBES = 4
_MIN_DISTANCE = 1e-9
_TRIAL_QUERIES = 400


def fit_balanced_centroids(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of `num_clusters` equal-sized clusters, using balanced bisecting k-means."""
    if num_clusters == 1:
        centroid = vectors.sum(axis=0, keepdims=True)
        return centroid / (np.linalg.norm(centroid) or 1)
    split_idx = len(vectors) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(12):
        is_upper = np.zeros(len(vectors), bool)
        is_upper[np.argsort(vectors @ direction)[split_idx:]] = True
        direction = (
            np.where(is_upper, 1 / (len(vectors) - split_idx), -1 / split_idx) @ vectors
        )
    halves = [
        (vectors[~is_upper], num_clusters // 2),
        (vectors[is_upper], num_clusters - num_clusters // 2),
    ]
    return np.vstack([fit_balanced_centroids(half, k, rng) for half, k in halves])


def _build_neighbour_graph(centroids: np.ndarray) -> list[np.ndarray]:
    """Build an undirected graph linking each centroid to its nearest neighbours and those at offsets 1, 2, 4, ...

    Centroids are in split-tree order, so the strided edges lead out of a cluster at every level of the tree.
    """
    adjacency = [set() for _ in centroids]
    degree = min(_GRAPH_DEGREE, len(centroids) - 1)
    strides = 2 ** np.arange((len(centroids) - 1).bit_length())
    for node, centroid in enumerate(centroids):
        nearest = np.argpartition(-(centroids @ centroid), degree)[: degree + 1]
        for neighbour in [
            *nearest.tolist(),
            *((node - strides) % len(centroids)).tolist(),
        ]:
            adjacency[node].add(neighbour)
            adjacency[neighbour].add(node)
    return [np.array(sorted(neighbours)) for neighbours in adjacency]


@dataclass(frozen=True)
class Router:
    """Assigns vectors to posting lists and selects the lists to probe for a query (Chen et al., 2021)."""

    centroids: np.ndarray
    graph: list[np.ndarray]
    entries: np.ndarray
    replicas: int
    boundary_ratio: float
    probes: int
    probe_ratio: float
    beam: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, replicas: int, boundary_ratio: float
    ) -> Router:
        """Fit a router that probes every list. Call `tuned` to narrow the search."""
        centroids = fit_balanced_centroids(sample, num_lists, np.random.default_rng(0))
        entries = np.arange(0, num_lists, _LISTS_PER_ENTRY)
        return cls(
            centroids,
            _build_neighbour_graph(centroids),
            entries,
            replicas,
            boundary_ratio,
            num_lists,
            np.inf,
            num_lists,
        )

    def _distances(
        self, vectors: np.ndarray, list_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.maximum(1 - vectors @ self.centroids[list_ids].T, _MIN_DISTANCE)

    def homes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Assign each vector to up to `replicas` lists: the nearest, plus those within `boundary_ratio` times as far.

        A list is skipped if it is closer to an already selected list than to the vector, as queries would probe both.
        """
        distances = self._distances(vectors)
        nearest = np.argsort(distances, axis=1)[:, : 4 * self.replicas]
        distances = np.take_along_axis(distances, nearest, axis=1)
        centroids = self.centroids[nearest]
        occluded = 1 - centroids @ centroids.transpose(0, 2, 1) < distances[:, :, None]
        selected = distances <= self.boundary_ratio * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            prior = selected[:, :rank]
            selected[:, rank] &= (prior.sum(axis=1) < self.replicas) & ~(
                prior & occluded[:, rank, :rank]
            ).any(axis=1)
        return np.split(
            nearest[selected].astype(np.int32), np.cumsum(selected.sum(axis=1))[:-1]
        )

    def _walk(self, query: np.ndarray) -> list[tuple[float, int]]:
        """Run a beam search from all `entries` and return the best `beam` (distance, list ID) pairs, nearest first."""
        candidates = self.entries
        visited = np.zeros(len(self.centroids), bool)
        frontier, best = [], []
        while True:
            unvisited = candidates[~visited[candidates]]
            visited[unvisited] = True
            for distance, list_id in zip(
                self._distances(query, unvisited).tolist(), unvisited.tolist()
            ):
                if len(best) < self.beam or distance <= -best[0][0]:
                    heapq.heappush(frontier, (distance, list_id))
                    (heapq.heappush if len(best) < self.beam else heapq.heappushpop)(
                        best, (-distance, list_id)
                    )
            if not frontier or frontier[0][0] > -best[0][0]:
                return sorted(
                    (-neg_distance, list_id) for neg_distance, list_id in best
                )
            candidates = self.graph[heapq.heappop(frontier)[1]]

    def lists_for(self, query: np.ndarray) -> list[int]:
        """Search the graph for the `probes` nearest lists and keep those within `probe_ratio` of the best distance."""
        ranked = self._walk(query)[: self.probes]
        cutoff = self.probe_ratio * ranked[0][0]
        return [
            list_id
            for rank, (distance, list_id) in enumerate(ranked)
            if rank < _MIN_PROBES or distance <= cutoff
        ]

    def _reaching_every_list(self) -> Router:
        """Add an entry point for each list that a search for its own centroid fails to reach.

        This can happen when a cluster is too small to contain an entry point.
        """
        router, previous = self, None
        while router is not previous:
            previous = router
            for list_id in np.setdiff1d(
                np.arange(len(self.centroids)), router.entries
            ).tolist():
                if all(
                    found_id != list_id
                    for _, found_id in router._walk(self.centroids[list_id])
                ):
                    router = replace(router, entries=np.append(router.entries, list_id))
        return router

    def _recall(self, trials: list[tuple[np.ndarray, list[np.ndarray]]]) -> float:
        """Return the fraction of true neighbours in a probed list, given (query, neighbour list assignments) pairs."""
        hits = []
        for query, assignments in trials:
            probed = set(self.lists_for(query))
            hits += [
                not probed.isdisjoint(list_ids.tolist()) for list_ids in assignments
            ]
        return sum(hits) / len(hits) if hits else 1.0

    def tuned(
        self, sample: np.ndarray, num_neighbours: int, target_recall: float
    ) -> Router:
        """Return a router with the narrowest search that still reaches `target_recall` on the sample.

        Exact distances determine the number of probes. The beam width is then doubled until the graph search reaches
        the target, or until the beam covers all lists and the search is exact.
        """
        ranks, ratios, trials = [_MIN_PROBES], [1.0], []
        for query in sample[
            np.random.default_rng(0).permutation(len(sample))[:_TRIAL_QUERIES]
        ]:
            distances = self._distances(query)
            assignments = self.homes(
                sample[np.argsort(-(sample @ query))[: num_neighbours + 1]]
            )[1:]
            trials.append((query, assignments))
            for list_ids in assignments:
                ranks.append((distances <= distances[list_ids].min()).sum())
                ratios.append(distances[list_ids].min() / distances.min())
        probes, ratio = (
            np.quantile(values, (1 + target_recall) / 2, method="higher")
            for values in (ranks, ratios)
        )
        router = replace(
            self,
            probes=max(int(probes), _MIN_PROBES),
            probe_ratio=float(ratio) * (1 + 1e-9),
        )
        beam_width = max(2 * router.probes, _MIN_BEAM_WIDTH)
        while True:
            router = replace(router, beam=beam_width)._reaching_every_list()
            if (
                beam_width >= len(self.centroids)
                or router._recall(trials) >= target_recall
            ):
                return router
            beam_width *= 2
