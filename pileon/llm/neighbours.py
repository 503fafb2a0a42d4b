"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists with boundary replication.

The embedding and query tables both have the columns vec_id and embedding. A row is ignored if its id is null, or its
vector is null, zero, or has a null or non-finite component. Rows that share an id count as one. Cosine similarity is
undefined across dimensions, so each dimension has its own posting lists and queries match only that dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
)

from pileon.llm.arrays import run_start_mask, concat_ranges
from pileon.llm.centroids import Router
from pileon.llm.frames import uniform
from pileon.session import materialize, materialize_counting

_ROWS_PER_BATCH = 256
_SAMPLES_PER_LIST = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, unit vectors) for each distinct vector dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, _normalize_vectors(embeddings.take(indices))


def _first_n_per_group_mask(groups: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first `n` elements of each group. `groups` must be sorted."""
    return (
        concat_ranges(
            0, np.diff(np.flatnonzero(run_start_mask(groups)), append=len(groups))
        )
        < n
    )


def _nearest_in_tile(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(postings):
        # Among identical vectors, only the k smallest ids can rank. Keep one extra in case one is the query's own id.
        unique_vectors, vector_idx = np.unique(
            _normalize_vectors(postings["embedding"].combine_chunks()),
            axis=0,
            return_inverse=True,
        )
        vector_idx, ids = np.unique([vector_idx, postings["vec_id"].to_numpy()], axis=1)
        is_candidate = _first_n_per_group_mask(vector_idx, k + 1)
        vectors = unique_vectors[vector_idx[is_candidate]]
        ids = ids[is_candidate]
        depth = min(k * np.unique(ids, return_counts=True)[1].max(), len(ids))
        for batch in queries.combine_chunks().to_batches(_ROWS_PER_BATCH):
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = _normalize_vectors(batch["embedding"])
            approx_scores = np.where(
                query_ids[:, None] == ids, -np.inf, query_vectors @ vectors.T
            )
            query_idx, match_idx = np.nonzero(
                approx_scores
                > np.partition(approx_scores, -depth, axis=1)[:, [-depth]] - 1e-9
            )
            # Recompute scores pairwise, because rounding in a matrix product depends on the row's position.
            results.append(
                (
                    query_ids[query_idx],
                    ids[match_idx],
                    (query_vectors[query_idx] * vectors[match_idx]).sum(axis=1),
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _search(
    queries: DataFrame, postings: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top `k` matches in its `lists`. Lists with too many rows or queries are split into tiles."""

    def count_splits(df: DataFrame) -> Column:
        oversized_lists = (
            df.select(explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .where(f"count > {tile_rows}")
        )
        list_sizes = dict(oversized_lists.collect())
        splits_per_list = [
            max(math.ceil(list_sizes.get(list_id, 0) / tile_rows), 1)
            for list_id in range(max(list_sizes, default=0) + 1)
        ]
        return coalesce(
            get(expr(f"array({', '.join(map(str, splits_per_list))})"), "list"), lit(1)
        )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        exploded = df.selectExpr(
            "vec_id", "embedding", "size(embedding) AS length", "explode(lists) AS list"
        )
        salted = exploded.withColumn(
            salt_col, pmod(F.hash("vec_id"), split_counts[salt_col])
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), split_counts[replica_col] - 1))
        )

    split_counts = {"block": count_splits(queries), "shard": count_splits(postings)}
    tile_keys = ["length", "list", "block", "shard"]
    tiles = (
        assign_tiles(queries, "block", "shard")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(postings, "shard", "block").groupBy(tile_keys))
    )
    matches = tiles.applyInArrow(
        lambda tile_queries, tile_postings: _nearest_in_tile(
            tile_queries, tile_postings, k
        ),
        _RESULT_SCHEMA,
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _assign_posting_lists(
    df: DataFrame,
    routers: dict[int, Router],
    select_lists: Callable[[Router, np.ndarray], list],
) -> DataFrame:
    def route_batch(embeddings: pa.Array) -> pa.Array:
        assignments = {}
        for dim, indices, vectors in _group_by_dimension(embeddings):
            if dim in routers:
                assignments.update(
                    zip(indices.tolist(), select_lists(routers[dim], vectors))
                )
        return pa.array(
            [assignments.get(index, [0]) for index in range(len(embeddings))],
            pa.list_(pa.int32()),
        )

    @arrow_udf("array<int>")
    def route_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            for offset in range(0, len(embeddings), _ROWS_PER_BATCH):
                yield route_batch(embeddings.slice(offset, _ROWS_PER_BATCH))

    return materialize(df.withColumn("lists", route_vectors("embedding")))


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file index. `postings` holds valid rows with their `lists`; `routers` maps dimensions to routers.

    Vectors whose dimension is too rare to appear in the sample have no router. They form one list, searched exactly.
    """

    postings: DataFrame
    routers: dict[int, Router]
    tile_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        sample_rows: int = 32_768,
        replicas: int = 3,
        boundary_ratio: float = 1.5,
        recall: float = 0.97,
        tile_rows: int = 4096,
    ) -> VectorIndex:
        """Build an index with about sqrt(n) posting lists for n rows.

        At most `sample_rows` rows are used to fit the centroids and tune the search breadth to the target `recall`.
        """
        valid_df = _filter_valid_vectors(embeddings)
        sample_key = uniform("vec_id")
        routers = {}
        total_rows, min_sample_key = valid_df.agg(count("*"), F.min(sample_key)).first()
        fraction = max(sample_rows / total_rows, min_sample_key) if total_rows else 1
        sampled_embeddings = (
            valid_df.where(sample_key <= fraction)
            .orderBy(sample_key)
            .limit(sample_rows)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        for dim, indices, vectors in _group_by_dimension(sampled_embeddings):
            sample = np.unique(vectors, axis=0)
            n_rows = total_rows * len(indices) // len(sampled_embeddings)
            n_lists = max(min(math.isqrt(n_rows), len(sample) // _SAMPLES_PER_LIST), 1)
            routers[dim] = Router.fit(sample, n_lists, replicas, boundary_ratio).tuned(
                sample, 5, recall
            )
        return cls(
            _assign_posting_lists(valid_df, routers, Router.homes), routers, tile_rows
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours, excluding its own id.

        The columns are query_id, rank (1-based), vec_id and score (exact cosine similarity). Ties go to the smaller
        vec_id. A query whose lists hold fewer than `k` other rows falls back to `search_all`, so it returns fewer than
        `k` results only if the index has no more candidates.
        """
        routed = _assign_posting_lists(
            _filter_valid_vectors(queries),
            self.routers,
            lambda router, vectors: list(map(router.lists_for, vectors)),
        )
        results = materialize(_search(routed, self.postings, k, self.tile_rows))
        complete_ids = results.where(f"rank = {k}").selectExpr("query_id AS vec_id")
        fallback_queries, counts = materialize_counting(
            routed.join(complete_ids, "vec_id", "left_anti"), queries="true"
        )
        if not counts["queries"]:
            return results
        complete_results = results.join(
            fallback_queries.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
        )
        return complete_results.unionByName(self.search_all(fallback_queries, k))

    def search_all(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run an exact, brute-force version of `search` that compares the queries with all rows, block by block."""
        single_list = array(lit(0))
        routed = _filter_valid_vectors(queries).withColumn("lists", single_list)
        return _search(
            routed, self.postings.withColumn("lists", single_list), k, self.tile_rows
        )

    def recall(self, queries: DataFrame, k: int = 5) -> float:
        """Return the recall@k of `search` for these queries, or 1 if they have no true neighbours."""
        approx_results = self.search(queries, k).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        comparison = self.search_all(queries, k).join(
            approx_results, ["query_id", "vec_id"], "left"
        )
        return comparison.selectExpr("coalesce(avg(coalesce(hit, 0)), 1.0D)").first()[0]
