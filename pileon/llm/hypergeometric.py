"""Allocate exact block quotas across shards as a uniform random shuffle would, without shuffling the blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from pileon.llm.frames import let, get_shuffle_partitions, uniform
from pileon.session import materialize

_LEVELS_PER_TABLE = 10
_MAX_STD_DEVS = 9


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement from `total` items.

    Uses single-pass weighted reservoir sampling over the possible outcomes. Outcomes beyond nine standard deviations
    are skipped because their probability is below double precision.
    """

    def sample(params: Column) -> Column:
        total, successes, draws, seed = (params[i] for i in range(4))
        success_prob = successes / greatest(total, lit(1))
        variance = (
            draws
            * success_prob
            * (1 - success_prob)
            * (total - draws)
            / greatest(total - 1, lit(1))
        )
        margin = _MAX_STD_DEVS * (1 + sqrt(variance))
        low = greatest(
            lit(0), draws + successes - total, floor(draws * success_prob - margin)
        )
        high = least(successes, draws, ceil(draws * success_prob + margin))

        def update_reservoir(state: Column, outcome: Column) -> Column:
            weight = state["weight"]
            weight_sum = state["weights"] + state["weight"]
            pmf_ratio = (
                (successes - outcome)
                / (outcome + 1)
                * (draws - outcome)
                / (total - successes - draws + outcome + 1)
            )
            choice = when(
                uniform(seed, outcome) * weight_sum < weight, outcome
            ).otherwise(state["choice"])
            return struct(
                (weight * pmf_ratio).alias("weight"),
                weight_sum.alias("weights"),
                choice.alias("choice"),
            )

        initial_state = expr(
            "named_struct('weight', 1.0D, 'weights', 0.0D, 'choice', 0L)"
        )
        return aggregate(sequence(low, high), initial_state, update_reservoir)["choice"]

    return let(array(total, successes, draws, seed), sample)


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items drawn per category by repeatedly bisecting the categories, sampling once per split."""

    def sum_range(start: Column, length: Column) -> Column:
        return aggregate(
            F.slice(counts, start + 1, length),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    def bisect_groups(allocations: Column, half: Column) -> Column:
        def split_group(allocation: Column, i: Column) -> Column:
            start = 2 * half * i
            left = sample_hypergeometric(
                sum_range(start, 2 * half),
                sum_range(start, half),
                allocation,
                xxhash64(seed, half, i),
            )
            return let(
                left, lambda left_draws: array(left_draws, allocation - left_draws)
            )

        return flatten(transform(allocations, split_group))

    powers = expr("transform(sequence(30, 0), power -> shiftleft(1, power))")
    half_sizes = F.filter(powers, lambda half: half < size(counts))
    return F.slice(aggregate(half_sizes, array(draws), bisect_groups), 1, size(counts))


def split_quotas(
    quotas: DataFrame, num_shards: int, seed: int = 0, sources_per_tree: int = 1024
) -> DataFrame:
    """Split each source's `blocks` quota across shards, returning rows of shard, source, `first` block and `blocks`.

    Each node of a binary tree represents a range of shards and assigns a multivariate hypergeometric sample of its
    blocks to its left child, so a source's block ranges are disjoint and complete. A node is one row with an entry per
    source, so sources are hash-partitioned into trees of about `sources_per_tree` to limit row size. Shard sizes differ
    by at most one block per tree, and each tree starts at a hashed shard offset to even out these differences.
    """
    quotas = quotas.where("blocks > 0")
    num_trees = max(math.ceil(quotas.count() / sources_per_tree), 1)
    bucketed = quotas.withColumn("tree", pmod(xxhash64("source"), lit(num_trees)))
    block_ranges = sort_array(
        collect_list(expr("struct(source, 0L AS first, bigint(blocks) AS blocks)"))
    )
    by_tree = bucketed.repartition(
        min(num_trees, get_shuffle_partitions(quotas)), "tree"
    ).groupBy("tree")
    roots = by_tree.agg(block_ranges.alias("held"), F.sum("blocks").alias("total"))
    nodes = roots.selectExpr(
        "tree", "0L AS shard", f"{num_shards}L AS shards", "total", "held"
    )
    node_seed = xxhash64(lit(seed), "tree", "shard", "shards")
    left_counts = let(
        col("held.blocks"),
        lambda counts: sample_multivariate_hypergeometric(
            counts, col("drawn"), node_seed
        ),
    )
    format_ranges = "zip_with(held, left, (h, n) -> struct(h.source AS source, {} AS first, {} AS blocks)) AS held".format
    children_sql = f"""inline(array(
        struct(shard, half AS shards, drawn AS total, {format_ranges("h.first", "n")}),
        struct(shard + half AS shard, shards - half AS shards, total - drawn AS total,
               {format_ranges("h.first + n", "h.blocks - n")})))"""
    for level in range(1, (num_shards - 1).bit_length() + 1):
        with_half = nodes.selectExpr("*", "(shards + 1) div 2 AS half")
        with_draws = with_half.selectExpr(
            "*", "half * (total div shards) + (total % shards + 1) div 2 AS drawn"
        )
        nodes = (
            with_draws.withColumn("left", left_counts)
            .selectExpr("tree", children_sql)
            .where("total > 0")
        )
        nodes = nodes.withColumn("held", expr("filter(held, h -> h.blocks > 0)"))
        if level % _LEVELS_PER_TABLE == 0:
            nodes = materialize(
                nodes.repartition(
                    nodes.sparkSession.sparkContext.defaultParallelism, "tree", "shard"
                )
            )
    return nodes.selectExpr(
        f"pmod(shard + hash(tree), {num_shards}) AS shard", "inline(held)"
    )
