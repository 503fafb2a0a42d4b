"""Cluster similar members of arbitrarily large groups into connected components without enumerating all pairs.

Each group is split into blocks that fit in a task, and each task emits only a spanning forest of its block. Members of
a large group are assigned to two blocks each, which is enough to connect thousands of near-duplicates. Members still
outside their group's largest component (outliers) are then compared with the whole group, block by block, so no link
is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pileon.functions.sql import exprs, observe_metrics
from pileon.llm.arrays import run_start_mask
from pileon.llm.components import LINKS_SCHEMA, connected_components
from pileon.llm.frames import get_shuffle_partitions
from pileon.operators.joins import join_lookup, bloom_filter_rows
from pileon.session import materialize, materialize_counting

Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def _link_tiles(rows: pa.Table, matcher: Matcher) -> pa.Table:
    """Within each tile, link each probe row (`seeks`) to matching members of higher `rank` in other components."""
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    matches = matcher(rows["payload"].combine_chunks())
    tile, node, rank, is_probe = (
        rows[name].to_numpy() for name in ("tile", "node", "rank", "seeks")
    )
    all_labels = rows["label"].to_numpy().copy()
    links = []
    for start, end in pairwise([*np.flatnonzero(run_start_mask(tile)), len(tile)]):
        labels = all_labels[start:end]
        for probe in np.flatnonzero(is_probe[start:end]):
            candidates = np.flatnonzero(
                (rank[start:end] > node[start + probe]) & (labels != labels[probe])
            )
            if len(candidates):
                for matched_label in set(
                    labels[
                        candidates[matches(start + probe, start + candidates)]
                    ].tolist()
                ):
                    links.append((matched_label, labels[probe]))
                    labels[labels == matched_label] = labels[probe]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


@dataclass(frozen=True)
class Linker:
    """Link matching nodes within groups. `payloads` holds the `payload` of each `node`. `matcher` takes an array of
    payloads and returns a function that tests which candidates match a probe, given their indices in that array. A
    block holds about `block_rows` members or `block_bytes` of payload, whichever limit is reached first.

    If a group's outliers exceed one block, its members are passed to `regroup` first. It may split the group or drop
    members, as long as all matching members stay together.
    """

    payloads: DataFrame
    matcher: Matcher
    block_rows: int
    block_bytes: int = 2**21
    regroup: Callable[[DataFrame], DataFrame] | None = None

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `connected_components` of matching pairs that share a group in `members` (group, node, bytes)."""
        blocks_sql = f"ceil({self._load} / {self.block_bytes}) AS blocks"
        sizes = members.groupBy("group").agg(*exprs(blocks_sql, "count(*) AS n"))
        sizes, counts = materialize_counting(
            sizes.where("n > 1").drop("n"), split="blocks > 1"
        )
        members = join_lookup(members, sizes, "group", spread_by="node")
        block_ids = "array_distinct(transform(array(1, 2), deal -> pmod(xxhash64(deal, group, node), 2 * blocks - 1)))"
        tiles = members.selectExpr("*", f"explode({block_ids}) AS block").selectExpr(
            "xxhash64(group, block) AS tile",
            "node",
            "bytes",
            "node AS label",
            "node AS rank",
            "true AS seeks",
        )
        components = connected_components(self._links(tiles))
        if not counts["split"]:
            return components
        tiles = self._tiles_for_outsiders(members.where("blocks > 1"), components)
        return (
            components
            if tiles is None
            else connected_components(components.unionByName(self._links(tiles)))
        )

    @property
    def _load(self) -> str:
        return f"sum(greatest(bytes, {self.block_bytes // self.block_rows}))"

    def _tiles_for_outsiders(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame | None:
        """Build tiles pairing each outlier block with each block of its group. Return None if there are no outliers."""
        labelled = members.join(components, "node", "left").selectExpr(
            "*", "coalesce(parent, node) AS label"
        )
        labelled = materialize(labelled.drop("parent", "blocks"))
        component_sizes = labelled.groupBy("group", "label").agg(
            *exprs(f"{self._load} AS load", "sum(bytes) AS bytes")
        )
        # With many outliers, use larger blocks to reduce replication. Blocks are still capped by payload bytes.
        outlier_load = "(sum(load) - max(load))"
        max_load = f"sum(load) / greatest(sum(bytes), 1) * {self.block_bytes}"
        block_size = f"greatest(least({outlier_load}, {max_load}), {self.block_bytes})"
        n_blocks = [
            f"ceil({outlier_load} / {block_size}) AS outer_blocks",
            f"ceil(sum(load) / {block_size}) AS blocks",
        ]
        is_fragmented = f"{outlier_load} > {self.block_bytes} AS scattered"
        groups = component_sizes.groupBy("group").agg(
            *exprs("max(struct(load, label)).label AS main", *n_blocks, is_fragmented)
        )
        groups, counts = materialize_counting(
            groups.where("outer_blocks > 0"), all="true", scattered="scattered"
        )
        if not counts["all"]:
            return None
        rows = join_lookup(labelled, groups, "group", spread_by="node")
        if counts["scattered"] and self.regroup:
            fragmented, remaining = (
                rows.where(f"{negation} scattered").select("group", "node", "bytes")
                for negation in ("", "NOT")
            )
            return replace(self, regroup=None)._tiles_for_outsiders(
                remaining.unionByName(self.regroup(fragmented)), components
            )
        probes = rows.where("label != main").selectExpr(
            "*",
            "pmod(xxhash64(node), outer_blocks) AS outer_block",
            "explode(sequence(0L, blocks - 1)) AS block",
            f"{-(2**63)}L AS rank",
            "true AS seeks",
        )
        candidates = rows.selectExpr(
            "*",
            "explode(sequence(0L, outer_blocks - 1)) AS outer_block",
            "pmod(xxhash64(node), blocks) AS block",
            f"if(label = main, {2**63 - 1}L, node) AS rank",
            "false AS seeks",
        )
        return probes.unionByName(candidates).selectExpr(
            "xxhash64(group, outer_block, block) AS tile",
            "node",
            "bytes",
            "label",
            "rank",
            "seeks",
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Compute each tile's links. Most tiles are tiny, so they go to Python in batches averaging a quarter block.

        Most nodes are not in any tile, so a Bloom filter drops their payloads before the shuffle.
        """
        tiles, metrics = observe_metrics(tiles, bytes="coalesce(sum(bytes), 0)")
        tiles, matcher = materialize(tiles), self.matcher
        n_batches = max(
            math.ceil(4 * metrics.get["bytes"] / self.block_bytes),
            get_shuffle_partitions(tiles),
        )
        with_payloads = tiles.join(
            bloom_filter_rows(self.payloads, tiles, ["node"]), "node"
        )
        with_payloads = with_payloads.selectExpr(
            "* EXCEPT (bytes)", f"int(pmod(tile, {n_batches})) AS crate"
        )
        partitioned = with_payloads.repartitionById(
            get_shuffle_partitions(tiles), "crate"
        )
        return partitioned.groupBy("crate").applyInArrow(
            lambda rows: _link_tiles(rows, matcher), LINKS_SCHEMA
        )
