"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pileon.operators.joins import join_lookup
from pileon.session import materialize, materialize_counting

LINKS_SCHEMA = "node long, parent long"


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links with one link from each non-root node to the minimum node of its local component."""
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return one row per non-root node in `links` (node, parent), with its component's minimum node as `parent`.

    Each iteration contracts the links within partitions of bounded size. If the result has not converged, each node's
    larger neighbours are then relinked to its minimum neighbour (the large-star step of Kiveris et al., 2014), which
    roughly halves every path.
    """
    links, counts = materialize_counting(links, links="true")
    num_partitions = max(math.ceil(counts["links"] / links_per_task), 1)
    if num_partitions == 1:
        return materialize(links.coalesce(1).mapInArrow(_contract_links, LINKS_SCHEMA))
    partitioned = links.repartition(num_partitions, "node", "parent")
    while True:
        links = materialize(partitioned.mapInArrow(_contract_links, LINKS_SCHEMA))
        endpoints = links.selectExpr(
            "inline(array(struct(node, parent), struct(parent AS node, NULL AS parent)))"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"), count("*").alias("degree")
        )
        unconverged = node_stats.where("least IS NOT NULL AND degree > 1").selectExpr(
            "node AS parent", "least"
        )
        unconverged, counts = materialize_counting(unconverged, nodes="true")
        if not counts["nodes"]:
            return links
        joined = join_lookup(links, unconverged, "parent", "left", spread_by="node")
        partitioned = joined.selectExpr(
            "node", "coalesce(least, parent) AS parent"
        ).repartition(num_partitions, "node")
