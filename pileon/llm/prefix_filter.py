"""Prefix filtering: prune text pairs by their rarest shingles, without pairwise comparison (Xiao et al., 2008).

Sort all shingles by ascending frequency. The overlap of two texts lies at or after their first shared shingle. If their
similarity is at least t, that suffix holds at least t of each text's weight, and 2t / (1 + t) of the lower-weight
text's. Texts generated from the same template share no shingle that early if they have enough unique words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pileon.functions.sql import exprs
from pileon.llm.arrays import row_indices, iter_chunk_slices, row_sums
from pileon.llm.dart_minhash import build_weighted_shingles
from pileon.operators.joins import join_lookup
from pileon.session import materialize

_CHUNK_BYTES = 2**19
_ROUNDING_TOLERANCE = 1e-9


def find_candidate_links(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return links (node, parent) connecting all texts in a group whose similarity is at least `threshold`.

    `texts` has the columns group, node and payload. The links may include false positives. Their count scales with the
    number of shingles rather than the number of pairs.
    """

    def compute_shingle_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"], _CHUNK_BYTES)
        ):
            shingle_sets = build_weighted_shingles(rows["payload"], shingle_words)
            text_idx = row_indices(np.diff(shingle_sets.offsets))
            yield pa.record_batch(
                {
                    "node": rows["node"].take(text_idx),
                    "text_hash": rows["text_hash"].take(text_idx),
                    "shingle": shingle_sets.elements.view(np.int64)
                    ^ rows["group"].to_numpy()[text_idx],
                    "share": shingle_sets.weights
                    / row_sums(shingle_sets.weights, shingle_sets.offsets)[text_idx],
                }
            )

    hashed = texts.selectExpr(
        "group", "node", "payload", "xxhash64(payload) AS text_hash"
    )
    shingles = materialize(
        hashed.mapInArrow(
            compute_shingle_weights,
            "node long, text_hash long, shingle long, share double",
        )
    )
    shared_shingles = join_lookup(
        shingles,
        shingles.groupBy("shingle").count().where("count > 1"),
        "shingle",
        spread_by="node",
    )
    suffix_weight_expr = f"{_ROUNDING_TOLERANCE} + sum(share) OVER (PARTITION BY node, text_hash ORDER BY count DESC, shingle) AS rest"
    prefix_shingles = materialize(
        shared_shingles.selectExpr("shingle", "node", suffix_weight_expr).where(
            f"rest >= {threshold}"
        )
    )
    parents = prefix_shingles.groupBy("shingle").agg(
        *exprs("min(node) AS parent", "max(rest) AS most")
    )
    candidates = join_lookup(
        prefix_shingles,
        parents.where(f"most >= {2 * threshold / (1 + threshold)}"),
        "shingle",
        spread_by="node",
    )
    return candidates.where("node != parent").select("node", "parent").distinct()
