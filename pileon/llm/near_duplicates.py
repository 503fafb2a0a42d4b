"""Near-duplicate detection with DartMinHash signatures and LSH banding.

1. Compute a signature for each text and remove exact duplicates.
2. Cluster texts that share a band and have enough matching signature coordinates into candidate groups.
3. Shuffle only the candidate texts and use their exact similarity to assign duplicate classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    min_by,
    octet_length,
    sha2,
    substring,
    to_json,
    unhex,
)

from pileon.errors import SettingsError
from pileon.functions.sql import exprs
from pileon.llm.arrays import to_binary_array, iter_chunk_slices, get_text_buffers
from pileon.llm.components import connected_components
from pileon.llm.dart_minhash import (
    compute_signatures,
    make_jaccard_scorer,
    build_weighted_shingles,
)
from pileon.llm.frames import struct_excluding, or_empty, readable, workspace
from pileon.llm.linking import Linker
from pileon.llm.prefix_filter import find_candidate_links
from pileon.operators.joins import join_lookup, exclude_keys
from pileon.session import materialize, materialize_counting

_CHUNK_BYTES = 2**17
_FALSE_NEGATIVE_RATE = 1e-6


def _digest(text_col: str) -> Column:
    return unhex(substring(sha2(or_empty(text_col), 256), 1, 32)).alias("digest")


def _signature(text_col: str, shingle_words: int, signature_size: int) -> Column:
    @arrow_udf("binary")
    def dart_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            shingle_sets = (
                build_weighted_shingles(texts[chunk], shingle_words)
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            )
            signatures = np.concatenate(
                [
                    compute_signatures(shingles, signature_size)
                    for shingles in shingle_sets
                ]
            )
            yield to_binary_array(
                signatures.ravel(), np.arange(len(texts) + 1) * signature_size
            )

    return dart_minhash(readable(text_col)).alias("payload")


def _make_signature_matcher(
    least: int, payloads: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = get_text_buffers(payloads)[0].view(np.int32).reshape(len(payloads), -1)
    return (
        lambda index, candidates: (signatures[candidates] == signatures[index]).sum(
            axis=1
        )
        >= least
    )


def _make_text_matcher(
    shingle_words: int, threshold: float, payloads: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    similarity = make_jaccard_scorer(build_weighted_shingles(payloads, shingle_words))
    return lambda index, candidates: similarity(index, candidates) >= threshold - 1e-12


def _components_to_groups(components: DataFrame) -> DataFrame:
    return components.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS group"
    ).distinct()


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Link texts whose word shingles have a weighted Jaccard similarity of at least `threshold`.

    A duplicate class is a connected component of these links. Links have no false positives. With the default bands,
    the false negative rate is 1 in 20,000 at a similarity of exactly 0.8, and below 1 in a billion at 0.9.
    `block_rows` and `crowd` only control how large buckets are distributed across tasks.

    Null, empty and blank texts are duplicates of each other. A row with a null doc_id matches only its exact
    duplicates. Different texts that share a doc_id can merge their classes. Empty input returns no rows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_rows: int = 128
    crowd: int = 4096

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.block_rows) < 1
        ):
            raise SettingsError(
                "the threshold must lie in (0, 1], and all sizes must be 1 or more"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id and `class_id`, the minimum doc_id in its class. Other columns are ignored."""
        return self._classified(docs).select("doc_id", "class_id")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the full row with the minimum doc_id per class. Repeated rows are kept once."""
        classified = self._classified(docs).selectExpr(
            "*", "class_id <=> doc_id AS stays"
        )
        id_flags = classified.groupBy("doc_id").agg(
            *exprs("any(stays) AS stays", "count(doc_id) != 1 AS ambiguous")
        )
        flagged_ids, counts = materialize_counting(
            id_flags.where("ambiguous OR NOT stays"), ids="true", ambiguous="stays"
        )
        keyed_docs = docs.select(
            col("doc_id").cast("long"),
            _digest("text"),
            struct_excluding(docs).alias("row"),
        )
        deduplicated = exclude_keys(
            keyed_docs.where("doc_id IS NOT NULL"),
            flagged_ids,
            ["doc_id"],
            counts["ids"],
        ).select("row")
        if counts["ambiguous"]:
            # For null or duplicate ids, use the text digest to identify the rows to keep.
            semi_join = partial(
                join_lookup,
                how="left_semi",
                spread_by="digest",
                nulls_match=True,
                few_match=True,
            )
            ambiguous_docs = semi_join(
                keyed_docs,
                semi_join(classified.where("stays"), flagged_ids, "doc_id").distinct(),
                ["doc_id", "digest"],
            )
            resolved_docs = ambiguous_docs.groupBy("doc_id", "digest").agg(
                min_by("row", to_json("row")).alias("row")
            )
            deduplicated = deduplicated.unionByName(resolved_docs.select("row"))
        return deduplicated.select("row.*")

    @property
    def _coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def _least_agreement(self) -> int:
        """Required coordinate matches. A pair at the threshold fails with probability <= `_FALSE_NEGATIVE_RATE`."""
        n, p = self._coordinates, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))

    def _classified(self, docs: DataFrame) -> DataFrame:
        docs = docs.select(col("doc_id").cast("long"), "text")
        signature = _signature("text", self.shingle_words, self._coordinates)
        matcher_factory = partial(_make_signature_matcher, self._least_agreement)
        with workspace(docs.sparkSession) as keep_result:
            signatures = materialize(docs.select("doc_id", _digest("text"), signature))
            representatives = signatures.groupBy("digest").agg(
                *exprs("min(doc_id) AS node", "first(payload) AS payload")
            )
            texts = materialize(representatives.where("node IS NOT NULL"))
            signature_linker = Linker(
                texts.select("node", "payload"), matcher_factory, self.block_rows
            )
            links = self._verified(
                docs, signature_linker.components(self._bucket_members(texts))
            )
            digest_classes = texts.join(links, "node", "left").selectExpr(
                "digest", "coalesce(parent, node) AS class_id"
            )
            return keep_result(
                join_lookup(
                    signatures.select("doc_id", "digest"),
                    digest_classes,
                    "digest",
                    "left",
                    spread_by="doc_id",
                )
            )

    def _slices(self, texts: DataFrame, width: int) -> DataFrame:
        """Explode signatures into one row per slice of `width` coordinates, with the slice's hash as `group`."""
        step = 4 * width
        start_expr = f"explode(sequence(1, {4 * self._coordinates}, {step})) AS start"
        group_expr = f"xxhash64(start, substring(payload, start, {step})) AS group"
        return texts.selectExpr("*", start_expr).selectExpr(
            group_expr, "node", "xxhash64(digest) AS text_hash"
        )

    def _bucket_members(self, texts: DataFrame) -> DataFrame:
        """Return the members of LSH buckets with multiple texts, deduplicating buckets with identical members."""
        bands = self._slices(texts, self.band_size)
        buckets = bands.groupBy("group").agg(
            *exprs("count(*) AS size", "bit_xor(text_hash) AS members")
        )
        buckets = (
            buckets.where("size > 1")
            .groupBy("members", "size")
            .agg(F.min("group").alias("group"))
        )
        buckets, counts = materialize_counting(
            buckets.drop("members"), crowded=f"size > {self.crowd}"
        )
        members = materialize(
            join_lookup(
                bands.drop("text_hash"),
                buckets,
                "group",
                spread_by="node",
                few_match=True,
            )
        )
        candidates = members.where(f"size <= {self.crowd}").select("group", "node")
        if counts["crowded"]:
            hot_bucket_texts = texts.join(
                members.where(f"size > {self.crowd}"), "node", "left_semi"
            )
            candidates = materialize(
                candidates.unionByName(self._by_rare_darts(hot_bucket_texts))
            )
        return candidates.withColumn("bytes", lit(4 * self._coordinates))

    def _by_rare_darts(self, texts: DataFrame) -> DataFrame:
        """Regroup texts in hot buckets by their rarest darts to avoid comparing texts that share only boilerplate.

        Two signatures that differ in at most d coordinates share one of their d + 1 rarest darts, so no match is lost.
        """
        darts = self._slices(texts, 1)
        darts_with_counts = join_lookup(
            darts, darts.groupBy("group").count(), "group", spread_by="node"
        )
        ranked = darts_with_counts.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node, text_hash ORDER BY count, group) AS n",
        )
        rarest = ranked.where(f"n <= {self._coordinates - self._least_agreement + 1}")
        return rarest.where("count > 1").select("group", "node")

    def _verified(self, docs: DataFrame, candidate_components: DataFrame) -> DataFrame:
        """Split each candidate group into connected components based on exact similarity."""
        texts = docs.selectExpr("doc_id AS node", "text")
        candidates = join_lookup(
            texts,
            _components_to_groups(candidate_components),
            "node",
            spread_by="text",
            few_match=True,
        )
        candidates = candidates.select(
            "group", "node", readable("text").alias("payload")
        ).distinct()
        candidates = materialize(
            candidates.withColumn("bytes", octet_length("payload"))
        )
        matcher_factory = partial(
            _make_text_matcher, self.shingle_words, self.threshold
        )

        def regroup_by_rare_shingles(members: DataFrame) -> DataFrame:
            links = find_candidate_links(
                candidates.join(members, "node", "left_semi"),
                self.shingle_words,
                self.threshold,
            )
            return members.drop("group").join(
                _components_to_groups(connected_components(links)), "node"
            )

        text_linker = Linker(
            candidates.select("node", "payload"),
            matcher_factory,
            self.block_rows,
            regroup=regroup_by_rare_shingles,
        )
        return text_linker.components(candidates.drop("payload"))
