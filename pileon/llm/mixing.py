"""Mix sources according to target weights, producing shards that are each representative of the whole mix.

Each source is read in hash order for as many epochs as its target requires, and that stream is split into blocks. A
splitting tree allocates the exact block quotas across shards. Each shard takes its own range of each source's permuted
blocks and is shuffled independently. Only built-in Spark functions are used, and all randomness is hash-based.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    expr,
    lit,
    md5,
    regexp_count,
    shiftright,
    to_json,
    unhex,
    xxhash64,
)

from pileon.errors import SettingsError
from pileon.functions.sql import exprs, literal
from pileon.llm.frames import (
    struct_excluding,
    or_empty,
    get_shuffle_partitions,
    workspace,
)
from pileon.llm.hypergeometric import split_quotas
from pileon.operators.joins import join_lookup
from pileon.operators.ordering import number_rows
from pileon.session import materialize

_PRIME = 2**61 - 1


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source",
        weights[((col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def _row_key(row: Column) -> Column:
    return unhex(md5(to_json(row))).alias("key")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: `documents` has one row per input row, and `draws` one per assignment of a row to a shard."""

    documents: DataFrame
    draws: DataFrame

    def summary(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, source target and sampled word count (`taken`)."""
        draw_counts = self.draws.groupBy("key", "copy").count()
        with_counts = self.documents.join(draw_counts, ["key", "copy"], "left")
        return with_counts.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) AS taken",
        )

    def apply(self, docs: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Return each row of the planned `docs` once per draw, partitioned by shard and shuffled within each shard."""
        rows = docs.select(
            _row_key(struct_excluding(docs)), struct_excluding(docs).alias("row")
        ).dropDuplicates(["key"])
        sharded = (
            rows.join(self.draws, "key")
            .repartition("shard")
            .sortWithinPartitions("shard", "place")
        )
        return sharded.select(
            "row.*", *([col("shard").alias(shard_column)] if shard_column else [])
        )


@dataclass(frozen=True)
class Mixer:
    """Plan a mix with `share` times the input word count, repeating each source at most `max_epochs` times.

    Documents are never split, so a source's word count misses its target by at most half a document. Documents without
    words are never sampled. Null is treated as a regular source, sources without a weight are excluded, and duplicate
    rows count separately. Other columns pass through regardless of name, and an empty input produces an empty mix.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2**12
    shard_words: int = 2**21
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share <= 0
            or min(self.max_epochs, self.block_words, self.shard_words) < 1
        ):
            raise SettingsError(
                "the share, the epochs and the sizes of blocks and shards must be positive"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> MixPlan:
        """Plan the mix of `docs` (doc_id, source, text) using `weights` (source, weight), without shuffling text."""
        sort_key = xxhash64(lit(self.seed), "doc_id", "text").alias("order")
        doc_sizes = docs.select(
            _row_key(struct_excluding(docs)),
            "doc_id",
            "source",
            word_count("text").alias("size"),
            sort_key,
        )
        with workspace(docs.sparkSession) as keep:
            distinct_docs = materialize(doc_sizes.groupBy(doc_sizes.columns).count())
            sources = distinct_docs.groupBy("source").agg(
                expr("sum(size * count) AS source_size")
            )
            sources = materialize(
                self._lookup(
                    sources,
                    weights.select("source", "weight"),
                    "source_size",
                    how="left",
                )
            )
            sources, target_words = self._with_targets(sources)
            copies = distinct_docs.selectExpr(
                "*", "explode(sequence(1L, count)) AS copy"
            )
            with_offsets = self._in_streams(
                copies.withColumn("order", xxhash64("order", "copy"))
            )
            documents = keep(
                self._lookup(with_offsets, sources, "order", sample=distinct_docs)
            )
            n_shards = max(math.ceil(target_words / self.shard_words), 1)
            return MixPlan(documents, keep(self._draws(documents, sources, n_shards)))

    @staticmethod
    def _lookup(
        df: DataFrame,
        lookup: DataFrame,
        spread_by: str,
        *extra_keys: str,
        **options: object,
    ) -> DataFrame:
        return join_lookup(
            df,
            lookup,
            ["source", *extra_keys],
            spread_by=spread_by,
            nulls_match=True,
            **options,
        )

    def _with_targets(self, sources: DataFrame) -> tuple[DataFrame, float]:
        """Add each source's `target` word count and `blocks` quota, and also return the sum of the targets.

        Uses water-filling: words per unit of weight increase until uncapped sources absorb the capped sources' excess.
        """
        weight = "greatest(double(weight), 0)"
        limit = f"{self.max_epochs} * source_size"
        level = 0.0
        while True:
            is_capped = f"{limit} <= {literal(level)} * {weight}"
            terms = [
                "source_size",
                f"if({is_capped}, {limit}, 0)",
                f"if({is_capped}, 0, cast({weight} AS decimal(38, 18)))",
            ]
            total_words, capped_words, uncapped_weight = sources.agg(
                *exprs(*(f"double(coalesce(sum({x}), 0))" for x in terms))
            ).first()
            next_level = (
                (self.share * total_words - capped_words) / uncapped_weight
                if uncapped_weight
                else level
            )
            if next_level <= level:
                break
            level = next_level
        targets = sources.selectExpr(
            "source",
            "source_size",
            f"least({limit}, {literal(level)} * {weight}) AS target",
        )
        return (
            targets.withColumn("blocks", ceil(col("target") / self.block_words)),
            capped_words + level * uncapped_weight,
        )

    def _in_streams(self, documents: DataFrame) -> DataFrame:
        """Add `before`, each document's word offset in its source, using a prefix sum split across hash buckets."""
        bucket_bits = (4 * get_shuffle_partitions(documents)).bit_length()
        bucketed = documents.withColumn("lane", shiftright("order", 64 - bucket_bits))
        bucket_sizes = bucketed.groupBy("source", "lane").agg(
            F.sum("size").alias("words")
        )
        offset_sql = "sum(words) OVER (PARTITION BY source ORDER BY lane) - words"
        bucket_offsets = bucket_sizes.selectExpr(
            "source", "lane", f"{offset_sql} AS size"
        )
        # Union each bucket's offset in as an extra row that sorts first, to avoid a join.
        window = "PARTITION BY source, lane ORDER BY order NULLS FIRST, key ROWS UNBOUNDED PRECEDING"
        combined = bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        columns = [
            "key",
            "copy",
            "doc_id",
            "source",
            "size",
            "order",
            f"sum(size) OVER ({window}) - size AS before",
        ]
        return combined.selectExpr(*columns).where("order IS NOT NULL")

    def _draws(
        self, documents: DataFrame, sources: DataFrame, n_shards: int
    ) -> DataFrame:
        """Shard each document by the block containing its midpoint, in each epoch where that is below the target."""
        epochs = documents.where("size > 0").selectExpr(
            "*", f"explode(sequence(0, {self.max_epochs - 1})) AS epoch"
        )
        sampled = epochs.selectExpr(
            "*", "epoch * source_size + before + size / 2 AS middle"
        ).where("middle < target")
        # Multiplying by a prime permutes the residues of any smaller modulus.
        block = f"cast(floor(middle / {self.block_words}) AS decimal(18, 0))"
        slot = f"bigint(pmod({block} * {_PRIME} + xxhash64({self.seed}, source), blocks)) AS slot"
        ranges = split_quotas(sources.select("source", "blocks"), n_shards, self.seed)
        slots = ranges.selectExpr(
            "source AS owner",
            "explode(sequence(first, first + blocks - 1)) AS held",
            "shard",
        )
        sampled = sampled.selectExpr(
            "key", "copy", "source", slot, "xxhash64(order, epoch) AS place"
        )
        # A block holds a bounded number of words, so this join has no hot key.
        assigned = sampled.join(
            slots.hint("merge"), expr("source <=> owner AND slot = held")
        )
        return assigned.select("key", "copy", "shard", "place")
