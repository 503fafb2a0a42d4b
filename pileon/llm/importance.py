"""Select raw documents that resemble a target corpus by importance resampling (DSIR; Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio between the
target and raw models. Gumbel top-k selection then samples without replacement in proportion to the likelihood ratio.
Logarithms are stored as fixed-point integers (thousandths), so weights are exact regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, desc

from pileon.errors import SettingsError
from pileon.llm.arrays import iter_chunk_slices
from pileon.llm.bit_planes import SignedPlanes
from pileon.llm.frames import struct_excluding, readable, workspace
from pileon.llm.hashed_ngrams import iter_ngram_crcs
from pileon.llm.splitting import Words, split_at
from pileon.operators.joins import join_lookup
from pileon.operators.ordering import number_rows
from pileon.session import materialize_counting

_WORD_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_CHUNK_BYTES = 2**19
_FIXED_POINT_SCALE = 1000
_MAX_BUCKETS = 2**16


def _words(texts: pa.Array) -> Iterator[Words]:
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        yield split_at(pc.ascii_lower(texts[chunk]), _WORD_SEPARATORS)


@dataclass(frozen=True)
class ImportanceSampler:
    """Sample documents using word n-gram features of length 1 to `longest`, hashed into buckets with CRC-32.

    Words are runs of lowercased ASCII letters, ASCII digits and non-ASCII characters. The sample size is `percent` of
    the documents with at least `min_words` words, rounded down. The noise depends only on `seed` and the doc_id, so
    sampling is deterministic.

    Only `doc_id` and `text` are read. A null or empty text has no features and a weight of 0, and long texts are never
    truncated. A null doc_id is hashed as an empty string. Ties are broken by ascending doc_id, nulls last. Duplicate
    rows are each counted and can each be sampled. An empty corpus returns no rows; an empty target is treated as
    uniform over the buckets.
    """

    buckets: int = 10_000
    longest: int = 3
    min_words: int = 20
    percent: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            1 <= self.buckets <= _MAX_BUCKETS
            and self.longest >= 1
            and 0 <= self.percent <= 100
        ):
            raise SettingsError(
                f"give 1 to {_MAX_BUCKETS} buckets, runs of 1 word or more, and 0 to 100 percent"
            )

    def histogram(self, docs: DataFrame) -> list[int]:
        """Count the features in each bucket across all texts. Each task pre-aggregates before the shuffle."""
        buckets = self.buckets
        max_ngram_length = self.longest

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(buckets, np.int64)
            for words in (
                words for batch in batches for words in _words(batch["text"])
            ):
                for _, crcs in iter_ngram_crcs(words, max_ngram_length):
                    counts += np.bincount(crcs % buckets, minlength=buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = docs.select(readable("text").alias("text")).mapInArrow(
            count_features, "bucket long, n long"
        )
        counts_by_bucket = dict(partial_counts.groupBy("bucket").sum("n").collect())
        return [counts_by_bucket.get(bucket, 0) for bucket in range(buckets)]

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's fixed-point log ratio of target to raw frequency, with add-one smoothing."""
        with workspace(docs.sparkSession):
            raw_counts = self.histogram(docs)
            target_counts = self.histogram(target)
        n_raw = float(sum(raw_counts) + self.buckets)
        n_target = float(sum(target_counts) + self.buckets)
        ratios = (
            (t + 1) * n_raw / ((r + 1) * n_target)
            for r, t in zip(raw_counts, target_counts)
        )
        return np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
        )

    def weigh(self, log_ratios: np.ndarray, text: Column | str = "text") -> Column:
        """Return a struct of the text's `n_words`, `n_features` and `weight` (the sum of its features' log ratios)."""
        planes = SignedPlanes(log_ratios)
        buckets = self.buckets
        max_ngram_length = self.longest

        @arrow_udf("n_words long, n_features long, weight long")
        def importance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in (words for texts in batches for words in _words(texts)):
                n_words = np.diff(words.firsts)
                n_features = np.zeros_like(n_words)
                weights = np.zeros_like(n_words)
                for text_indices, crcs in iter_ngram_crcs(words, max_ngram_length):
                    n_features += np.bincount(text_indices, minlength=len(n_words))
                    weights += planes.sums(text_indices, crcs % buckets, len(n_words))
                yield pa.StructArray.from_arrays(
                    [n_words, n_features, weights], ["n_words", "n_features", "weight"]
                )

        return importance(readable(text))

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_features, weight, noisy `score` and 1-based `rank` (null if not sampled)."""
        hash_sql = f"bigint(conv(left(sha2(concat('{self.seed}:', coalesce(string(doc_id), '')), 256), 8), 16, 10))"
        score = f"weight + floor(-{_FIXED_POINT_SCALE} * ln(-ln(({hash_sql} + 0.5D) / {2**32}D))) AS score"
        eligible = f"n_words >= {self.min_words}"
        weighted = docs.select(
            col("doc_id").cast("long"),
            self.weigh(self.gains(docs, target)).alias("found"),
        )
        with workspace(docs.sparkSession) as keep:
            scored, counts = materialize_counting(
                weighted.select("doc_id", "found.*").selectExpr("*", score),
                fit=eligible,
            )
            ranked = number_rows(
                scored.where(eligible),
                [desc("score"), asc_nulls_last("doc_id")],
                "rank",
            )
            rows = ranked.unionByName(
                scored.where(f"NOT {eligible}"), allowMissingColumns=True
            )
            rank = (
                f"if(rank <= {self.percent * counts['fit'] // 100}, rank, NULL) AS rank"
            )
            return keep(
                rows.selectExpr("doc_id", "n_features", "weight", "score", rank)
            )

    def resample(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows whose doc_id is sampled, preserving all columns."""
        sampled_ids = (
            self.draw(docs, target)
            .where("rank IS NOT NULL")
            .select("doc_id")
            .distinct()
        )
        rows = docs.select(
            col("doc_id").cast("long"), struct_excluding(docs).alias("row")
        )
        join_options = {"spread_by": "row.text", "nulls_match": True, "few_match": True}
        return join_lookup(
            rows, sampled_ids, "doc_id", "left_semi", **join_options
        ).select("row.*")
