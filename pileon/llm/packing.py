"""Sequence packing by power-of-two decomposition (dataset decomposition; Pouransari et al., 2024).

A document of 5,000 tokens becomes sequences of 2048, 2048, 512, 256, 128 and 8. Sequences are never padded and never
cross document boundaries. They are bucketed by length, so a trainer can sample batches with a fixed number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from pileon.errors import SettingsError
from pileon.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    row_indices,
    iter_chunk_slices,
)
from pileon.llm.byte_bpe import ByteLevelEncoder, validate_byte_level_tokenizer
from pileon.llm.frames import (
    struct_excluding,
    release_unused_memory,
    cache_per_worker,
    readable,
    get_shuffle_partitions,
    read_tokenizer_file,
    uniform,
)
from pileon.session import materialize

_CHUNK_BYTES = 2**19
_PRIME = 2**31 - 1
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def decompose_lengths(
    doc_lengths: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the power-of-two piece lengths, longest first within each document, and each piece's document index."""
    powers = longest >> np.arange(longest.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    return np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel()), row_indices(
        counts.sum(axis=1)
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    *,
    longest: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize `text`, append `end_id`, and split the token ids into pieces whose lengths are powers of two.

    Returns doc_id, start, length, doc_tokens and `ids` (little-endian 32-bit integers), without a shuffle. A null or
    empty text yields one piece containing `end_id`. Every row is processed, including duplicates and rows with a null
    doc_id. Other columns are ignored, and empty input returns no pieces.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise SettingsError(
            f"the longest sequence must be a power of two, not {longest}"
        )
    tokenizer_json = read_tokenizer_file(tokenizer)
    validate_byte_level_tokenizer(tokenizer_json)
    get_encoder = cache_per_worker(docs.sparkSession, ByteLevelEncoder, tokenizer_json)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            token_ids, offsets = get_encoder()(rows["text"])
            release_unused_memory()
            doc_lengths = np.diff(offsets) + 1
            piece_lengths, doc_idx = decompose_lengths(doc_lengths, longest)
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_idx],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], end_id), piece_offsets
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), readable("text").alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def bucket_pieces(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Bucket pieces by length and add or replace each piece's `sequence_id`. All other columns are preserved.

    Ids are consecutive from 0, ordered by descending length and shuffled within each bucket, so any contiguous id range
    in a bucket can be used as a training batch. Every bucket is distributed evenly across all tasks.
    """
    # Materialize first, because the pieces are read twice: to count them and to assign ids.
    piece = struct_excluding(pieces, "sequence_id").alias("piece")
    materialized = materialize(
        pieces.select(
            piece, "length", uniform(lit(seed), "doc_id", "start").alias("draw")
        )
    )
    n_partitions = get_shuffle_partitions(pieces)
    with_partition_id = materialized.withColumn(
        "lane", (col("draw") * n_partitions).cast("int")
    )
    # One row per length and partition, which bounds the size of the collect and the broadcast.
    counts = (
        with_partition_id.groupBy("length", "lane")
        .count()
        .toArrow()
        .sort_by([("length", "descending"), ("lane", "ascending")])
    )
    id_offsets = counts.append_column(
        "first_id", [lengths_to_offsets(counts["count"].to_numpy())[:-1]]
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY lane, length ORDER BY draw, xxhash64(piece))"
    )
    ranked = with_partition_id.repartitionById(n_partitions, "lane").selectExpr(
        "*", f"{row_number_expr} AS place"
    )
    with_offsets = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(id_offsets)), ["length", "lane"]
    )
    # Duplicate pieces get adjacent row numbers. A prime stride spreads them across different batches.
    return with_offsets.selectExpr(
        "piece.*", f"first_id + place * {_PRIME}L % count AS sequence_id"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the result of `bucket_pieces` as Parquet, partitioned by length. The path must not already exist."""
    sequences.write.partitionBy("length").parquet(path)
