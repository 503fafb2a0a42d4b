"""Preprocessing pipeline that turns raw documents into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns, regardless of name. Texts are never truncated, and every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pileon.llm.frames import workspace
from pileon.llm.language import fit_language_model, filter_by_language_score
from pileon.llm.mixing import Mixer, assign_cyclic_weights
from pileon.llm.near_duplicates import NearDuplicateDetector
from pileon.llm.packing import bucket_pieces, split_into_pieces
from pileon.llm.queries import read_table
from pileon.llm.repeats import remove_repeats


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no known language makes up more than half of the text.

    Null and empty texts are dropped. Rows with a null `lang` are scored normally, and duplicate rows get the same
    result. If no labelled row contains a letter, the model cannot be trained: all rows are kept and a warning is logged.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster, null doc_ids sort last, and identical rows are reduced to one.
    """
    return NearDuplicateDetector().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence, and recompute `n_chars`.

    Occurrences are ordered by doc_id, nulls last. Documents that become empty are dropped, while texts that were
    already null or empty are kept. Duplicate rows are treated as one document and get the same edits.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2 and 1. A document appears up to three times and keeps its doc_id.

    The null source sorts last, texts without words are never sampled, and duplicate rows count separately. Sampling
    is ordered by row hash, so reruns are deterministic.
    """
    return Mixer().plan(docs, assign_cyclic_weights(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence, with its token ids. Sequence lengths are powers of two up to 2048.

    A null or empty text becomes one EOS token, duplicate rows are packed separately, and only `doc_id` and `text` are read.
    """
    return bucket_pieces(split_into_pieces(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint_result:
        for _, stage in STAGES[:-1]:
            with workspace(spark) as checkpoint:
                docs = checkpoint(stage(spark, docs, sf_dir))
        return checkpoint_result(STAGES[-1][1](spark, docs, sf_dir))
