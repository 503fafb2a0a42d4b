"""Queries that apply the corpus operators to whole tables, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from pileon.llm.collocations import CollocationFinder
from pileon.llm.importance import ImportanceSampler
from pileon.llm.language import fit_language_model, predict_language
from pileon.llm.mixing import Mixer, assign_cyclic_weights
from pileon.llm.near_duplicates import NearDuplicateDetector
from pileon.llm.neighbours import VectorIndex
from pileon.llm.packing import bucket_pieces, split_into_pieces
from pileon.llm.quality import QualityRules
from pileon.llm.repeats import deduplicated_bytes, with_repeats
from pileon.llm.token_counts import (
    longest_prefix_within,
    total_tokens,
    with_prefix_counts,
)
from pileon.llm.url_filter import classify_urls
from pileon.llm.url_rules import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
_N_BYTES = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by the class's minimum doc_id."""
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each vector whose vec_id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(embeddings.where("vec_id % 50 = 0"), 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels so that accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    prediction = predict_language(spark, fit_language_model(docs.where("NOT held_out")))
    return docs.withColumn("guess", prediction).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's spans that repeat at least 100 bytes of earlier text, and hash the remaining text."""
    docs_with_repeats = with_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs_with_repeats.withColumn(
        "kept_sha256", sha2(deduplicated_bytes("text", col("repeats")), 256)
    ).selectExpr(
        "doc_id",
        _N_BYTES,
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(repeats)) AS n_spans",
        "kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"))
    with_checksums = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return bucket_pieces(with_checksums).selectExpr("*", "0L AS offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return Mixer().plan(docs, assign_cyclic_weights(docs)).summary()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a model trained on the URLs they match."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 4096
) -> DataFrame:
    """Return each document's token count, whether it exceeds `max_tokens`, and how many characters fit the limit."""
    docs_with_counts = with_prefix_counts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs_with_counts.select(
        "doc_id",
        expr(_N_BYTES),
        total_tokens("prefix_tokens").alias("n_tokens"),
        (total_tokens("prefix_tokens") > max_tokens).alias("over_limit"),
        longest_prefix_within("prefix_tokens", max_tokens).alias("fitting_chars"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 strongest collocations of two to four words for each language."""
    return CollocationFinder().strongest(read_table(spark, data_dir, "documents"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank the 5% that are sampled."""
    return ImportanceSampler().draw(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs_with_quality = QualityRules().with_verdicts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return docs_with_quality.select("doc_id", "quality.*").select(
        "doc_id", *base_cols, "kept", "failed_rule", "repeat_chars", "longest_repeat"
    )
