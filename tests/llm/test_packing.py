import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pileon.errors import SettingsError
from pileon.llm import queries
from pileon.llm.byte_bpe import ByteLevelEncoder
from pileon.llm.frames import read_tokenizer_file
from pileon.llm.packing import bucket_pieces, split_into_pieces, write_buckets
from pileon.llm.words import WordCache
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_fuzz_texts,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_per_word_encoding_matches_full_text_encoding(encode):
    texts = [*EDGE_CASE_TEXTS[1:], *generate_fuzz_texts(5000)]
    token_ids, offsets = ByteLevelEncoder(read_tokenizer_file("byte_bpe_50k.json"))(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


def test_word_cache_returns_correct_values_at_capacity():
    cache = WordCache(
        lambda words: (
            np.frombuffer(b"".join(words), np.uint8),
            np.array([*map(len, words)], int),
        ),
        200,
    )
    for seed in range(20):
        words = [word.encode() for word in generate_words(3, seed % 7, "ab")]
        assert cache(pa.array(words))[0].tobytes() == b"".join(words)


def test_written_buckets_round_trip_all_token_ids(spark, encode, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(60_000, 1))]
    write_buckets(
        bucket_pieces(split_into_pieces(documents(spark, texts), longest=64)),
        f"{tmp_path}/buckets",
    )
    reconstructed_ids = [[] for _ in texts]
    for piece in spark.read.parquet(f"{tmp_path}/buckets").sort("start").collect():
        assert (
            piece.start == len(reconstructed_ids[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        assert piece.length == min(
            64, 2 ** ((piece.doc_tokens - piece.start).bit_length() - 1)
        )
        reconstructed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed_ids == [[*encode(text), 1] for text in texts]


def test_packed_layout_on_test_corpus(spark, encode):
    token_ids = {
        row.doc_id: np.array([*encode(row.text), 1], "<u4")
        for row in read_test_table(spark, "documents").collect()
    }
    pieces = (
        queries.packed_pieces(spark, data_dir("sf0.01")).sort("sequence_id").collect()
    )
    assert [piece.sequence_id for piece in pieces] == list(range(len(pieces)))
    assert [piece.length for piece in pieces] == sorted(
        (piece.length for piece in pieces), reverse=True
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_duplicate_rows_and_null_ids_get_unique_sequence_ids(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], DOCUMENTS_SCHEMA
    ).selectExpr("*", "0 AS length")
    packed_df = bucket_pieces(split_into_pieces(docs)).select(
        "doc_id", "length", "sequence_id"
    )
    assert_rows(packed_df, [(1, 2, 0), (1, 2, 1), (None, 1, 2)])
    assert bucket_pieces(split_into_pieces(documents(spark, []))).collect() == []


def test_bucketing_handles_conflicting_column_names(spark):
    pieces_df = split_into_pieces(documents(spark, ["a", None]))
    pieces_df = with_conflicting_columns(
        pieces_df, "piece", "draw", "lane", "place", "first_id", "sequence_id"
    )
    expected = [(*row[:-1], row.doc_id) for row in pieces_df.collect()]
    assert_rows(bucket_pieces(pieces_df), expected)


def test_rejects_tokenizer_with_unsupported_pre_tokenization(spark):
    with pytest.raises(SettingsError):
        split_into_pieces(documents(spark, []), "word_bpe_49k.json")
