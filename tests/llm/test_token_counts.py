import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pileon.llm import queries
from pileon.llm.frames import read_tokenizer_file
from pileon.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    tokens_in_prefix,
    total_tokens,
    with_prefix_counts,
)
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_fuzz_texts,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def count():
    model = SentencePieceProcessor(
        model_proto=read_tokenizer_file("piece_bpe_32k.model")
    )
    return lambda text: len(model.encode(text or ""))


def test_prefix_counts_match_encoding_each_prefix_separately(count):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_fuzz_texts(1500),
        "".join(generate_words(100, 0, "etaoinsh")),
    ]
    actual = PrefixCounter(read_tokenizer_file("piece_bpe_32k.model"))(
        pa.array(texts)
    ).to_pylist()
    assert actual == [
        [count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]


def test_tokens_in_prefix_and_longest_prefix_within_budget(spark, count):
    texts = [*EDGE_CASE_TEXTS, *["an international understanding of it"] * 2]
    counts_df = with_prefix_counts(
        with_conflicting_columns(documents(spark, texts), "prefix_tokens")
    )
    result_df = counts_df.select(
        "doc_id",
        tokens_in_prefix("prefix_tokens", 12),
        longest_prefix_within("prefix_tokens", 2),
    )
    max_prefix_lengths = [
        max(end for end in range(len(t) + 1) if count(t[:end]) <= 2)
        for t in (text or "" for text in texts)
    ]
    assert_rows(
        result_df,
        [
            (doc_id, count((text or "")[:12]), max_prefix_lengths[doc_id])
            for doc_id, text in enumerate(texts)
        ],
    )
    assert count(texts[-1][:12]) > 2 and max_prefix_lengths[-1] == len(
        "an international"
    )


def test_very_long_texts_with_and_without_spaces(spark, count):
    texts = [" ".join(generate_words(100_000, 1)), "ab" * 50_000]
    counts_df = with_prefix_counts(documents(spark, texts)).select(
        "doc_id", total_tokens("prefix_tokens")
    )
    assert_rows(counts_df, [(doc_id, count(text)) for doc_id, text in enumerate(texts)])
    assert with_prefix_counts(documents(spark, [])).collect() == []


def test_token_counts_query_matches_sentencepiece(spark, count):
    rows = read_test_table(spark, "documents").collect()
    expected = [
        (row.doc_id, len(row.text.encode()), count(row.text), count(row.text) > 4096)
        for row in rows
    ]
    assert_rows(
        queries.token_counts(spark, data_dir("sf0.01")).drop("fitting_chars"), expected
    )
