import math
import random
import tracemalloc
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pileon.llm import queries
from pileon.llm.frames import read_tokenizer_file
from pileon.llm.language import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from pileon.llm.lattice import Lattice, Vocabulary, long_word_likelihoods
from pileon.llm.words import get_normal_piece_ids
from tests.comparing import assert_rows, data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    generate_words,
    with_conflicting_columns,
)

# Three synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdeö", "bb": "klmnoé", "cc": "tuvwxя"}
LABELLED_SCHEMA = "text string, lang string"
VOCABULARY_FILE = "piece_bpe_32k.model"


def generate_text(lang, n_words, seed=999):
    return " ".join(generate_words(n_words, seed, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 30, seed), lang)
        for lang in ALPHABETS
        for seed in range(60)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "digits"), rows[0], rows[0]]
    return fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), texts_per_language=30
    )


def collect_predictions(spark, model, texts):
    predictions_df = (
        documents(spark, texts).sort("doc_id").select(predict_language(spark, model))
    )
    return [tuple(row[0]) for row in predictions_df.collect()]


@cache
def piece_numbers():
    pieces = get_normal_piece_ids(
        SentencePieceProcessor(model_proto=read_tokenizer_file(VOCABULARY_FILE))
    )
    multibyte_pieces = [piece.encode() for piece in pieces if piece.encode()[1:]]
    return {
        piece: i
        for i, piece in enumerate(
            [bytes([value]) for value in range(256)] + multibyte_pieces
        )
    }


def reference_forward_sums(data: bytes, log_probabilities):
    """Compute log-likelihoods with a naive forward pass, summing over all pieces that end at each byte."""
    piece_ids = piece_numbers()
    log_sums = [np.zeros(log_probabilities.shape[1])]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 64, 0), end)
            if data[start:end] in piece_ids
        ]
        log_sums.append(
            np.logaddexp.reduce(
                [
                    log_sums[i] + log_probabilities[piece_ids[data[i:end]]]
                    for i in starts
                ]
            )
        )
    return log_sums[-1]


def test_forward_backward_matches_exhaustive_segmentation():
    model_file = read_tokenizer_file(VOCABULARY_FILE)
    piece_ids = piece_numbers()
    weights = np.random.default_rng(0).uniform(-6, -1, len(piece_ids))

    def list_segmentations(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in piece_ids
        ]
        return (
            [
                [piece_ids[prefix], *rest]
                for prefix in prefixes
                for rest in list_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    words = [word.encode() for word in (" another", "the", "r", " größe", "漢")]
    lattice = Lattice(Vocabulary(model_file), words)
    log_likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word in words:
        log_likelihoods.append(
            math.log(
                sum(math.exp(weights[path].sum()) for path in list_segmentations(word))
            )
        )
        for path in list_segmentations(word):
            np.add.at(
                expected_counts,
                path,
                math.exp(weights[path].sum() - log_likelihoods[-1]),
            )
    assert lattice.log_likelihoods(weights[lattice.piece]) == pytest.approx(
        log_likelihoods
    )
    assert np.allclose(
        np.bincount(
            lattice.piece,
            lattice.edge_shares(weights[lattice.piece]),
            len(expected_counts),
        ),
        expected_counts,
    )


@pytest.mark.parametrize("length", [1, 3, 256, 257, 270, 3000])
def test_long_word_likelihood_sums_over_all_segmentations(length):
    weights = np.random.default_rng(length).uniform(-9, -1, (len(piece_numbers()), 3))
    word = "".join(
        random.Random(length).choices(
            ["a", "nother", "the", "größe", "====", "漢"], k=length
        )
    ).encode()
    actual = long_word_likelihoods(
        Vocabulary(read_tokenizer_file(VOCABULARY_FILE)), word[:length], weights, 30_000
    )
    assert actual == pytest.approx(
        reference_forward_sums(word[:length], weights), rel=1e-12
    )


def test_scores_five_megabyte_word_in_bounded_memory(model):
    vocabulary = Vocabulary(model.vocabulary_file)
    word = b"kl" * 2_500_000
    tracemalloc.start()
    likelihoods = long_word_likelihoods(
        vocabulary, word, model.log_probabilities, 2**21
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.languages[likelihoods.argmax()] == "bb" and peak_bytes < 2**27


def test_predictions_match_reference_forward_pass(spark, model):
    texts = [" ".join(generate_words(3, seed, "abklTUé")) for seed in range(60)]
    log_likelihoods = np.array(
        [
            reference_forward_sums(text.lower().encode(), model.log_probabilities)
            for text in texts
        ]
    )
    posteriors = np.exp(
        log_likelihoods.max(axis=1) - np.logaddexp.reduce(log_likelihoods, axis=1)
    )
    expected = [
        (model.languages[i], pytest.approx(prob, abs=1e-3))
        for i, prob in zip(log_likelihoods.argmax(axis=1), posteriors)
    ]
    assert collect_predictions(spark, model, texts) == expected


def test_fits_six_hundred_languages_and_breaks_ties_by_language_order(spark):
    rows = [(" ".join(generate_words(40, seed)), f"l{seed:03d}") for seed in range(600)]
    large_model = fit_language_model(
        spark.createDataFrame([*rows, (rows[599][0], "twin")], LABELLED_SCHEMA),
        iterations=1,
    )
    texts = [text for text, _ in rows[19::20]] + [f" {rows[7][0]}" * 500]
    assert len(large_model.languages) == 601
    assert [lang for lang, _ in collect_predictions(spark, large_model, texts)] == [
        lang for _, lang in [*rows[19::20], rows[7]]
    ]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    corrupted_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    docs = read_test_table(spark, "documents", "sf0.001").selectExpr(
        "doc_id", "text", corrupted_lang_expr
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = queries.document_languages(spark, data_dir("sf0.001")).collect()
    assert_rows(queries.document_languages(spark, str(tmp_path)), expected)


def test_held_out_accuracy_on_test_corpus(spark):
    predictions_df = queries.document_languages(spark, data_dir("sf0.01")).join(
        read_test_table(spark, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").collect()
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) / len(held_out) > 0.97


@pytest.mark.parametrize("distinct", [3, 60])
def test_duplicates_and_null_texts_do_not_shrink_training_sample(spark, distinct):
    rows = [
        (generate_text(lang, 30, seed), lang)
        for lang in ALPHABETS
        for seed in range(distinct)
    ]
    skewed_rows = rows + [rows[0], (None, "bb")] * 5000
    base_model, skewed_model = (
        fit_language_model(
            spark.createDataFrame(r, LABELLED_SCHEMA), texts_per_language=30
        )
        for r in (rows, skewed_rows)
    )
    assert skewed_model.languages == list(ALPHABETS)
    assert np.allclose(skewed_model.log_probabilities, base_model.log_probabilities)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(ALPHABETS)
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, collect_predictions(spark, model, EDGE_CASE_TEXTS)
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in ALPHABETS and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_prediction_uses_full_text_and_score_is_language_proportion(spark, model):
    texts = [
        f"{generate_text('aa', 20_000)} {generate_text('bb', 60_000)}",
        "ab" * 5000,
    ]
    assert collect_predictions(spark, model, texts) == [
        ("bb", pytest.approx(0.75, abs=0.1)),
        ("aa", pytest.approx(1)),
    ]


def test_filter_keeps_only_monolingual_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_text(lang, 200) for lang in ALPHABETS)
    docs = with_conflicting_columns(
        documents(spark, [generate_text("cc", 3), None, "42", mixed_text]),
        "score",
        "lang",
    )
    assert (
        filter_by_language_score(docs, model, 0.7).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    assert collect_predictions(
        spark, fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA)), ["word"]
    ) == [("und", 0)]
    assert collect_predictions(spark, model, []) == []
