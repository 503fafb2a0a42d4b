from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import data_dir
from tests.llm.corpora import read_test_table, generate_words, with_conflicting_columns

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [" ".join(generate_words(200, seed)) for seed in range(30)]
    unique_suffix = "|".join(generate_words(100, 99))
    texts = [
        *clean_texts,
        None,
        "1 2 3",
        clean_texts[0],
        f"{clean_texts[1]} and more",
        clean_texts[2][:400] + f"|{unique_suffix}",
    ]
    rows = [
        (doc_id, text, "xx", [None, "a", "b"][doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame([*rows, rows[5]], CORPUS_SCHEMA)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == spark.createDataFrame([], CORPUS_SCHEMA).dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.sort("doc_id").collect()
    assert [row.doc_id for row in outputs["language_id"]] == sorted(
        [*range(30), 5, 32, 33, 34]
    )
    assert [row.doc_id for row in outputs["near_dedup"]] == [*range(30), 34]
    assert outputs["suffix_dedup"] == [
        *rows[:30],
        (34, f"|{unique_suffix}", "xx", "a", len(unique_suffix) + 1),
    ]
    assert set(outputs["mix_sources"]) <= set(outputs["suffix_dedup"])
    source_counts = Counter(row.source for row in outputs["mix_sources"])
    assert source_counts["a"] > source_counts["b"] > source_counts[None] > 0
    assert [row.doc_id for row in outputs["packing"] if row.start == 0] == [
        row.doc_id for row in outputs["mix_sources"]
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", {1: 1, 2: 1, 3: 2, None: 1}),
        ("near_dedup", {1: 1, 2: 1, 3: 1, 4: 1, None: 1}),
        ("suffix_dedup", {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, None: 1}),
        ("mix_sources", {1: 1, 2: 3, 3: 6, None: 3}),
        ("packing", {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, None: 1}),
    ],
)
def test_each_stage_handles_nulls_duplicates_long_text_and_conflicting_columns(
    spark, name, kept
):
    long_text, unlabelled_text, duplicate_text, null_id_text = (
        " ".join(generate_words(size, size)) for size in (200_000, 50, 51, 52)
    )
    texts = [
        (1, long_text),
        (2, unlabelled_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, None),
        (5, ""),
        (None, null_id_text),
    ]
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 2 else "xx",
            "a" if doc_id == 1 else None,
            None,
        )
        for doc_id, text in texts
    ]
    docs = spark.createDataFrame(rows, CORPUS_SCHEMA).selectExpr(
        "* EXCEPT (n_chars)", "bigint(length(text)) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "n_texts", "digest", "repeats", "size", "shard", "length", "sequence_id"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
    if name == "packing":
        result = [row for row in result if row.start == 0]
    else:
        assert set(result) <= set(docs.collect())
    assert Counter(row.doc_id for row in result) == kept


def test_unlabelled_corpus_skips_language_filter_and_logs_reason(spark, caplog):
    docs = read_test_table(spark, "documents", "sf0.001").selectExpr(
        "* EXCEPT (lang)", "string(NULL) AS lang"
    )
    assert corpus_pipeline.identify_languages(spark, docs, "").count() == docs.count()
    assert "No language was learned" in caplog.text


def test_pipeline_packs_test_corpus_end_to_end(spark):
    sequences = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert (
        sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
        and len(sequences) > 500
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    read_test_table(spark, "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
