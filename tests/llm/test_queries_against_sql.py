"""Check that corpus queries with a SQL equivalent match its results on shared, skewed and empty tables."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pileon.llm import queries, queries_sql
from tests.comparing import assert_rows, data_dir, to_tuples
from tests.conftest import LARGE_DATA_CONF, session_options
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_fuzz_texts, generate_words


def write_corpus(output_dir, texts: list[str | None]) -> str:
    """Write all texts to `documents` with three language labels (one null), and every seventh text to `benchmark`."""
    ids = pa.array(range(len(texts)), pa.int64())
    langs = [["en", "de", None][n % 3] for n in range(len(texts))]
    docs = pa.table(
        {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs, pa.string()),
        }
    )
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": ids[::7], "text": docs["text"][::7]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def make_skewed_texts() -> list[str | None]:
    """Generate texts from a small vocabulary and boilerplate phrases, plus edge cases. A third are duplicates of one text."""
    rng = random.Random(0)
    words = generate_words(40, 0, "abC1É")
    parts = [
        *words,
        ".",
        "\n",
        "#",
        *(" ".join(words[start : start + 9]) for start in range(0, 12, 4)),
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(100),
        " ".join(generate_words(2000, 1) + generate_words(201, 1)),
    ]
    return texts + [" ".join(generate_words(50, 2))] * (len(texts) // 2)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    skewed_dir, empty_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), texts)
        for texts in (make_skewed_texts(), [])
    )
    return {"shared": data_dir("sf0.01"), "skewed": skewed_dir, "empty": empty_dir}


@pytest.mark.parametrize("tables", ["shared", "skewed", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.phrase_collocations,
            queries_sql.PHRASE_COLLOCATIONS,
            id="collocations",
        ),
        pytest.param(
            queries.importance_draw, queries_sql.IMPORTANCE_DRAW, id="importance"
        ),
        pytest.param(
            queries.quality_verdicts, queries_sql.QUALITY_VERDICTS, id="quality"
        ),
    ],
)
def test_corpus_query_matches_sql(spark, folders, tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{folders[tables]}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    with session_options(spark, LARGE_DATA_CONF if tables == "skewed" else {}):
        actual = query(spark, folders[tables]).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == 0 if tables == "empty" else actual.num_rows > 100
    assert_rows(actual, to_tuples(expected))
