"""Compare every query expressible in SQL with its reference SQL on the shared, edge-case and empty datasets."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from pileon.queries import scoring, scoring_sql
from tests.comparing import assert_matches_sql, data_dir
from tests.conftest import LARGE_DATA_CONF
from tests.rows import write_landing_tables

pytestmark = [
    pytest.mark.filterwarnings("ignore:row count check"),
    pytest.mark.parametrize("tables", ["shared", "awkward", "empty"]),
]


def _queries_with_sql():
    for topic in (
        "scoring",
        "posting",
        "upkeep",
        "files",
        "audits",
        "replies",
        "analysis",
        "streams",
    ):
        query_module, sql_module = (
            importlib.import_module(f"pileon.queries.{name}")
            for name in (topic, f"{topic}_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    return {
        "shared": data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": write_landing_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each one leaves most cores idle.

    The edge-case dataset uses the large-data Spark config, so both lookup join strategies are covered.
    """
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)

    def run_query(query, dataset):
        return query(
            large_data_session if dataset == "awkward" else spark, folders[dataset]
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_sql(results, folders, tables, query, sql):
    assert_matches_sql(results[query, tables].result(), sql, folders[tables])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            scoring.scrape_and_score, scoring_sql.POSTS_SCORED_SINCE_MARKS, id="daily"
        ),
        pytest.param(
            scoring.initial_load_and_score,
            scoring_sql.ALL_MATURE_POSTS_SCORED,
            id="initial",
        ),
    ],
)
def test_scored_rows_match_sql_and_are_numbered_in_time_order(
    results, folders, tables, query, sql
):
    actual = results[query, tables].result()
    assert_matches_sql(actual.drop_columns("log_seq"), sql, folders[tables])
    sorted_by_seq = actual.sort_by(
        [("screen_name", "ascending"), ("log_seq", "ascending")]
    )
    sorted_by_time = actual.sort_by(
        [
            ("screen_name", "ascending"),
            ("created_at", "ascending"),
            ("status_id", "descending"),
        ]
    )
    assert sorted_by_seq["status_id"] == sorted_by_time["status_id"]
    assert len(actual["log_seq"].unique()) == actual.num_rows
    assert (actual.num_rows == 0) == (tables == "empty")
