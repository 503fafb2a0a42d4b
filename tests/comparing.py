"""Compare Spark results with DuckDB results or with expected rows computed in plain Python."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa

from pileon.schemas import TABLE_SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors cannot change the row order."""
    non_floats = [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    return (
        [isinstance(value, float) for value in row],
        non_floats,
        [f"{v + 0:.6e}" for v in row if isinstance(v, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(result, expected: list[tuple]) -> None:
    """Assert that a DataFrame or Arrow table contains exactly the expected rows, in any order."""
    actual = to_tuples(result if isinstance(result, pa.Table) else result.toArrow())
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result, sql: str, input_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB result of `sql`."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, input_dir)
    actual_schema, expected_schema = (
        [(f.name, str(f.type).partition("[")[0]) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, wanted {expected_schema}"
    assert_rows(actual, to_tuples(expected))
