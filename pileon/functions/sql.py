"""Helpers for converting Python values to SQL and applying SQL expressions to DataFrames."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr


def literal(value: str | int | float | datetime) -> str:
    """Render `value` as an SQL literal. Strings are escaped, floats become doubles and datetimes keep their instant."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ'{value.astimezone(UTC).isoformat()}'"
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for `agg`, which does not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def assign(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input DataFrame's values."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that computes `aggregates` during the write, without an extra job."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(expr(f"{value} AS {name}") for name, value in aggregates.items()),
        ),
        observation,
    )
