"""Select, reorder and rename columns by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from pileon.errors import MissingColumnsError


def require_columns(
    columns: Iterable[str], required: Iterable[str], description: str
) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the column(s) {', '.join(missing)}"
        )


def filter_column_names(names: Iterable[str], pattern: str) -> list[str]:
    """Return the names that contain a match for the regular expression `pattern`."""
    return [name for name in names if re.search(pattern, name)]


def reorder_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Put the columns listed in `order` first, in that order, followed by the remaining columns."""
    columns = df.columns
    reordered = [name for name in order if name in columns] + [
        name for name in columns if name not in order
    ]
    return df if reordered == columns else df.select(*reordered)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))
