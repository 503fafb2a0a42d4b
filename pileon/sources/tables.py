"""Read input tables from a landing folder that holds one Parquet file or folder, `<name>.parquet`, per table."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pileon.errors import MissingTableError
from pileon.operators.columns import require_columns
from pileon.schemas import TABLE_SCHEMAS, get_required_columns
from pileon.sources.filesystem import FileSystem


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform `df` to the declared columns, order and types of `table`. Raise if a required column is missing."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in TABLE_SCHEMAS[table]
    ]
    if df.dtypes == expected_dtypes:
        return df
    require_columns(df.columns, get_required_columns(table), table)
    actual_dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"cast({_column_value_expr(name, actual_dtypes.get(name))} AS {dtype}) AS {name}"
            for name, dtype in expected_dtypes
        )
    )


def _column_value_expr(column: str, source_type: str | None) -> str:
    """Build a column's value expression, treating a missing column as null and a `timestamp_ntz` as UTC."""
    return {None: "NULL", "timestamp_ntz": f"concat(string({column}), 'Z')"}.get(
        source_type, column
    )


class Tables:
    """A folder's tables, accessed by name. Each is listed and validated once, so a run sees a consistent snapshot."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def full_path(self, name: str) -> str:
        return FileSystem(self.spark, self._folder).full_name(self.path(name))

    def _is_local_and_as_declared(self, name: str) -> bool:
        """Return whether the table is a single local file with the declared schema.

        Such a file can skip Spark's schema inference job, which takes as long as a small query.
        """
        path = self.path(name)
        return os.path.isfile(path) and pq.read_schema(path).equals(
            to_arrow_schema(TABLE_SCHEMAS[name])
        )

    @contextmanager
    def _expecting(self, name: str) -> Iterator[None]:
        try:
            yield
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise MissingTableError(
                    f"there is no table at {self.path(name)}"
                ) from error
            raise

    def _as_landed(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = (
                self.spark.read.schema(TABLE_SCHEMAS[name])
                if self._is_local_and_as_declared(name)
                else self.spark.read
            )
            with self._expecting(name):
                self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        return conform_to_schema(self._as_landed(name), name)

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        try:
            return self[name]
        except MissingTableError:
            return None

    def is_as_declared(self, name: str) -> bool:
        """Return whether the files match the declared schema exactly, and so can be read with files pileon writes."""
        return self[name] is self._as_landed(name)

    def listed_anew(self) -> Tables:
        """Return a new instance that also sees files that arrived after the tables were first read."""
        return Tables(self.spark, self._folder)

    def files(self, name: str) -> DataFrame:
        """List the `path`, `length` and `modificationTime` of the table's current files without opening them."""
        with self._expecting(name):
            files_df = self.spark.read.load(
                self.path(name), "binaryFile", recursiveFileLookup=True
            )
        return files_df.select("path", "length", "modificationTime")

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the table's `files`."""
        options = (
            {}
            if list(paths) == [self.full_path(name)]
            else {"basePath": self.path(name)}
        )
        escaped_paths = [re.sub(r"[][\\{}*?]", r"\\\g<0>", path) for path in paths]
        return conform_to_schema(
            self.spark.read.load(escaped_paths, "parquet", **options), name
        )
