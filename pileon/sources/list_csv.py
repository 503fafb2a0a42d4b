"""Read and write the manually maintained lists (accounts, tones and profiles) as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pileon.errors import MissingTableError
from pileon.operators.columns import require_columns
from pileon.schemas import TABLE_SCHEMAS, get_required_columns
from pileon.sources.filesystem import FileSystem
from pileon.sources.log_csv import READ_OPTIONS, WRITE_OPTIONS

# Abbreviated headers used in manually maintained files, mapped to their column names.
_HEADER_ALIASES = {"user": "screen_name", "name": "display_name", "list": "list_name"}


def write_list_csv(df: DataFrame, folder: str) -> None:
    """Write a list to a new folder as CSV with a header."""
    df.write.options(**WRITE_OPTIONS).csv(folder)


def read_list_csv(
    spark: SparkSession, path: str, table: str, *, line_end: str | None = None
) -> DataFrame:
    """Read the CSV file or folder at `path` as `accounts`, `tones` or `profiles`.

    Columns are matched by header and cast to their declared types; empty and unparseable cells become null. A missing
    file or required column raises an error. An account list without `line_no` is numbered in file order. The line
    separator is auto-detected unless `line_end` is set.
    """
    if not FileSystem(spark, path).exists(path):
        raise MissingTableError(f"there is no {table} list at {path}")
    options = READ_OPTIONS | ({"lineSep": line_end} if line_end else {})
    headers = spark.read.options(**options).csv(path).columns
    aliases = {
        _HEADER_ALIASES[header]: header
        for header in headers
        if header in _HEADER_ALIASES
    }
    column_exprs = {
        name: f"nullif(`{header}`, '')"
        for name, header in (aliases | dict(zip(headers, headers))).items()
    }
    column_exprs.setdefault("line_no", "monotonically_increasing_id() + 1")
    require_columns(column_exprs, get_required_columns(table), path)
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    df = spark.read.options(**options, enforceSchema=False).csv(path, string_schema)
    return df.selectExpr(
        *(
            _cast_cell(column_exprs.get(field.name, "NULL"), field)
            for field in TABLE_SCHEMAS[table]
        )
    )


def _cast_cell(cell: str, field: StructField) -> str:
    """Build a cast to the field's type. Integers are parsed as doubles first, as some tools write 100000 as `1e+05`."""
    value = (
        f"try_cast({cell} AS double)"
        if isinstance(field.dataType, IntegerType)
        else cell
    )
    return f"try_cast({value} AS {field.dataType.simpleString()}) AS {field.name}"
