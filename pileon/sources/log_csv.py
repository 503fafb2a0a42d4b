"""Read and write the CSV format used to exchange logs between installations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pileon.functions import csv_text
from pileon.functions.sql import literal
from pileon.functions.times import format_iso_time
from pileon.operators.joins import join_lookup
from pileon.schemas import LOG_COLUMNS, SCORE_LOG

RECORDS_PER_PIECE = 2000

_ID_COLUMNS = ("user_id", "status_id")

COLUMN_HEADERS = {
    name: "user" if name == "screen_name" else name for name in LOG_COLUMNS
}
REQUIRED_HEADERS = [header for header in COLUMN_HEADERS.values() if header != "log_seq"]
CSV_SCHEMA = StructType(
    [StructField(header, StringType()) for header in COLUMN_HEADERS.values()]
)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = _DIALECT | {"emptyValue": "", "lineSep": "\n"}
READ_OPTIONS = _DIALECT | {"multiLine": True}
EXPORT_READ_OPTIONS = READ_OPTIONS | {
    "format": "csv",
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def _names(headers: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, headers))})"


def missing_headers_expr(
    header_expr: str, required: Sequence[str] = tuple(REQUIRED_HEADERS)
) -> str:
    """Build an expression for the headers missing from the array `header_expr`, in the order of `required`."""
    return f"array_except({_names(required)}, {header_expr})"


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's first line against the required headers, without parsing its records."""
    first_line_pattern = literal(r"\A[^\r\n]*")
    quoted_pattern = literal(r'(?s)\A"(.*)"\z')
    required_expr = _names(REQUIRED_HEADERS)
    names_expr = f"transform(split(line, ','), name -> regexp_replace(name, {quoted_pattern}, '$1'))"
    return (
        files_df.selectExpr(
            "file_path", f"regexp_extract(csv_text, {first_line_pattern}, 0) AS line"
        )
        .selectExpr("file_path", f"if(line = '', array(), {names_expr}) AS names")
        .selectExpr(
            "file_path",
            "size(names) AS n_columns",
            f"array_join({missing_headers_expr('names')}, ',') AS missing_columns",
            f"array_join(array_except(names, {required_expr}), ',') AS extra_columns",
            f"size({missing_headers_expr('names')}) = 0 AS is_valid",
            f"slice(names, 1, {len(REQUIRED_HEADERS)}) = {required_expr} AS in_order",
        )
    )


def parse_csv_files(files_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Parse each file's `csv_text` into `records`, dropping those whose cell count differs from the header's.

    Returns one row per file chunk (`piece_no`). Only record boundary detection is sequential; chunks of large files are
    then repartitioned across tasks, while small files are not shuffled. `places` holds the index of each of `headers`,
    `missing` lists the absent ones, and `n_misshapen` counts the malformed records dropped. A file with a missing
    header yields no records.
    """
    other_columns = [name for name in files_df.columns if name != "csv_text"]
    body_expr = "if(size(missing) = 0, csv_text, '')"
    lines_expr = f"slice({csv_text.records('piece')}, if(piece_no = 0, 2, 1), octet_length(piece))"
    indices_expr = f"transform({_names(headers)}, heading -> int(array_position(header, heading)) - 1) AS places"
    size_expr = "n_bytes" if "n_bytes" in other_columns else "octet_length(csv_text)"
    is_small = csv_text.is_small_file(size_expr, RECORDS_PER_PIECE)

    def explode_chunks(df: DataFrame, chunks_expr: str) -> DataFrame:
        return (
            df.selectExpr("*", f"{csv_text.header('csv_text')} AS header")
            .selectExpr(
                "*",
                f"{missing_headers_expr('header', headers)} AS missing",
                indices_expr,
                "size(header) AS width",
            )
            .selectExpr(
                *other_columns,
                "missing",
                "places",
                "width",
                f"posexplode({chunks_expr}) AS (piece_no, piece)",
            )
        )

    chunks_df = explode_chunks(
        files_df.where(f"NOT {is_small}"),
        csv_text.split_into_chunks(body_expr, RECORDS_PER_PIECE),
    )
    return (
        explode_chunks(files_df.where(is_small), f"array({body_expr})")
        .unionByName(chunks_df.repartition("file_path", "piece_no"))
        .selectExpr(
            "*",
            f"transform({lines_expr}, line -> {csv_text.parse_cells('line')}) AS body",
        )
        .selectExpr("*", "filter(body, record -> size(record) = width) AS records")
        .selectExpr(
            *other_columns,
            "piece_no",
            "missing",
            "places",
            "records",
            "size(records) AS n_records",
            "size(body) - size(records) AS n_misshapen",
        )
    )


def explode_records(parsed_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Explode `parse_csv_files` output to one row per record, with a string column for each of the same `headers`."""
    # An inner explode would make the optimizer parse each chunk again just to check whether it has any records.
    records_df = parsed_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (record_index, record)"
    )
    return records_df.where("record_index IS NOT NULL").selectExpr(
        "*",
        *(
            f"record[places[{index}]] AS `{header}`"
            for index, header in enumerate(headers)
        ),
    )


def _parse_cell(field: StructField) -> str:
    cell = f"`{COLUMN_HEADERS[field.name]}`"
    if field.name in _ID_COLUMNS:
        return csv_text.as_id(cell)
    if field.name == "text":
        return f"nullif({cell}, '')"
    parsers = {
        IntegerType: csv_text.as_count,
        DoubleType: csv_text.as_ratio,
        TimestampType: csv_text.as_time,
    }
    return parsers.get(type(field.dataType), str)(cell)


def cast_records(parsed_df: DataFrame) -> DataFrame:
    """Cast records parsed with `REQUIRED_HEADERS` to the log's types. IDs stay strings, as spreadsheets mangle some."""
    cast_exprs = (
        f"{_parse_cell(field)} AS {field.name}"
        for field in SCORE_LOG
        if field.name != "log_seq"
    )
    offset_expr = "sum(n_records) OVER (PARTITION BY file_path ORDER BY piece_no) - n_records AS n_earlier"
    offsets_df = parsed_df.selectExpr("file_path", "piece_no", offset_expr).where(
        "piece_no > 0"
    )
    joined_df = join_lookup(
        parsed_df, offsets_df, ["file_path", "piece_no"], "left", spread_by="piece_no"
    )
    record_no_expr = "coalesce(n_earlier, 0) + record_index + 1 AS record_no"
    return explode_records(joined_df, REQUIRED_HEADERS).selectExpr(
        "file_path", record_no_expr, *cast_exprs
    )


def import_problems(parsed_df: DataFrame) -> DataFrame:
    """Return the files that were skipped for missing columns or that contain records with the wrong cell count."""
    return (
        parsed_df.where("size(missing) > 0 OR n_misshapen > 0")
        .groupBy("file_path", expr("array_join(missing, ',') AS missing_columns"))
        .agg(expr("sum(n_misshapen) AS n_misshapen"))
    )


def _format_cell(field: StructField) -> str:
    if field.name in _ID_COLUMNS:
        return f"concat('x', {field.name})"
    if isinstance(field.dataType, TimestampType):
        return format_iso_time(field.name)
    if isinstance(field.dataType, DoubleType):
        return f"replace(string({field.name}), 'Infinity', 'Inf')"
    return field.name


def write_log_csv(log_df: DataFrame, folder: str) -> None:
    """Write the log to a new folder as CSV, one file per task, each with a header."""
    csv_df = log_df.selectExpr(
        *(
            f"{_format_cell(field)} AS `{COLUMN_HEADERS[field.name]}`"
            for field in SCORE_LOG
        )
    )
    csv_df.write.options(**WRITE_OPTIONS).csv(folder)


def parse_export(csv_df: DataFrame) -> DataFrame:
    """Map an export to the log's column names. Numbers are cast, empty cells become null, and the rest is unchanged."""

    def value_expr(field: StructField) -> str:
        cell = f"nullif(`{COLUMN_HEADERS[field.name]}`, '')"
        keep_as_string = field.name in _ID_COLUMNS or isinstance(
            field.dataType, TimestampType
        )
        return (
            cell
            if keep_as_string
            else f"cast({cell} AS {field.dataType.simpleString()})"
        )

    return csv_df.selectExpr(
        *(f"{value_expr(field)} AS {field.name}" for field in SCORE_LOG)
    )
