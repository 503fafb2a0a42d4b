"""Split CSV text into records and cells, and parse the cells into typed values.

Spark's CSV reader maps columns by position, pads short records and provides no record numbers. Column order varies
across logs from other installations, so they are parsed with regular expressions instead, still inside the JVM.
"""

from pileon.functions.sql import literal

_CELL = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\z)({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_SHORT_RECORD_BYTES = 100
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?"


def is_small_file(n_bytes: str, n_records: int) -> str:
    """Check whether a file of `n_bytes` is too small to benefit from `split_into_chunks`."""
    return f"({n_bytes} <= {n_records * _SHORT_RECORD_BYTES})"


def split_into_chunks(text: str, n_records: int) -> str:
    """Split CSV text into chunks of up to `n_records` records. Empty text produces a single empty chunk."""
    chunk_pattern = literal(f"(?:{_RECORD}){{1,{n_records}}}+")
    return f"if({text} = '', array(''), regexp_extract_all({text}, {chunk_pattern}, 0))"


def records(text: str) -> str:
    """Split CSV text into records on LF or CRLF, except inside quotes."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 1)"


def parse_cells(record: str) -> str:
    """Split a record into cells, stripping enclosing quotes and unescaping doubled quotes."""
    raw_cells = (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({_CELL})')}, 1)"
    )
    unquoted = """if(startswith(cell, '"'), regexp_replace(substr(cell, 2), '"("?)', '$1'), cell)"""
    return f"transform({raw_cells}, cell -> {unquoted})"


def header(text: str) -> str:
    """Return the cells of the first record."""
    return parse_cells(f"regexp_extract({text}, {literal(_RECORD)}, 1)")


def _if_matches(cell: str, pattern: str, value: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"if({cell} RLIKE {anchored_pattern}, {value}, NULL)"


def as_count(cell: str) -> str:
    """Parse a decimal number and truncate it toward zero. Return 0 if it is empty, malformed or overflows an int."""
    return f"coalesce({_if_matches(cell, f' *{_NUMBER} *', f'try_cast(try_cast({cell} AS double) AS int)')}, 0)"


def as_ratio(cell: str) -> str:
    """Parse a decimal number, `Inf` or `-Inf` as a double. Return 0 for anything else, including `NaN`."""
    return f"coalesce({_if_matches(cell, f' *(?:{_NUMBER}|-?Inf) *', f'try_cast({cell} AS double)')}, 0D)"


def as_time(cell: str) -> str:
    """Parse a second-precision UTC timestamp with a `T` or space separator. Return null for anything else."""
    return _if_matches(
        cell, _TIME, f"try_cast(concat(left({cell}, 19), 'Z') AS timestamp_ltz)"
    )


def as_id(cell: str) -> str:
    """Strip the leading `x` that prevents spreadsheets from converting an id to a float."""
    return f"if(startswith({cell}, 'x'), substr({cell}, 2), {cell})"
