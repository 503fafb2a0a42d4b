"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from pileon.errors import SettingsError
from pileon.session import scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Reference count: a session appears once per active `_shuffle_cleanup_enabled` context that relies on the setting.
_cleanup_sessions: list[SparkSession] = []
_cleanup_lock = threading.Lock()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def readable(text: Column | str) -> Column:
    """Sanitize text so Python can decode it: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def struct_excluding(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into a struct to avoid collisions with an operator's temporary columns."""
    return struct(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(*excluded_cols).columns)
    )


def uniform(*values: Column | str) -> Column:
    """Hash `values` to a deterministic number in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / 2.0**53


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session already has a limit, such as the one set by `build_session`.

    A task holds several off-heap copies of a batch, and Spark's default is 64 MB. The setting must remain in place
    because Spark reads it only at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last such context exits, unless it is explicitly configured."""
    with _cleanup_lock:
        owns_setting = (
            spark in _cleanup_sessions
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_setting:
            _cleanup_sessions.append(spark)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_setting:
                _cleanup_sessions.remove(spark)
            if owns_setting and spark not in _cleanup_sessions:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that also deletes each step's shuffle files as soon as its table is written."""
    limit_arrow_batch_size(spark)
    with _shuffle_cleanup_enabled(spark), scratch_scope(spark) as persist_result:
        yield persist_result


def release_unused_memory() -> None:
    """Return a worker's freed memory to the OS. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks."""
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> object:
        cache = broadcast.value
        if "built" not in cache:
            # Free objects that this worker built for earlier jobs first.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def read_tokenizer_file(name: str) -> bytes:
    """Read a vocabulary file, given an absolute path or a name relative to TOKENIZER_DIR."""
    if not Path(name).is_absolute() and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or give its absolute path"
        )
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
