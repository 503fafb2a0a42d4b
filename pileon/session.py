"""Spark session setup and shared scratch storage for jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pileon.errors import SettingsError
from pileon.functions.sql import observe_metrics
from pileon.sources.filesystem import FileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this configuration."""
    builder = SparkSession.builder.appName("pileon").config(
        map=SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pileon-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    if scope_folder := _scope_folder.get():
        return FileSystem(spark, scope_folder).make_new_folder(scope_folder)
    shared_folder = _get_shared_folder(spark)
    return FileSystem(spark, shared_folder).make_temporary_folder(shared_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet and read it back, so the result survives executor loss and has a known size."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(
    rows: DataFrame, /, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows` and count the rows matching each condition in the same pass."""
    rows, observation = observe_metrics(
        rows,
        **{
            name: f"count(if({condition}, 1, NULL))"
            for name, condition in conditions.items()
        },
    )
    return materialize(rows), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch data on exit. Yield a `materialize` function for results that must outlive it."""
    shared_folder = _get_shared_folder(spark)
    outer_context = copy_context()
    with FileSystem(spark, shared_folder).temporary_folder(shared_folder) as folder:
        token = _scope_folder.set(folder)
        try:
            yield lambda rows: outer_context.run(materialize, rows)
        finally:
            _scope_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks[1:]
        ]
        return [task() for task in tasks[:1]] + [future.result() for future in futures]
