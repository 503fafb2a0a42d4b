"""Helpers for reading tables as streams and writing streams to a store."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pileon.operators.picking import get_latest_version
from pileon.schemas import TABLE_SCHEMAS
from pileon.session import scratch_scope
from pileon.sources.store import RUN_COLUMN, Store

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_STREAM_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Recursively read the Parquet files under `path` as a stream, using the declared schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(path)


def read_latest_rows(store: Store, table: str, key: str) -> DataFrame:
    """Return the latest row per `key` from a table to which each batch appends its changed rows."""
    return get_latest_version(store.read_versions(table), key, RUN_COLUMN).drop(
        RUN_COLUMN
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession, root: str) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A stream retains the configs it starts with."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if root.startswith("file:"):
        # On a local filesystem, the default manager spawns several processes for every file rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows in `df` to `apply_batch` exactly once, as a single store run.

    If `every` gives a trigger interval, such as "5 minutes", return the running query immediately. Otherwise, process
    all available data and return the terminated query. Both modes resume from the checkpoint for `name`.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        if store.finished(name, batch_id):
            # The batch is already committed to the store, but must still be computed to update the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with store.run(name, batch_id), scratch_scope(store.spark):
            apply_batch(batch)

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _STREAM_START_LOCK, _apply_state_defaults(df.sparkSession, store.root):
        query = writer.start()
    if not every:
        query.awaitTermination()
    return query
