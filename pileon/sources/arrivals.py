"""Incremental file ingestion for batch jobs, using a checkpoint to detect new files in a landing table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from pileon.functions.sql import observe_metrics
from pileon.sources.store import Store
from pileon.sources.tables import Tables


class IncrementalBatch(NamedTuple):
    """Rows from new files (`new`) and the full table (`whole`), which covers at least every checkpointed file.

    `new` is None on the first run, or if no files have arrived since the previous run.
    """

    new: DataFrame | None
    whole: DataFrame


def ingest_new_files(
    tables: Tables, table: str, store: Store, checkpoint: str
) -> IncrementalBatch:
    """Record the new files of `table` in the stored `checkpoint` table, as part of the run that processes them.

    If that run fails, the files are picked up again. Files are identified by path, size and modification time, so
    rewritten files are reprocessed, and detection does not depend on arrival order or row contents.
    """
    files_df = tables.files(table)
    if not store.has(checkpoint):
        store.append(checkpoint, files_df)
        return IncrementalBatch(None, tables.listed_anew()[table])
    new_files_df, observation = observe_metrics(
        files_df.join(store.read(checkpoint), files_df.columns, "left_anti"),
        n="count(*)",
    )
    new_files_df = store.append(checkpoint, new_files_df)
    # Collecting is safe here because Spark keeps input file paths on the driver anyway.
    new_rows_df = (
        tables.read_files(table, [file.path for file in new_files_df.collect()])
        if observation.get["n"]
        else None
    )
    return IncrementalBatch(new_rows_df, tables.listed_anew()[table])
