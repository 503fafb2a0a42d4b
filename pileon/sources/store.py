"""Transactional storage for the tables the bot persists between runs: plain Parquet, versioned by run number.

    <root>/<table>/_run=<number>-.../   immutable data files written by one run
    <root>/_runs/<number>.json          the run's commit marker, written last

A table consists of the rows from all committed runs since it was last overwritten. Therefore:

* runs are atomic across tables: an interrupted run changes nothing, and a committed run applies all its changes;
* a backup is a run number, and restoring it rolls back the later runs;
* a commit marker also records its job's progress, so repeating a committed run is a no-op.

Rows are never updated in place. A job appends new versions and merges them on read with `max_by` or `sum`.
Nothing is ever deleted: `expired_folders` lists what an operator may clean up. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pileon.errors import MissingTableError, StoreConflictError
from pileon.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

RUN_COLUMN = "_run"
"""The version column added by `Store.read_versions`, used to order rows by when they were written."""

_SUCCESS_FILE_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass
class _CommitMarker:
    """A run's table writes, its metadata, and the backup it restored, if any."""

    outputs: list[dict] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    restored: dict | None = None


def _backup_includes_table(backup: dict | None, name: str) -> bool:
    return backup is not None and any(
        fnmatchcase(name, pattern) for pattern in backup["covers"]
    )


class Store:
    """Named tables under one root folder. Changes must be made inside `with store.run():`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, str(root))
        self.root = self._files.full_name(str(root))
        self._finished: list[_CommitMarker] = []
        self._running: _CommitMarker | None = None
        self.refresh()

    @property
    def last_run(self) -> int:
        """The number of the latest committed run. Runs are numbered consecutively from 1."""
        return len(self._finished)

    @property
    def _next_marker(self) -> str:
        return f"{self.root}/_runs/{self.last_run + 1:012d}.json"

    @property
    def _this_run(self) -> _CommitMarker:
        if self._running is None:
            raise RuntimeError("a store can be changed only inside `with store.run():`")
        return self._running

    def refresh(self) -> None:
        """Load any runs committed since the last refresh."""
        while self._files.exists(self._next_marker):
            self._finished.append(
                _CommitMarker(**json.loads(self._files.read_text(self._next_marker)))
            )

    @contextmanager
    def run(
        self, job: str | None = None, position: str | int | None = None
    ) -> Iterator[None]:
        """Commit all writes in the block atomically, and record that `job` has reached `position`.

        A nested run commits as part of the enclosing run.
        """
        outer_marker = self._running
        self._running = marker = outer_marker or _CommitMarker()
        try:
            yield
            if job:
                self.note(job, position)
            if outer_marker is None:
                self._files.publish_text(self._next_marker, json.dumps(vars(marker)))
                self._finished.append(marker)
        finally:
            self._running = outer_marker
            if outer_marker is None:
                self.refresh()

    def _runs_that_count(self, name: str) -> Iterator[_CommitMarker]:
        """Yield the runs visible to a table or metadata key, newest first, skipping those rolled back by a restore."""
        markers = [*self._finished, self._running or _CommitMarker()]
        run_number = len(markers)
        while run_number:
            yield (marker := markers[run_number - 1])
            run_number = (
                marker.restored["run"]
                if _backup_includes_table(marker.restored, name)
                else run_number - 1
            )

    def note(self, name: str, value: Any) -> None:
        """Record a small JSON-serializable value in this run's metadata for later runs to read."""
        self._this_run.notes[name] = value

    def notes(self, name: str) -> Iterator[Any]:
        """Return all metadata values recorded under `name`, newest first."""
        return (
            marker.notes[name]
            for marker in self._runs_that_count(name)
            if name in marker.notes
        )

    def finished(self, job: str, position: str | int) -> bool:
        """Return whether `job` has reached or passed `position` (a run timestamp or batch ID)."""
        last_position = next(self.notes(job), None)
        if is_done := last_position is not None and position <= last_position:
            logger.info(
                "Skipping %s for %s: it has finished up to %s.",
                job,
                position,
                last_position,
            )
        return is_done

    def _outputs(self, name: str) -> list[dict]:
        """Return the writes to a table since it was last overwritten or dropped, newest first."""
        outputs = []
        for marker in self._runs_that_count(name):
            for output in (
                output for output in marker.outputs[::-1] if output["table"] == name
            ):
                outputs += [output] if output["schema"] else []
                if not output["appends"]:
                    return outputs
        return outputs

    def has(self, name: str) -> bool:
        return bool(self._outputs(name))

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return [
            folder
            for output in reversed(self._outputs(name))
            for folder in output["folders"]
        ]

    def _schema(self, name: str) -> StructType:
        """Return the merged schema of the table's writes. Columns missing from a write are read as null."""
        if not (outputs := self._outputs(name)):
            raise MissingTableError(f"the store at {self.root} has no table {name}")
        columns = {
            column["name"]: column
            for output in reversed(outputs)
            for column in output["schema"]["fields"]
        }
        return StructType.fromJson({"fields": list(columns.values())})

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        schema = self._schema(name)
        options = {"format": "parquet"} | self._outputs(name)[0]["options"]
        df = self.spark.read.load(self.folders(name), schema=schema, **options)
        return df.drop(RUN_COLUMN) if "basePath" in options else df

    def read_versions(self, name: str) -> DataFrame:
        """Like `read`, but include `RUN_COLUMN`. All rows must have been written by `append` or `replace`."""
        schema = self._schema(name).add(RUN_COLUMN, "string")
        folders = self.folders(name)
        return self.spark.read.load(
            folders,
            "parquet",
            schema,
            **({"basePath": self._home(name)} if folders else {}),
        )

    def _home(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return an output path for the next run. A random suffix avoids collisions with failed attempts."""
        write_index = len(self._running.outputs) if self._running else 0
        return f"{self._home(name)}/{RUN_COLUMN}={self.last_run + 1:012d}-{write_index:04d}-{uuid.uuid4().hex[:8]}"

    def stage(self, name: str, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write `rows` to a `new_folder` and return its path. The rows are not visible until they are attached."""
        folder = self.new_folder(name)
        rows.write.option(_SUCCESS_FILE_KEY, False).parquet(
            folder, partitionBy=partition_by
        )
        return folder

    def partition(self, folder: str, column: str, value: object) -> list[str]:
        """Return a list with the path of a staged folder's `column=value` partition, or `[]` if it has no rows."""
        path = f"{folder}/{column}={value}"
        return [path] if self._files.exists(path) else []

    def attach(
        self,
        name: str,
        folders: Sequence[str],
        schema: StructType | None,
        *,
        append: bool = False,
        **options: Any,
    ) -> None:
        """Register existing folders as this run's output for the table. `options` are passed to Spark's reader."""
        metadata = {
            "schema": schema and schema.jsonValue(),
            "appends": append,
            "options": options,
        }
        self._this_run.outputs.append(
            {"table": name, "folders": list(folders)} | metadata
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        append: bool,
        partition_by: str | None,
        extra: Collection[str],
    ) -> DataFrame:
        folder = self.stage(name, rows, partition_by)
        schema = rows.schema
        table_schema = StructType(
            [column for column in schema if column.name not in extra]
        )
        self.attach(
            name,
            [folder],
            table_schema,
            append=append,
            **({"basePath": self._home(name)} if partition_by else {}),
        )
        return self.spark.read.schema(schema).parquet(folder)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        extra: Collection[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as written. The table schema excludes the `extra` columns."""
        return self._write(name, rows, False, partition_by, extra)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        extra: Collection[str] = (),
    ) -> DataFrame:
        """Like `replace`, but append to the table's existing rows."""
        return self._write(name, rows, True, partition_by, extra)

    def create_if_missing(self, name: str, schema: StructType) -> None:
        if not self.has(name):
            with self.run():
                self.attach(name, [], schema)

    def forget(self, name: str) -> None:
        """Drop the table as of this run."""
        self.attach(name, [], None)

    def _backups(self, name: str) -> dict[str, dict]:
        return next(self.notes(f"backups of {name}"), {})

    def _backup(self, name: str, backup_name: str) -> dict:
        if backup_name not in self._backups(name):
            raise MissingTableError(f"{name} has no backup {backup_name}")
        return self._backups(name)[backup_name]

    def backups(self, name: str) -> list[str]:
        """Return the names of the table's backups, oldest first."""
        return list(self._backups(name))

    def back_up(
        self,
        name: str,
        suffix: str,
        keep: int | None = None,
        *,
        held: bool = False,
        along: Sequence[str] = (),
    ) -> str | None:
        """Tag `last_run` as the backup `<name>-<suffix>`, retaining only the table's `keep` newest backups.

        Returns None if the table does not exist. An existing backup is never overwritten, and a `held` backup does not
        expire until it has been restored. Tables and jobs matching a pattern in `along` are restored with the table.
        """
        if not self.has(name):
            return None
        if (backup_name := f"{name}-{suffix}") in self._backups(name):
            raise StoreConflictError(f"the backup {backup_name} exists already")
        backups = self._backups(name) | {
            backup_name: {"run": self.last_run, "covers": [name, *along], "held": held}
        }
        expired = (
            [key for key, entry in backups.items() if not entry["held"]][:-keep]
            if keep
            else []
        )
        self.note(
            f"backups of {name}",
            {key: entry for key, entry in backups.items() if key not in expired},
        )
        return backup_name

    def at_backup(self, name: str, backup_name: str) -> Store:
        """Return a snapshot of the store as of one of the table's `backups`, for reading only."""
        snapshot = copy.copy(self)
        snapshot._finished, snapshot._running = (
            self._finished[: self._backup(name, backup_name)["run"]],
            None,
        )
        return snapshot

    def restore(self, name: str, backup_name: str) -> None:
        """Roll the table back to one of its `backups`, along with the other tables and jobs that backup covers."""
        self._this_run.restored = restored = self._backup(name, backup_name)
        self.note(
            f"backups of {name}",
            self._backups(name) | {backup_name: restored | {"held": False}},
        )

    def expired_folders(self) -> list[str]:
        """Return folders no longer referenced by any table or backup. They can be deleted while no job is running."""
        names = {
            output["table"] for marker in self._finished for output in marker.outputs
        }
        referenced = [folder for name in names for folder in self.folders(name)]
        for name in names:
            for backup_name, entry in self._backups(name).items():
                snapshot = self.at_backup(name, backup_name)
                referenced += [
                    folder
                    for table in names
                    if _backup_includes_table(entry, table)
                    for folder in snapshot.folders(table)
                ]
        referenced_parts = {part for folder in referenced for part in folder.split("/")}
        run_folders = self._files.glob(f"{self.root}/*/{RUN_COLUMN}=*")
        return sorted(
            folder
            for folder in run_folders
            if folder.rpartition("/")[2] not in referenced_parts
        )
