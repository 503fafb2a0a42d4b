"""The stored log and its materialized views.

Scored rows are appended to a base table, and their later versions to a change table. A job that modifies the log either
updates or drops each view in the same run, so a stored view is never stale.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from pileon.config import Settings
from pileon.errors import DataCheckError, MissingTableError, StoreConflictError
from pileon.functions.engagement import HAS_MESSAGE
from pileon.functions.sql import observe_metrics
from pileon.functions.times import format_file_timestamp
from pileon.operators.checks import count_invalid_changes, flag_invalid_changes
from pileon.operators.columns import require_columns
from pileon.operators.joins import can_broadcast, exclude_keys
from pileon.operators.log import normalized_expr
from pileon.operators.picking import NEWEST, OLDEST
from pileon.plans.views import MaterializedView
from pileon.schemas import LOG_COLUMNS, SCORE_LOG
from pileon.session import run_in_parallel
from pileon.sources.store import RUN_COLUMN, Store
from pileon.sources.tables import Tables

logger = logging.getLogger(__name__)

LOG = "score_log"
LOG_CHANGES = "score_log_changes"
LAST_SCRAPE = "last_scrape"
FIRST_SCRAPE = "first_scrape"
LAST_POST = "last_post"

VIEWS = {
    LAST_SCRAPE: MaterializedView(LAST_SCRAPE, "log_seq", NEWEST),
    FIRST_SCRAPE: MaterializedView(FIRST_SCRAPE, "log_seq", OLDEST),
    LAST_POST: MaterializedView(LAST_POST, "log_seq", NEWEST, HAS_MESSAGE),
}
"""Per-account views: the watermarks for daily loads and backfills, and the latest post that has a message."""

# Name patterns for the jobs that write to the log, and for their derived tables.
_WRITER_JOB_PATTERNS = (
    "scrape*",
    "backfill*",
    "timeline-*",
    "catch-up",
    "post",
    "post-*",
    "resync",
)
_WRITER_OUTPUT_PATTERNS = ("newly_scored-*", "pending_*", "caught_up", "messages*")


def create_log(store: Store) -> None:
    """Create an empty log. No job does this implicitly, so a wrong path cannot be mistaken for a first run."""
    if store.has(LOG):
        raise StoreConflictError(f"the store at {store.root} has a log already")
    store.create_if_missing(LOG, SCORE_LOG)


def init_from_landed_table(store: Store, tables: Tables, name: str = LOG) -> None:
    """Initialize a stored table from the landed table `name`. Its files are read in place, so they must be retained."""
    if store.has(name):
        raise StoreConflictError(
            f"the store at {store.root} has a table {name} already"
        )
    df = tables[name]
    with store.run():
        if tables.is_as_declared(name):
            store.attach(name, [tables.full_path(name)], df.schema)
        else:
            store.replace(name, df)


def get_change_count(store: Store) -> int:
    """Return the row count of `LOG_CHANGES`, as recorded at write time."""
    return next(store.notes(LOG_CHANGES)) if store.has(LOG_CHANGES) else 0


def read_log(
    store: Store, only: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return the latest version of every log row. Raises if the log or a required column is missing.

    `only` is a filter from `build_id_filter`. It applies to all row versions, so changes to other posts are not read.
    """
    if not store.has(LOG):
        raise MissingTableError(
            f"the store at {store.root} has no log; for a first run, create one explicitly"
        )
    log = only(store.read(LOG))
    require_columns(log.columns, LOG_COLUMNS, "the log")
    if not store.has(LOG_CHANGES):
        return log
    latest_changes = changes = only(store.read_versions(LOG_CHANGES))
    if len(store.folders(LOG_CHANGES)) > 1:
        # Aggregate only the keys, so filters on the log are still pushed down to the change table scan.
        latest_runs = changes.groupBy("log_seq").agg(
            F.max(RUN_COLUMN).alias(RUN_COLUMN)
        )
        latest_changes = changes.join(latest_runs, latest_runs.columns, "left_semi")
    unchanged_rows = exclude_keys(log, changes, ["log_seq"], get_change_count(store))
    return unchanged_rows.unionByName(
        latest_changes.drop(RUN_COLUMN), allowMissingColumns=True
    )


def get_max_log_seq(store: Store) -> int:
    """Return the highest `log_seq`. It increases across runs, so the newest non-empty folder holds the maximum."""
    for folder in reversed(store.folders(LOG)):
        if (
            last_row := store.spark.read.schema("log_seq long")
            .parquet(folder)
            .orderBy(desc("log_seq"))
            .first()
        ):
            return last_row.log_seq
    return 0


def snapshot_log(
    store: Store, suffix: str, max_backups: int | None = None, *, held: bool = False
) -> str:
    """Back up the log with its views and job progress. A `held` backup is retained until it has been restored."""
    with store.run():
        return store.back_up(
            LOG,
            suffix,
            max_backups,
            held=held,
            along=[
                LOG_CHANGES,
                *VIEWS,
                *_WRITER_JOB_PATTERNS,
                *_WRITER_OUTPUT_PATTERNS,
            ],
        )


def back_up_log(store: Store, settings: Settings, job: str, max_backups: int) -> None:
    """Create a log backup named after the job and its run time, unless backups are disabled."""
    suffix = f"{job}-{format_file_timestamp(settings.run_time)}"
    is_rerun = f"{LOG}-{suffix}" in store.backups(LOG)
    if settings.backup:
        snapshot_log(
            store, f"{suffix}-{store.last_run}" if is_rerun else suffix, max_backups
        )


def restore_log(store: Store, backup: str) -> None:
    """Restore one of `store.backups(LOG)` so that later runs can be replayed. Planned actions are not rolled back."""
    with store.run():
        store.restore(LOG, backup)


def _normalize_for_views(log: DataFrame) -> DataFrame:
    return log.selectExpr(
        *(f"{normalized_expr(name)} AS {name}" for name in LOG_COLUMNS)
    )


def build_view(name: str, log: DataFrame) -> DataFrame:
    """Compute one of `VIEWS` from any subset of log rows."""
    return VIEWS[name].of(_normalize_for_views(log))


def add_to_views(store: Store, appended_rows: DataFrame) -> None:
    """Incrementally update the stored views with rows that were just appended to the log."""
    stored_views = [view for view in VIEWS.values() if store.has(view.name)]
    run_in_parallel(
        store.spark,
        *(
            partial(view.add, store, _normalize_for_views(appended_rows))
            for view in stored_views
        ),
    )


def _append_changes(
    store: Store, changed_rows: DataFrame, target_rows: DataFrame
) -> tuple[DataFrame, int, int]:
    """Append `changed_rows` to `LOG_CHANGES`, and return the written rows, their count and the invalid row count.

    A small batch is validated during the write. A large one is written without a shuffle; only its IDs are shuffled.
    """
    extra_columns = set(changed_rows.columns) - set(target_rows.columns)
    if can_broadcast(changed_rows):
        df, metrics = observe_metrics(
            flag_invalid_changes(changed_rows, target_rows),
            n="count(*)",
            misfits="count(nullif(misfit, false))",
        )
        return (
            store.append(LOG_CHANGES, df.drop("misfit"), extra=extra_columns),
            metrics.get["n"],
            metrics.get["misfits"],
        )
    df, metrics = observe_metrics(changed_rows, n="count(*)")
    written_rows = store.append(LOG_CHANGES, df, extra=extra_columns)
    return (
        written_rows,
        metrics.get["n"],
        count_invalid_changes(written_rows, target_rows),
    )


def change_log_rows(
    store: Store,
    changed_rows: DataFrame,
    target_rows: DataFrame,
    required_views: Collection[str] = (),
) -> DataFrame:
    """Write only `changed_rows`, update the stored views, and build any missing `required_views`.

    `target_rows` holds the log rows being replaced, and may include others. The run fails unless each change replaces
    exactly one row for the same post, which preserves the log's row count and order. Returns the written rows. Columns
    missing from `target_rows` appear in the result, but not in the log.
    """

    def refresh_view(name: str) -> None:
        if store.has(name):
            VIEWS[name].change(
                store,
                _normalize_for_views(written_rows),
                lambda: _normalize_for_views(read_log(store)),
            )
        else:
            get_or_build_view(store, name)

    with store.run():
        n_before = get_change_count(store)
        written_rows, n_written, n_invalid = _append_changes(
            store, changed_rows, target_rows
        )
        if n_invalid:
            raise DataCheckError(
                f"{n_invalid} changed row(s) would add to the log or alter its order"
            )
        store.note(LOG_CHANGES, n_before + n_written)
        run_in_parallel(
            store.spark,
            *(
                partial(refresh_view, name)
                for name in VIEWS
                if store.has(name) or name in required_views
            ),
        )
    return written_rows


def rewrite_log(store: Store, df: DataFrame) -> DataFrame:
    """Overwrite the entire log, for jobs that reorder or delete rows.

    Returns the written rows. Columns missing from the existing log schema appear in the result, but not in the log.
    """
    extra_columns = set(df.columns) - set(read_log(store).columns)
    with store.run():
        for name in (LOG_CHANGES, *VIEWS):
            store.forget(name)
        return store.replace(LOG, df, extra=extra_columns)


def get_or_build_view(store: Store, name: str) -> DataFrame:
    """Return one of `VIEWS`, first building it from the log and storing it if it is missing."""
    if not store.has(name):
        logger.info("Building the missing view %s from the log.", name)
        with store.run():
            return store.replace(name, build_view(name, read_log(store)))
    view = store.read(name)
    require_columns(view.columns, LOG_COLUMNS, name)
    return view


def get_validated_view(store: Store, name: str) -> DataFrame:
    """Like `get_or_build_view`, but raise unless the view has one row per account and no more rows than the log."""
    view = get_or_build_view(store, name)
    view_counts = view.selectExpr("count(*)", "count(DISTINCT screen_name)")
    log_count = read_log(store).selectExpr("count(*)")
    n_rows, n_accounts, n_logged = view_counts.withColumn(
        "n_logged", log_count.scalar()
    ).first()
    if n_rows != n_accounts or n_rows > n_logged:
        raise DataCheckError(
            f"{name} has {n_rows} rows for {n_accounts} accounts, and the log has {n_logged}"
        )
    return view
