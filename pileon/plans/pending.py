"""Incrementally maintain the posts pending scoring, separately for daily runs and backfills.

Most historical fetches fall behind a watermark, or behind the initial load of an account without one, and never become
pending. The first run scans them all, reading only three narrow columns. Later runs start from the previous run's
pending posts and read older files only around newly arrived ids beyond a watermark. No historical fetches are therefore
read for a refetch of a logged post, or for an account that is long inactive, untracked or newly enabled.

The pending posts depend only on the watermarks, the files and the initial load size. If all three are unchanged since
the latest run, as when a day is rerun after a restore, that run's result is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.operators.joins import can_broadcast, build_id_filter, bloom_filter_rows
from pileon.operators.timeline import (
    Direction,
    get_pending_posts,
    get_pending_id_ranges,
    get_ids_beyond_watermarks,
    get_watermarks,
)
from pileon.plans.stored_log import FIRST_SCRAPE, LAST_SCRAPE, get_or_build_view
from pileon.schemas import PULL_COLUMNS
from pileon.session import run_in_parallel, materialize
from pileon.sources.arrivals import ingest_new_files
from pileon.sources.store import Store
from pileon.sources.tables import Tables

WATERMARK_VIEWS = {Direction.SINCE: LAST_SCRAPE, Direction.UNTIL: FIRST_SCRAPE}
"""The view that provides the watermarks for each direction."""

TIMELINE_FILES = {
    direction: f"pending_files-{direction.value}" for direction in Direction
}
"""Tables tracking the timeline files already reflected in the pending posts."""


def _has_any_range_widened(
    previous_ranges: DataFrame, current_ranges: DataFrame
) -> bool:
    """Return whether any account's id range has widened, so the stored pending posts may be incomplete.

    This can happen when a repair rewinds or removes a watermark, a post in an initial load moves to another screen
    name, or a backfill continues below an account's initial load.
    """
    joined = previous_ranges.toDF("screen_name", "was_above", "was_up_to").join(
        current_ranges, "screen_name", "left"
    )
    is_within = "(was_above IS NULL OR above >= was_above) AND (was_up_to IS NULL OR up_to <= was_up_to)"
    return not joined.where(f"({is_within}) IS NOT TRUE").isEmpty()


def _scan_pending_posts(
    timeline: DataFrame,
    watermarks: DataFrame,
    direction: Direction,
    initial_load_size: int,
) -> DataFrame:
    """Find the pending posts with a full timeline scan. For a large timeline, text is read only around their ids."""
    if not can_broadcast(timeline):
        fetches = timeline.select("status_id", "fetched_at", "screen_name")
        fetches = bloom_filter_rows(
            fetches,
            get_ids_beyond_watermarks(fetches, watermarks, direction, unmarked=True),
            ["status_id"],
        )
        timeline = build_id_filter(
            materialize(
                get_pending_posts(
                    fetches, watermarks, direction, initial_load_size
                ).select("status_id")
            )
        )(timeline)
    return get_pending_posts(timeline, watermarks, direction, initial_load_size)


def update_pending(
    tables: Tables, store: Store, direction: Direction, initial_load_size: int
) -> DataFrame:
    """Store and return the pending posts of all accounts, tracked or not."""
    pending_table = f"pending_posts-{direction.value}"
    view_snapshot_table = f"pending_view-{direction.value}"
    # Unlike the pending tables, these two are not rolled back when the log is restored.
    latest_pending_table = f"latest_due-{direction.value}"
    latest_files_table = f"latest_due_files-{direction.value}"

    def are_inputs_unchanged() -> bool:
        if next(store.notes(latest_pending_table), None) != run_inputs:
            return False
        previous_files = store.read(latest_files_table)
        return (
            files.subtract(previous_files)
            .union(previous_files.subtract(files))
            .isEmpty()
        )

    def try_incremental_update() -> DataFrame | None:
        previous_pending = store.read(pending_table)
        previous_ranges = get_pending_id_ranges(
            previous_pending, get_watermarks(store.read(view_snapshot_table)), direction
        )
        candidates = previous_pending.drop("is_edge")
        if batch.new is not None:
            # A stale fetch in a new file could make a post look pending, so read that post's other fetches too.
            filter_to_candidate_ids = build_id_filter(
                get_ids_beyond_watermarks(
                    batch.new, watermarks, direction, unmarked=True
                )
            )
            candidates = candidates.unionByName(
                batch.new.selectExpr(*PULL_COLUMNS)
            ).unionByName(filter_to_candidate_ids(timeline))
        pending = store.replace(
            pending_table,
            get_pending_posts(candidates, watermarks, direction, initial_load_size),
        )
        return (
            None
            if _has_any_range_widened(
                previous_ranges, get_pending_id_ranges(pending, watermarks, direction)
            )
            else pending
        )

    with store.run():
        view, batch = run_in_parallel(
            store.spark,
            lambda: get_or_build_view(store, WATERMARK_VIEWS[direction]),
            lambda: ingest_new_files(
                tables, "timeline_posts", store, TIMELINE_FILES[direction]
            ),
        )
        watermarks = get_watermarks(view)
        timeline = batch.whole.selectExpr(*PULL_COLUMNS)
        files = store.read(TIMELINE_FILES[direction])
        run_inputs = {
            "marks": store.folders(WATERMARK_VIEWS[direction]),
            "first_load": initial_load_size,
        }
        if are_inputs_unchanged():
            pending = store.read(latest_pending_table)
            store.attach(
                pending_table, store.folders(latest_pending_table), pending.schema
            )
        elif (
            not store.has(pending_table)
            or (pending := try_incremental_update()) is None
        ):
            pending = store.replace(
                pending_table,
                _scan_pending_posts(timeline, watermarks, direction, initial_load_size),
            )
        store.attach(view_snapshot_table, run_inputs["marks"], view.schema)
        store.attach(latest_pending_table, store.folders(pending_table), pending.schema)
        store.attach(
            latest_files_table, store.folders(TIMELINE_FILES[direction]), files.schema
        )
        store.note(latest_pending_table, run_inputs)
        return pending
