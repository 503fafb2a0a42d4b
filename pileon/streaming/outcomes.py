"""Merge posting outcomes into the stored log as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pileon.operators.joins import build_id_filter
from pileon.operators.outcomes import (
    SENDING_FAILED,
    get_updated_rows,
    unmatched_updates,
    with_update_seqs,
)
from pileon.plans.stored_log import change_log_rows, read_log
from pileon.session import materialize
from pileon.sources.store import Store
from pileon.streaming.runner import read_latest_rows, run_stream

SKIPPED_UPDATES = "updates_set_aside"


def start_outcomes_stream(
    updates_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply updates to the log, tolerating out-of-order and duplicate delivery.

    Each batch reads only the parts of the log that contain its posts, and writes only the changed rows.
    Updates that failed to send or match no row are written to `SKIPPED_UPDATES` with a `reason`.
    """
    read_log(store)

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        sent_df = deduplicated_df.where(f"NOT {SENDING_FAILED}")
        candidates_df = with_update_seqs(read_log(store, build_id_filter(sent_df)))
        changed_df = change_log_rows(
            store, get_updated_rows(candidates_df, sent_df), candidates_df
        )
        failed_df = deduplicated_df.where(SENDING_FAILED).selectExpr(
            "*", "'failed' AS reason"
        )
        unmatched_df = unmatched_updates(sent_df, changed_df).selectExpr(
            "*", "'unmatched' AS reason"
        )
        store.append(SKIPPED_UPDATES, failed_df.unionByName(unmatched_df))

    return run_stream(updates_df, store, "outcomes", process_batch, trigger_interval)


def updates_set_aside(store: Store) -> DataFrame:
    """Return the skipped updates, deduplicated by `update_seq`."""
    return read_latest_rows(store, SKIPPED_UPDATES, "update_seq")
