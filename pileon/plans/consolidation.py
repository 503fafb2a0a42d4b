"""Compaction of incremental tables, which gain a folder with every run, into a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.errors import SettingsError
from pileon.plans import counters, pending
from pileon.plans.posting import ACTIONS, RESENDS
from pileon.plans.stored_log import LOG, read_log, rewrite_log
from pileon.sources.store import Store
from pileon.streaming import marks, maturity, outcomes, replies, scoring

_READERS = {
    LOG: read_log,
    marks.ACCOUNT_MARKS: marks.account_marks,
    outcomes.SKIPPED_UPDATES: outcomes.updates_set_aside,
    replies.REPLY_COUNTS: replies.reply_counts,
    replies.HOURLY_REPLIES: replies.hourly_replies,
    scoring.SCORED_POSTS: scoring.scored_posts,
}

INCREMENTAL_TABLES = [
    *_READERS,
    *(
        ACTIONS,
        RESENDS,
        maturity.RELEASED_POSTS,
        counters.READINGS,
        counters.SINGLE_IDS,
        counters.PAGE_FILES,
    ),
    *pending.TIMELINE_FILES.values(),
]


def read_current_rows(store: Store, table_name: str) -> DataFrame:
    """Read the current state of a stored table, merging any appended versions or increments."""
    return (
        _READERS[table_name](store)
        if table_name in _READERS
        else store.read(table_name)
    )


def consolidate(store: Store, table_name: str) -> None:
    """Compact one of `INCREMENTAL_TABLES` by overwriting it with its current rows, sorted by `status_id` if present."""
    if table_name not in INCREMENTAL_TABLES:
        raise SettingsError(
            f"only {', '.join(INCREMENTAL_TABLES)} can be consolidated, not {table_name}"
        )
    df = read_current_rows(store, table_name)
    if "status_id" in df.columns:
        df = df.orderBy("status_id")
    with store.run():
        if table_name == LOG:
            rewrite_log(store, df)
        else:
            store.replace(
                table_name, df, "id_bucket" if table_name == counters.READINGS else None
            )
