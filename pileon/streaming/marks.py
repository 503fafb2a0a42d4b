"""Per-account aggregates (marks), updated incrementally as rows are appended to the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pileon.functions.engagement import HAS_MESSAGE, IS_OPEN
from pileon.functions.sql import exprs
from pileon.operators.picking import NEWEST, OLDEST
from pileon.sources.store import Store
from pileon.streaming.runner import read_latest_rows, run_stream

ACCOUNT_MARKS = "account_marks"


def start_account_marks_stream(
    log_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per account with its row counts and its first, latest and last-announced post."""
    marks_df = log_df.groupBy("screen_name").agg(
        *exprs(
            "count(*) AS n_rows",
            f"count_if({IS_OPEN}) AS n_open",
            f"max_by(status_id, {OLDEST}) AS first_status_id",
            f"max_by(status_id, {NEWEST}) AS last_status_id",
            f"max_by(status_id, if({HAS_MESSAGE}, {NEWEST}, NULL)) AS last_post_status_id",
        )
    )
    store.create_if_missing(ACCOUNT_MARKS, marks_df.schema)
    return run_stream(
        marks_df,
        store,
        ACCOUNT_MARKS,
        lambda df: store.append(ACCOUNT_MARKS, df),
        trigger_interval,
    )


def account_marks(store: Store) -> DataFrame:
    """Return each account's aggregates as of the latest batch."""
    return read_latest_rows(store, ACCOUNT_MARKS, "screen_name")
