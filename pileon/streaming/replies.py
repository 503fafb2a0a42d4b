"""Exact reply counts from search results that contain duplicate and late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pileon.functions.engagement import IS_REPLY
from pileon.functions.sql import assign, exprs
from pileon.functions.times import truncate_time
from pileon.operators.accounts import get_tracked_names
from pileon.operators.joins import bloom_filter_rows
from pileon.session import materialize
from pileon.sources.store import Store
from pileon.streaming.runner import run_stream

REPLY_COUNTS = "reply_counts"
HOURLY_REPLIES = "hourly_replies"

_POST_KEY = ["reply_to_status_id"]
_POST_TIME_AGGS = {"first_reply_at": "min", "last_reply_at": "max"}
_HOURLY_KEY = ["account", "hour_start"]


def _build_time_aggs(time_aggs: dict[str, str]) -> list[str]:
    return [
        f"{function}({column}) AS {column}" for column, function in time_aggs.items()
    ]


def _count_distinct_replies(
    replies: DataFrame,
    store: Store,
    table: str,
    key_cols: Sequence[str],
    time_aggs: dict[str, str],
    every: str | None,
    filter_increments: Callable[[DataFrame], DataFrame] = lambda increments: increments,
) -> StreamingQuery:
    """Append each batch's new `n_replies` per key to `table`, along with `time_aggs` (min or max of `created_at`).

    State is keyed by reply, so a hot key is spread across all tasks. Deduplication uses an aggregation because
    `dropDuplicates` would shuffle every duplicate. The current timestamp is constant within a batch, even on replay,
    so a reply is new if it has been seen at only one batch timestamp. Only the rows returned by `filter_increments`
    are written.
    """
    time_exprs = _build_time_aggs(time_aggs)
    deduplicated = (
        assign(
            replies,
            batch_time="current_timestamp()",
            **dict.fromkeys(time_aggs, "created_at"),
        )
        .groupBy(*key_cols, "status_id")
        .agg(*exprs("min(batch_time) = max(batch_time) AS is_new", *time_exprs))
    )

    def compute_increments(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*key_cols).agg(
            *exprs("count_if(is_new) AS n_replies", *time_exprs)
        )

    def append_increments(batch: DataFrame) -> None:
        store.append(table, filter_increments(compute_increments(batch)))

    store.create_if_missing(table, compute_increments(deduplicated).schema)
    return run_stream(deduplicated, store, table, append_increments, every)


def start_reply_counts_stream(
    search: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each post's reply count and its first and last reply timestamps."""
    return _count_distinct_replies(
        search.where(IS_REPLY), store, REPLY_COUNTS, _POST_KEY, _POST_TIME_AGGS, every
    )


def reply_counts(store: Store) -> DataFrame:
    """Aggregate the increments written by `start_reply_counts_stream` into totals per post."""
    return (
        store.read(REPLY_COUNTS)
        .groupBy(_POST_KEY)
        .agg(*exprs("sum(n_replies) AS n_replies", *_build_time_aggs(_POST_TIME_AGGS)))
    )


def start_hourly_replies_stream(
    search: DataFrame, accounts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts replies per tracked account and UTC hour. Late replies update their event-time hour.

    A Bloom filter keeps replies to untracked accounts out of the state without shuffling by account.
    """
    tracked = get_tracked_names(accounts).toDF("account")

    def filter_tracked(increments: DataFrame) -> DataFrame:
        # Materialize first: a join with an empty table would skip computing the batch, so its state would not be saved.
        return materialize(increments).join(tracked, "account", "left_semi")

    replies = search.where(
        "NOT is_retweet AND reply_to_screen_name IS NOT NULL"
    ).selectExpr(
        "reply_to_screen_name AS account",
        f"{truncate_time('created_at', 'hour')} AS hour_start",
        "status_id",
    )
    replies = bloom_filter_rows(replies, tracked, ["account"])
    return _count_distinct_replies(
        replies, store, HOURLY_REPLIES, _HOURLY_KEY, {}, every, filter_tracked
    )


def hourly_replies(store: Store) -> DataFrame:
    """Aggregate the increments written by `start_hourly_replies_stream` into totals per account and hour."""
    return (
        store.read(HOURLY_REPLIES)
        .groupBy(_HOURLY_KEY)
        .agg(*exprs("sum(n_replies) AS n_replies"))
    )
