"""Queries that replay the landing tables through the streaming jobs and return the output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pileon.config import Settings
from pileon.operators.outcomes import with_update_seqs
from pileon.plans.stored_log import LOG, read_log
from pileon.queries.trial import DEFAULT_SETTINGS, create_scratch_store
from pileon.schemas import OUTCOME_COLUMNS
from pileon.session import run_in_parallel
from pileon.streaming import marks, maturity, outcomes, replies, scoring
from pileon.streaming.replay import replay, replay_in_order

_FETCH_KEY = "status_id, fetched_at"


def stream_score_posts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return scores for unlogged posts, updated as timeline and page fetches arrive in any order."""
    tables, store = create_scratch_store(spark, data_dir)
    timeline_stream, pages_stream, log_df = run_in_parallel(
        spark,
        lambda: replay(tables, "timeline_posts", _FETCH_KEY, without=["text"]),
        lambda: replay(tables, "post_pages", _FETCH_KEY),
        lambda: tables[LOG],
    )
    scoring.start_scoring_stream(timeline_stream, pages_stream, log_df, store, settings)
    return scoring.scored_posts(store).drop("counts")


def stream_account_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first, latest and last-announced post, updated incrementally from the log."""
    tables, store = create_scratch_store(spark, data_dir)
    marks.start_account_marks_stream(
        replay(tables, LOG, "log_seq", without=["text"]), store
    )
    return marks.account_marks(store)


def stream_maturity_release(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each original post with its scheduled daily run and whether it has been released."""
    tables, store = create_scratch_store(spark, data_dir)
    for timeline_stream in replay_in_order(tables, "timeline_posts", "fetched_at"):
        maturity.start_maturity_stream(timeline_stream, store, settings)
    maturity.release_due_posts(store, settings)
    return maturity.get_release_schedule(store)


def stream_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running reply count per post, deduplicating repeated and refetched replies."""
    tables, store = create_scratch_store(spark, data_dir)
    replies.start_reply_counts_stream(
        replay(tables, "search_posts", _FETCH_KEY, without=["text"]), store
    )
    return replies.reply_counts(store)


def stream_hourly_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of replies to each tracked account, to detect emerging pile-ons."""
    tables, store = create_scratch_store(spark, data_dir)
    replies.start_hourly_replies_stream(
        replay(tables, "search_posts", _FETCH_KEY, without=["text"]),
        tables["accounts"],
        store,
    )
    return replies.hourly_replies(store)


def stream_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's outcomes after merging a stream with duplicate and out-of-order updates."""
    tables, store = create_scratch_store(spark, data_dir, LOG)
    outcomes.start_outcomes_stream(
        replay(tables, "outcome_updates", "update_seq"), store
    )
    return with_update_seqs(read_log(store)).selectExpr(
        "log_seq", "screen_name", "status_id", *OUTCOME_COLUMNS, "last_update_seq"
    )
