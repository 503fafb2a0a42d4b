"""Incremental post scoring from streams of timeline and page fetches."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pileon.config import Settings
from pileon.functions.engagement import IS_ORIGINAL, RATIO, is_mature
from pileon.functions.sql import exprs
from pileon.operators.joins import build_id_filter
from pileon.operators.pages import parse_reply_counts
from pileon.plans.views import MaterializedView
from pileon.session import materialize, scratch_scope
from pileon.sources.store import Store
from pileon.streaming.runner import read_latest_rows, run_stream

SCORED_POSTS = "scored_posts"
NEWEST_SCORED = "newest_scored_posts"

_LAST_WRITTEN_SCORES = "last_filed_scores"
_NEWEST_SCORED_VIEW = MaterializedView(
    NEWEST_SCORED, "status_id", "struct(created_at, status_id)", among="counts"
)


def _with_eligibility_flag(scores: DataFrame, settings: Settings) -> DataFrame:
    maturity_condition = is_mature(settings.run_time, settings.maturity_hours)
    return scores.selectExpr(
        "*", f"reply_count IS NOT NULL AND {maturity_condition} AS counts"
    )


def _append_scores(store: Store, scores: DataFrame, settings: Settings) -> None:
    """Append a new version of each changed or pending post, with its eligibility flag in the `counts` column."""
    written = store.append(SCORED_POSTS, _with_eligibility_flag(scores, settings))
    store.attach(_LAST_WRITTEN_SCORES, store.folders(SCORED_POSTS)[-1:], written.schema)
    _NEWEST_SCORED_VIEW.change(store, written, lambda: scored_posts(store))


def scored_posts(store: Store) -> DataFrame:
    """Return the posts whose latest score is eligible."""
    return read_latest_rows(store, SCORED_POSTS, "status_id").where("counts")


def young_posts(store: Store) -> DataFrame:
    """Return pending posts, which have a reply count but are not yet mature. Every batch appends them again."""
    return (
        store.read(_LAST_WRITTEN_SCORES)
        .where("reply_count IS NOT NULL AND NOT counts")
        .drop("counts")
    )


def release_matured_posts(store: Store, settings: Settings) -> None:
    """Mark pending posts as eligible if they have matured by the run time, without waiting for a batch."""
    with store.run(), scratch_scope(store.spark):
        _append_scores(store, young_posts(store), settings)


def start_scoring_stream(
    timeline: DataFrame,
    pages: DataFrame,
    log: DataFrame,
    store: Store,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains a score for every mature original post that is not in `log`.

    The state holds each post's latest timeline and page snapshots, so they can arrive in either order. A later fetch
    updates the score, or retracts it if the post can no longer be scored. Immature posts stay pending until a later
    batch or `release_matured_posts`. Each account's latest scored post is maintained in a materialized view.
    """
    post_cols = "screen_name, created_at, favorite_count, retweet_count"
    post_snapshots = timeline.selectExpr(
        "status_id",
        f"struct(fetched_at, {IS_ORIGINAL} AS original, {post_cols}) AS post",
    )
    page_snapshots = parse_reply_counts(
        pages.selectExpr("status_id", "fetched_at", "html")
    ).selectExpr("status_id", "struct(fetched_at, reply_count) AS page")
    scores = (
        post_snapshots.unionByName(page_snapshots, allowMissingColumns=True)
        .groupBy("status_id")
        .agg(*exprs("max(post) AS post", "max(page) AS page"))
        .selectExpr(
            "status_id",
            "post.*",
            "if(post.original, page.reply_count, NULL) AS reply_count",
        )
        .drop("fetched_at", "original")
        .selectExpr("*", f"{RATIO} AS ratio")
    )

    def apply_batch(batch: DataFrame) -> None:
        changed = materialize(batch)
        unlogged = changed.join(
            build_id_filter(changed)(log).select("status_id").distinct(),
            "status_id",
            "left_anti",
        )
        pending = young_posts(store).join(changed, "status_id", "left_anti")
        batch_settings = (
            replace(settings, run_time=datetime.now(UTC)) if every else settings
        )
        _append_scores(store, unlogged.unionByName(pending), batch_settings)

    for table in (SCORED_POSTS, _LAST_WRITTEN_SCORES, NEWEST_SCORED):
        store.create_if_missing(table, _with_eligibility_flag(scores, settings).schema)
    return run_stream(scores, store, SCORED_POSTS, apply_batch, every)
