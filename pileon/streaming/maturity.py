"""Buffer posts until they are old enough to score.

Unlike a watermark, which drops late rows, this delays early ones. Pending posts are persisted in a table, so they
survive restarts and can be queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pileon.config import Settings
from pileon.functions.engagement import IS_ORIGINAL
from pileon.functions.sql import exprs, literal
from pileon.functions.times import add_hours, next_daily_run
from pileon.operators.joins import build_id_filter
from pileon.sources.store import Store
from pileon.streaming.runner import run_stream

WAITING_POSTS = "waiting_posts"
RELEASED_POSTS = "released_posts"

_OBSERVATION_EXPRS = [
    "status_id",
    "struct(fetched_at, screen_name, created_at) AS first_seen",
    "struct(fetched_at, favorite_count, retweet_count) AS last_seen",
]


def _with_due_times(observations_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per post with its first observation, the run it is due at, and its last observation up to then."""
    ready_at = f"greatest(first_seen.fetched_at, {add_hours('first_seen.created_at', settings.maturity_hours)})"
    # Pre-aggregate to one observation per post per day, so collect_list is bounded by the number of days.
    return (
        observations_df.groupBy(
            "status_id", expr(next_daily_run("last_seen.fetched_at", settings.run_time))
        )
        .agg(*exprs("min(first_seen) AS first_seen", "max(last_seen) AS last_seen"))
        .groupBy("status_id")
        .agg(*exprs("min(first_seen) AS first_seen", "collect_list(last_seen) AS days"))
        .selectExpr("*", f"{next_daily_run(ready_at, settings.run_time)} AS due_at")
        .selectExpr(
            "status_id",
            "first_seen",
            "array_max(filter(days, day -> day.fetched_at <= due_at)) AS last_seen",
            "due_at",
        )
    )


def _route_posts_by_due_status(store: Store, posts_df: DataFrame, is_due: str) -> None:
    folder = store.stage(
        RELEASED_POSTS, posts_df.selectExpr("*", f"int({is_due}) AS due"), "due"
    )
    store.attach(
        RELEASED_POSTS, store.partition(folder, "due", 1), posts_df.schema, append=True
    )
    store.attach(WAITING_POSTS, store.partition(folder, "due", 0), posts_df.schema)


def start_maturity_stream(
    timeline_df: DataFrame,
    store: Store,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Release each original post exactly once, to the first daily run at which it has been seen and is mature.

    Fetches must arrive in `fetched_at` order because they advance event time: a run is closed by the first fetch after
    it. Runs are scheduled at the time of day of `settings.run_time`. Without `trigger_interval`, posts due after
    `settings.run_time` are not released.
    """
    cutoff_filter = (
        "true" if trigger_interval else f"due_at <= {literal(settings.run_time)}"
    )

    def process_batch(batch_df: DataFrame) -> None:
        max_event_time = batch_df.selectExpr(
            "unix_micros(max(last_seen.fetched_at))"
        ).first()[0]
        if max_event_time is not None:
            posts_df = _with_due_times(
                store.read(WAITING_POSTS).drop("due_at").unionByName(batch_df), settings
            )
            pending_df = posts_df.join(
                build_id_filter(batch_df)(store.read(RELEASED_POSTS)),
                "status_id",
                "left_anti",
            )
            _route_posts_by_due_status(
                store,
                pending_df,
                f"unix_micros(due_at) < {max_event_time}L AND {cutoff_filter}",
            )

    observations_df = timeline_df.where(IS_ORIGINAL).selectExpr(*_OBSERVATION_EXPRS)
    schema = _with_due_times(observations_df, settings).schema
    for name in (WAITING_POSTS, RELEASED_POSTS):
        store.create_if_missing(name, schema)
    return run_stream(
        observations_df, store, RELEASED_POSTS, process_batch, trigger_interval
    )


def release_due_posts(store: Store, settings: Settings) -> None:
    """Release all posts due at or before `settings.run_time`, without waiting for a later fetch."""
    with store.run():
        _route_posts_by_due_status(
            store, store.read(WAITING_POSTS), f"due_at <= {literal(settings.run_time)}"
        )


def get_release_schedule(store: Store) -> DataFrame:
    """Return every post seen so far, with its due time and whether it has been released."""
    released_df = store.read(RELEASED_POSTS).selectExpr("*", "true AS released")
    pending_df = store.read(WAITING_POSTS).selectExpr("*", "false AS released")
    return released_df.unionByName(pending_df).selectExpr(
        "status_id",
        "first_seen.screen_name",
        "first_seen.created_at",
        "due_at",
        "released",
        "last_seen.favorite_count",
        "last_seen.retweet_count",
    )
