"""The scoring job: load posts, read their reply counts, and append them to the log."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from pileon.config import Settings
from pileon.errors import DataCheckError
from pileon.functions.engagement import IS_ORIGINAL, is_mature
from pileon.functions.sql import exprs, literal, observe_metrics
from pileon.functions.times import format_file_timestamp, get_scrape_timestamp
from pileon.operators.accounts import get_tracked_names
from pileon.operators.columns import require_columns
from pileon.operators.inspection import get_distinct_values
from pileon.operators.joins import build_id_filter
from pileon.operators.log import build_log_rows
from pileon.operators.pages import parse_reply_counts, with_reply_counts
from pileon.operators.picking import get_latest_version
from pileon.operators.timeline import Direction, not_logged, get_posts_to_load
from pileon.plans.counters import discover_new_pages, load_page_counts
from pileon.plans.pending import WATERMARK_VIEWS, update_pending
from pileon.plans.reports import write_report
from pileon.plans.selection import select_accounts
from pileon.plans.stored_log import (
    LAST_SCRAPE,
    LOG,
    add_to_views,
    back_up_log,
    get_max_log_seq,
    read_log,
    get_or_build_view,
)
from pileon.schemas import POST_COLUMNS
from pileon.session import (
    run_in_parallel,
    materialize,
    materialize_counting,
    scratch_scope,
)
from pileon.sources.store import Store
from pileon.sources.tables import Tables, conform_to_schema
from pileon.sources.timeline_cache import replace_caches

logger = logging.getLogger(__name__)

NEWLY_SCORED = "newly_scored"
"""Prefix of the `newly_scored-<job>` tables, which hold the rows appended by each job's latest run."""

UNSCORED_REPORT = "unscored_report"
"""Number of posts without a reply count, per account, in the latest scoring run."""

NEW_NAMES = "new_names"
IDLE_NAMES = "idle_names"
"""Written if `report_names` is set: accounts loaded for the first time, and logged accounts with no new posts."""


def score_accounts(
    tables: Tables,
    store: Store,
    settings: Settings,
    direction: Direction | str = Direction.SINCE,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Score posts beyond the watermarks of all tracked accounts, or of `names`, and return the appended rows.

    Rerunning a completed run is a no-op that returns the same rows.
    """
    direction = Direction(direction)
    accounts, job = select_accounts(
        tables, store, "scrape" if direction is Direction.SINCE else "backfill", names
    )
    log = read_log(store)
    run_timestamp = format_file_timestamp(settings.run_time)
    if not store.finished(job, run_timestamp):
        with store.run(job, run_timestamp), scratch_scope(store.spark):
            back_up_log(store, settings, job, settings.keep_daily_backups)
            pending_posts, pages, max_log_seq = run_in_parallel(
                store.spark,
                lambda: update_pending(
                    tables, store, direction, settings.first_load_posts
                ),
                lambda: discover_new_pages(tables, store),
                lambda: get_max_log_seq(store),
            )
            posts = get_posts_to_load(pending_posts, get_tracked_names(accounts)).where(
                IS_ORIGINAL
            )
            if settings.skip_logged_posts:
                posts = not_logged(posts, build_id_filter(pending_posts)(log))
            posts = materialize(_filter_mature_posts(posts, settings))
            is_daily = direction is Direction.SINCE and names is None
            reply_counts = load_page_counts(
                posts, pages, store, settings, onward=is_daily
            )
            if settings.report_names:
                logged_accounts = store.read(WATERMARK_VIEWS[direction]).join(
                    get_tracked_names(accounts), "screen_name", "left_semi"
                )
                _report_names(store, posts, logged_accounts)
            _append_scored_posts(
                store,
                settings,
                job,
                with_reply_counts(posts, reply_counts),
                max_log_seq,
            )
    return store.read(f"{NEWLY_SCORED}-{job}")


def score_timeline(
    timeline: DataFrame, pages: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Score every mature post in the given timeline, ignoring the account list and watermarks.

    A load is identified only by its distinct (`status_id`, `fetched_at`) pairs, so rerunning a completed one is a no-op
    regardless of run time or duplicate rows. Any other timeline is scored; `skip_logged_posts` excludes posts already
    in the log. `pages` holds either raw pages or their parsed reply counts; rows for other posts are skipped.
    """
    required_columns = [*POST_COLUMNS, "fetched_at"]
    require_columns(timeline.columns, required_columns, "the timeline")
    log = read_log(store)
    checksum = timeline.selectExpr(
        "sum(DISTINCT cast(xxhash64(status_id, fetched_at) AS decimal(28, 0)))"
    ).first()[0]
    job = f"timeline-{int(checksum or 0) % 2**64:016x}"
    if not store.finished(job, "the end"):
        with store.run(job, "the end"), scratch_scope(store.spark):
            posts, id_filter = _filter_mature_posts(
                get_latest_version(timeline.selectExpr(*required_columns)), settings
            ), build_id_filter(timeline)
            if settings.skip_logged_posts:
                posts = not_logged(posts, id_filter(log))
            pages, is_parsed = id_filter(pages), "html" not in pages.columns
            reply_counts = (
                pages
                if is_parsed
                else parse_reply_counts(pages.select("status_id", "fetched_at", "html"))
            )
            _append_scored_posts(
                store,
                settings,
                job,
                with_reply_counts(posts, reply_counts),
                get_max_log_seq(store),
            )
            get_or_build_view(store, LAST_SCRAPE)
    return store.read(f"{NEWLY_SCORED}-{job}")


def _filter_mature_posts(posts: DataFrame, settings: Settings) -> DataFrame:
    return posts.where(
        is_mature(settings.run_time, settings.maturity_hours)
    ).selectExpr(*POST_COLUMNS)


def _append_scored_posts(
    store: Store, settings: Settings, job: str, posts: DataFrame, max_log_seq: int
) -> None:
    """Append the `posts` that have a `reply_count` to the log, and report the rest."""
    posts, expected_counts = materialize_counting(posts, n="reply_count IS NOT NULL")
    scrape_timestamp = literal(
        get_scrape_timestamp(settings.run_time, settings.stamp_resolution_minutes)
    )

    def write_log() -> None:
        log_rows = conform_to_schema(
            build_log_rows(
                posts.where("reply_count IS NOT NULL"), scrape_timestamp, max_log_seq
            ),
            LOG,
        )
        log_rows, metrics = observe_metrics(log_rows, n="count(*)")
        appended_rows = store.append(LOG, log_rows)
        if metrics.get != expected_counts:
            raise DataCheckError(
                f"{metrics.get['n']} rows were appended for {expected_counts['n']} counted posts"
            )
        store.attach(f"{NEWLY_SCORED}-{job}", store.folders(LOG)[-1:], log_rows.schema)
        add_to_views(store, appended_rows)

    run_in_parallel(store.spark, write_log, lambda: _report_unscored(store, posts))
    if settings.cache_timelines:
        replace_caches(store, posts, settings.run_time, settings.cache_buckets)


def _report_names(
    store: Store, loaded_posts: DataFrame, logged_accounts: DataFrame
) -> None:
    loaded_accounts = loaded_posts.select("screen_name").distinct()
    logged_accounts = logged_accounts.select("screen_name")
    new_names = get_distinct_values(
        loaded_accounts.subtract(logged_accounts), "screen_name"
    )
    idle_names = get_distinct_values(
        logged_accounts.subtract(loaded_accounts), "screen_name"
    )
    run_in_parallel(
        store.spark,
        lambda: write_report(store, NEW_NAMES, new_names, "account(s) are new"),
        lambda: write_report(
            store, IDLE_NAMES, idle_names, "account(s) have nothing new"
        ),
    )


def _report_unscored(store: Store, posts: DataFrame) -> None:
    unscored = (
        posts.groupBy("screen_name")
        .agg(
            *exprs(
                "count(*) AS n_posts",
                "count_if(reply_count IS NULL) AS n_unscored",
                "count(reply_count) = 0 AS all_failed",
            )
        )
        .where("n_unscored > 0")
    )
    unscored, metrics = observe_metrics(
        unscored, posts="sum(n_unscored)", accounts="count(*)"
    )
    store.replace(UNSCORED_REPORT, unscored)
    if metrics.get["accounts"]:
        logger.info(
            "%(posts)d post(s) of %(accounts)d account(s) had no reply count.",
            metrics.get,
        )
