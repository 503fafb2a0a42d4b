"""Queries for ingesting posts, parsing their pages and scoring them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pileon.config import Settings
from pileon.functions.sql import literal
from pileon.operators import pages, timeline
from pileon.operators.joins import build_id_filter
from pileon.plans.catch_up import catch_up
from pileon.plans.counters import read_latest_counters, update_counters
from pileon.plans.scoring import score_accounts, score_timeline
from pileon.plans.stored_log import LOG, create_log, read_log
from pileon.queries.trial import DEFAULT_SETTINGS, create_scratch_store
from pileon.schemas import BASE_COLUMNS
from pileon.session import create_scratch_folder
from pileon.sources.tables import Tables
from pileon.sources.timeline_cache import read_caches, replace_caches

_NEW_ROW_COLUMNS = ["log_seq", *BASE_COLUMNS, "considered", "posted"]


def scrape_and_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows the daily scoring job appends: each tracked account's mature posts after its high-water mark."""
    return score_accounts(
        *create_scratch_store(spark, data_dir, LOG), settings
    ).selectExpr(*_NEW_ROW_COLUMNS)


def backfill_and_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows a backfill appends, up to each account's first logged post, flagging those already logged."""
    tables, store = create_scratch_store(spark, data_dir, LOG)
    appended_df = score_accounts(tables, store, settings, timeline.Direction.UNTIL)
    logged_df = timeline.get_logged_ids(
        build_id_filter(appended_df)(tables[LOG])
    ).selectExpr("status_id", "true AS logged")
    return appended_df.join(logged_df, "status_id", "left").selectExpr(
        *BASE_COLUMNS, "logged IS NOT NULL AS already_logged"
    )


def initial_load_and_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a new log by scoring every mature timeline post, including retweets and replies."""
    tables, store = create_scratch_store(spark, data_dir)
    create_log(store)
    score_timeline(tables["timeline_posts"], tables["post_pages"], store, settings)
    return read_log(store).selectExpr(*_NEW_ROW_COLUMNS)


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 7,
) -> DataFrame:
    """Return the posts the last `days` daily runs would have logged, with values as of each run."""
    run_times = [
        settings.run_time - timedelta(days=days_ago) for days_ago in range(days)
    ]
    return catch_up(
        *create_scratch_store(spark, data_dir, LOG), settings, run_times
    ).selectExpr(
        "status_id",
        "screen_name",
        "run_at",
        "created_at",
        "favorite_count",
        "retweet_count",
        "reply_count",
        "ratio",
    )


def cache_timelines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 4,
) -> DataFrame:
    """Return the timeline cache after two loads `days` apart. The second overwrites only the accounts in its batch."""
    tables, store = create_scratch_store(spark, data_dir)
    first_load_time = settings.run_time - timedelta(days=days)
    for load_time, comparison_op in ((first_load_time, "<="), (settings.run_time, ">")):
        fetched_df = tables["timeline_posts"].where(
            f"fetched_at {comparison_op} {literal(first_load_time)}"
        )
        batch_df = timeline.get_mature_posts(
            fetched_df, load_time, settings.maturity_hours
        )
        replace_caches(store, batch_df, load_time, settings.cache_buckets)
    return read_caches(store)


def page_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply count parsed from each stored page, or the sentinel -42 with a failure reason."""
    return pages.get_reply_counts_per_fetch(Tables(spark, data_dir)["post_pages"])


def update_reply_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each post's latest reply count after three loads: history, the last day, and the prior day's late data."""
    pages_df, (landing_tables, store) = Tables(spark, data_dir)[
        "post_pages"
    ], create_scratch_store(spark, create_scratch_folder(spark))
    two_days_ago, one_day_ago = (
        literal(settings.run_time - timedelta(days=days_ago)) for days_ago in (2, 1)
    )
    for time_filter in (
        f"<= {two_days_ago}",
        f"> {one_day_ago}",
        f"> {two_days_ago} AND fetched_at <= {one_day_ago}",
    ):
        pages_df.where(f"fetched_at {time_filter}").write.parquet(
            landing_tables.path("post_pages"), mode="append"
        )
        update_counters(landing_tables, store, settings)
    return read_latest_counters(store)


def page_fetch_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pages to fetch or retry before the unlogged mature posts can be scored."""
    tables = Tables(spark, data_dir)
    posts_df = timeline.get_mature_posts(
        tables["timeline_posts"], settings.run_time, settings.maturity_hours
    )
    return pages.get_pages_to_fetch(
        timeline.not_logged(posts_df, tables[LOG]),
        tables["post_pages"],
        settings.site_url,
    )


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page fetches with no reply count per account and day, to detect accounts that can no longer be scraped."""
    return pages.count_failures_per_day(Tables(spark, data_dir)["post_pages"])


def earliest_original_posts(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each account's first `n` posts, excluding retweets and replies."""
    posts_df = timeline.get_original_posts(Tables(spark, data_dir)["timeline_posts"])
    return timeline.get_earliest_posts(posts_df, n).selectExpr(
        "screen_name",
        "post_no",
        "status_id",
        "created_at",
        "favorite_count",
        "retweet_count",
        "text",
    )


def account_coverage_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each account's pending posts before a scoring run, and flag new and idle accounts."""
    tables = Tables(spark, data_dir)
    return timeline.compute_coverage(
        tables["timeline_posts"],
        tables[LOG],
        settings.run_time,
        settings.maturity_hours,
    )


def missed_posts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts in gaps in the log, which no run will score, with the previous and next logged IDs."""
    tables = Tables(spark, data_dir)
    return timeline.find_missed_posts(tables["timeline_posts"], tables[LOG])
