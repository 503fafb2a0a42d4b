"""Maintenance queries: views, repairs and rebuilds of the tables the bot manages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pileon.config import Settings
from pileon.operators import announcements
from pileon.operators.accounts import with_moods
from pileon.operators.dedup import keep_first_per_period
from pileon.operators.joins import build_id_filter
from pileon.plans import lookups, repair
from pileon.plans.stored_log import (
    FIRST_SCRAPE,
    LAST_POST,
    LAST_SCRAPE,
    LOG,
    get_validated_view,
)
from pileon.queries.trial import DEFAULT_SETTINGS, create_scratch_store
from pileon.schemas import BASE_COLUMNS, OUTCOME_COLUMNS
from pileon.sources.tables import Tables

_ROW_ID_COLUMNS = ["log_seq", "screen_name", "status_id"]
_COUNT_COLUMNS = ["favorite_count", "retweet_count", "reply_count"]
_SCORING_COLUMNS = [
    *_ROW_ID_COLUMNS,
    *_COUNT_COLUMNS,
    "ratio",
    "timestamp_scrape",
    "considered",
    "posted",
]


def last_scrape_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest scored post, the high-water mark for its next daily load."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return get_validated_view(store, LAST_SCRAPE)


def first_scrape_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's earliest scored post, the starting point for a backfill."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return get_validated_view(store, FIRST_SCRAPE)


def last_post_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest post that the bot wrote a message about."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return get_validated_view(store, LAST_POST)


def refresh_top_ratio_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's highest-ratio post among those at least a day old, allowing counts to stabilize."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return repair.refresh_top_ratio(store, settings).selectExpr(
        "log_seq", *BASE_COLUMNS
    )


def resync_log_with_own_posts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the log's outcomes after reconciling them with the posts on the bot's timeline."""
    tables, store = create_scratch_store(spark, data_dir, LOG)
    return repair.resync_with_own_posts(
        tables["own_posts"], store, settings
    ).selectExpr(*_ROW_ID_COLUMNS, *OUTCOME_COLUMNS)


def unused_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot's announcements that a resync cannot match to a log row, with the reason for each."""
    tables = Tables(spark, data_dir)
    log_df = tables[LOG]
    own_posts_df = tables["own_posts"]
    quoted_df = build_id_filter(announcements.get_quoted_ids(own_posts_df))(log_df)
    matches_df = announcements.match_announcements(log_df, quoted_df, own_posts_df)
    return announcements.unused_announcements(own_posts_df, quoted_df, matches_df)


def merge_renamed_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the log with each renamed user's history under their current name, unless another user shares it."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    id_columns = ["log_seq", "user_id", "screen_name", "logged_name"]
    return repair.merge_renamed(store, settings).selectExpr(
        *id_columns,
        "status_id",
        "ratio",
        "considered",
        "posted",
        "text_post",
        "outcome",
    )


def merge_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    matched_only: bool = False,
) -> DataFrame:
    """Return the log's outcomes after merging pending updates, skipping updates for accounts with a failed send."""
    tables, store = create_scratch_store(spark, data_dir, LOG)
    merged_df = repair.merge_updates(
        tables["outcome_updates"], store, settings, matched_only=matched_only
    )
    return merged_df.selectExpr(*_ROW_ID_COLUMNS, *OUTCOME_COLUMNS, "n_updates")


def dedup_log_max_replies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the log, keeping each post's rows with the highest reply count, including ties."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return repair.deduplicate_by_reply_count(store, settings).selectExpr(
        *_SCORING_COLUMNS
    )


def dedup_log_by_hour(
    spark: SparkSession, data_dir: str, unit: str = "hour", ignore: str | None = None
) -> DataFrame:
    """Drop log rows that duplicate a row scored in the same time `unit` (an hour by default)."""
    return keep_first_per_period(Tables(spark, data_dir)[LOG], unit, ignore).selectExpr(
        *_SCORING_COLUMNS, "text_post"
    )


def resort_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's old and new sequence number after rewriting the log sorted by account and time."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return repair.sort_by_account(store, settings).selectExpr(
        "old_seq AS log_seq",
        "log_seq AS new_seq",
        "screen_name",
        "created_at",
        "status_id",
        "ratio",
    )


def rebuild_tones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the tone-to-mood lookup table from the tones in the account list."""
    return lookups.rebuild_tone_table(*create_scratch_store(spark, data_dir), settings)


def rebuild_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the tracked accounts' profiles from the latest user lookups."""
    return lookups.rebuild_profile_table(
        *create_scratch_store(spark, data_dir), settings
    )


def account_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the account list with the moods for its user and audience tones."""
    tables = Tables(spark, data_dir)
    return with_moods(tables["accounts"], tables["tones"]).selectExpr(
        "line_no",
        "screen_name",
        "user_tone",
        "user_mood",
        "audience_tone",
        "audience_mood",
    )
