"""Queries for replies and mentions in search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pileon.analysis import audience
from pileon.analysis.distributions import estimate_time_density
from pileon.config import Settings
from pileon.operators import replies
from pileon.operators.picking import get_latest_version
from pileon.operators.threads import compute_thread_sizes
from pileon.operators.timeline import get_original_posts, get_mature_posts
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.sources.tables import Tables

_MATURITY_CURVE_HOURS = (1, 3, 6, 12, 24, 48)
_FULL_MATURITY_HOURS = 72


def score_from_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score mature original posts using reply counts from search, as a fallback when post pages are unavailable."""
    tables = Tables(spark, data_dir)
    posts = get_mature_posts(
        tables["timeline_posts"], settings.run_time, settings.maturity_hours
    )
    post_metrics = posts.selectExpr(
        "status_id", "screen_name", "created_at", "favorite_count", "retweet_count"
    )
    return replies.score_by_search(post_metrics, tables["search_posts"])


def spot_check_second_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check each account by computing replies per favorite on its second-newest post."""
    tables = Tables(spark, data_dir)
    return replies.spot_check_ratios(tables["timeline_posts"], tables["search_posts"])


def mention_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that reply to or mention each tracked account."""
    tables = Tables(spark, data_dir)
    return replies.find_mentions(
        tables["accounts"], tables["timeline_posts"], tables["search_posts"]
    )


def reply_maturity_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cumulative reply share at 1 to 48 hours for posts at least 3 days old, to tune the scoring delay."""
    tables = Tables(spark, data_dir)
    posts = get_mature_posts(
        tables["timeline_posts"], settings.run_time, _FULL_MATURITY_HOURS
    )
    return replies.compute_maturity_curve(
        posts, tables["search_posts"], _MATURITY_CURVE_HOURS
    )


def page_vs_search_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's reply counts from search with the counts on its post pages."""
    tables = Tables(spark, data_dir)
    return replies.compute_search_coverage(tables["post_pages"], tables["search_posts"])


def reply_thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and total reply counts, distinct author count and maximum thread depth for each original post."""
    tables = Tables(spark, data_dir)
    return compute_thread_sizes(
        get_original_posts(tables["timeline_posts"]), tables["search_posts"]
    )


def approx_distinct_repliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repliers per account, to distinguish broad engagement from a few frequent repliers."""
    tables = Tables(spark, data_dir)
    return audience.estimate_distinct_repliers(
        tables["search_posts"], tables["accounts"]
    )


def approx_most_replied_posts(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the posts that receive at least `min_share` of all replies."""
    return audience.find_most_replied_posts(
        Tables(spark, data_dir)["search_posts"], min_share
    )


def search_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of reply and mention creation times."""
    return estimate_time_density(
        get_latest_version(Tables(spark, data_dir)["search_posts"]).where(
            "NOT is_retweet"
        )
    )
