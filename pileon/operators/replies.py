"""Replies and mentions found in search results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.engagement import IS_REPLY, RATIO
from pileon.functions.numbers import divide
from pileon.functions.sql import assign, exprs
from pileon.functions.text import fold_case, extract_name_tokens
from pileon.functions.times import MICROS_PER_HOUR, micros_between
from pileon.operators.joins import (
    can_broadcast,
    join_lookup,
    sample_for_skew,
    bloom_filter_rows,
    materialize_if_large,
)
from pileon.operators.pages import get_latest_reply_counts
from pileon.operators.picking import get_latest_version
from pileon.operators.timeline import get_latest_posts


def get_latest_replies(search: DataFrame) -> DataFrame:
    """Deduplicate search results to their latest version and keep only replies."""
    return get_latest_version(search).where(IS_REPLY)


def with_reply_counts(
    posts: DataFrame, replies: DataFrame, output_col: str = "reply_count"
) -> DataFrame:
    """Add each post's direct reply count. Replies are aggregated before the join to avoid skew on popular posts."""
    counts = replies.groupBy(expr("reply_to_status_id AS status_id")).agg(
        expr(f"count(*) AS {output_col}")
    )
    return assign(
        posts.join(counts, "status_id", "left"),
        **{output_col: f"coalesce({output_col}, 0)"},
    )


def score_by_search(posts: DataFrame, search: DataFrame) -> DataFrame:
    """Add `reply_count` and `ratio` based on the direct replies in the search results."""
    return assign(with_reply_counts(posts, get_latest_replies(search)), ratio=RATIO)


def spot_check_ratios(
    timeline: DataFrame, search: DataFrame, rank: int = 2
) -> DataFrame:
    """Compute the reply-to-favorite ratio of one recent post per account, by default the second most recent."""
    posts = get_latest_posts(get_latest_version(timeline), rank).where(
        f"place = {rank}"
    )
    later_replies = get_latest_replies(search).where("status_id > reply_to_status_id")
    return with_reply_counts(posts, later_replies, "n_replies").selectExpr(
        "screen_name",
        "status_id",
        "created_at",
        "favorite_count",
        "n_replies",
        f"{divide('n_replies', 'favorite_count')} AS ratio",
    )


def find_mentions(
    accounts: DataFrame, timeline: DataFrame, search: DataFrame
) -> DataFrame:
    """Find the posts that reply to or mention each tracked account after its earliest fetched post.

    Posts are tokenized and equi-joined to account names to avoid a cross join. Tokenization runs in the scan stage,
    and matches from stale fetches are dropped afterwards, so the post text is never shuffled.
    """
    posts_and_accounts = timeline.select("screen_name", "status_id").unionByName(
        accounts.where("toscrape = 1").selectExpr("screen_name", "true AS tracked"),
        allowMissingColumns=True,
    )
    since_ids = posts_and_accounts.groupBy("screen_name").agg(
        *exprs("min(status_id) AS since_id", "any(tracked) AS tracked")
    )
    # Keep the join key non-nullable, or the join's inferred null check would case-fold it for every timeline row.
    tracked = since_ids.where("tracked").selectExpr(
        "screen_name AS account",
        f"coalesce({fold_case('screen_name')}, '') AS name",
        "since_id",
    )
    tracked = materialize_if_large(tracked)
    candidates = (
        _explode_candidate_names(search)
        if can_broadcast(tracked)
        else bloom_filter_rows(
            _explode_candidate_names(search), tracked, ["name"]
        ).distinct()
    )
    latest_fetches = search.groupBy("status_id").agg(
        expr("max(fetched_at) AS fetched_at")
    )
    return (
        join_lookup(
            candidates,
            tracked,
            "name",
            spread_by="status_id",
            sample=_explode_candidate_names(sample_for_skew(search)),
        )
        .where("status_id > since_id")
        .distinct()
        .join(latest_fetches, ["status_id", "fetched_at"], "left_semi")
        .selectExpr("account", "status_id", "created_at", "by_reply", "by_text")
    )


def _explode_candidate_names(posts: DataFrame) -> DataFrame:
    """Explode each non-retweet into one row per case-folded `name`: its text tokens, then the name it replies to."""
    return (
        posts.where("NOT is_retweet")
        .selectExpr(
            "*",
            f"{fold_case('reply_to_screen_name')} AS answered",
            f"{extract_name_tokens('text')} AS words",
        )
        .selectExpr("*", "size(words) AS n_words")
        .selectExpr(
            "*", "posexplode(array_union(words, array(answered))) AS (position, name)"
        )
        .selectExpr(
            "*", "name <=> answered AS by_reply", "position < n_words AS by_text"
        )
        .selectExpr(
            "status_id", "fetched_at", "created_at", "name", "by_reply", "by_text"
        )
    )


def compute_maturity_curve(
    posts: DataFrame, search: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """For each lag in hours, count the replies to `posts` received by then and the posts that had all their replies."""
    parents = posts.selectExpr(
        "status_id AS reply_to_status_id", "created_at AS posted_at"
    )
    replies = join_lookup(
        get_latest_replies(search),
        parents,
        "reply_to_status_id",
        spread_by="status_id",
        sample=sample_for_skew(search),
    )
    delay = micros_between("posted_at", "created_at")
    counts_per_post = replies.groupBy("reply_to_status_id").agg(
        *exprs(
            "count(*) AS n",
            *(
                f"count_if({delay} <= {lag * MICROS_PER_HOUR}) AS by_{lag}"
                for lag in lags
            ),
        )
    )
    point_exprs = (
        f"""struct({lag} AS lag_hours,
                   coalesce(sum(by_{lag}), 0) AS n_replies,
                   try_divide(sum(by_{lag}), sum(n)) AS reply_share,
                   count_if(by_{lag} = n) AS n_settled,
                   try_divide(count_if(by_{lag} = n), count(*)) AS settled_share)"""
        for lag in lags
    )
    return counts_per_post.selectExpr(
        f"array({', '.join(point_exprs)}) AS curve"
    ).selectExpr("inline(curve)")


def compute_search_coverage(pages: DataFrame, search: DataFrame) -> DataFrame:
    """Compare reply counts from search results with those parsed from pages, per account."""
    page_counts = get_latest_reply_counts(pages).where("reply_count IS NOT NULL")
    return (
        with_reply_counts(page_counts, get_latest_replies(search), "found")
        .groupBy("screen_name")
        .agg(
            *exprs(
                "count(*) AS n_posts",
                "sum(reply_count) AS page_replies",
                "sum(found) AS search_replies",
                "try_divide(sum(found), sum(reply_count)) AS coverage",
                "count_if(found > reply_count) AS n_search_higher",
            )
        )
    )
