"""Aggregations of logged posts by run, day and audience mood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pileon.functions.engagement import APPROVALS, reaches_share
from pileon.functions.sql import exprs
from pileon.functions.text import tone_to_mood
from pileon.functions.times import (
    TIME_UNITS,
    hours_between,
    truncate_time,
    time_part,
    utc_date,
)
from pileon.operators.accounts import deduplicate_accounts, with_followers
from pileon.operators.joins import join_lookup, sample_for_skew
from pileon.operators.log import normalize_log, get_latest_scores
from pileon.operators.ordering import rank_in_groups
from pileon.operators.picking import (
    HIGHEST_RATIO,
    get_top_row_per_group,
    get_top_n_per_group,
)


def compute_run_volumes(log: DataFrame) -> DataFrame:
    """Return row, post and account counts and the mean post age for each scoring run, grouped by minute."""
    return (
        log.groupBy(expr(f"{truncate_time('timestamp_scrape', 'minute')} AS run"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(DISTINCT status_id) AS n_posts",
                "count(DISTINCT screen_name) AS n_accounts",
                f"avg({hours_between('created_at', 'timestamp_scrape')}) AS mean_age_hours",
            )
        )
        .selectExpr(
            *(f"{time_part('run', unit)} AS {unit}_scrape" for unit in TIME_UNITS[:5]),
            "* EXCEPT (run)",
        )
    )


def rank_daily_top_accounts(
    log: DataFrame, profiles: DataFrame, min_share: float, n: int
) -> DataFrame:
    """Return the top `n` accounts per UTC day by highest-ratio post, among posts that meet the follower threshold."""
    posts = (
        with_followers(
            normalize_log(get_latest_scores(log)), profiles, sample=sample_for_skew(log)
        )
        .where(f"created_at IS NOT NULL AND {reaches_share(APPROVALS, min_share)}")
        .selectExpr(
            f"{utc_date('created_at')} AS post_date",
            "screen_name",
            "status_id",
            "reply_count",
            "ratio",
            "log_seq",
        )
    )
    top_posts = get_top_row_per_group(
        posts, ["post_date", "screen_name"], HIGHEST_RATIO
    )
    return get_top_n_per_group(
        top_posts, ["post_date"], [desc("ratio"), "log_seq"], n
    ).selectExpr(
        "post_date", "place", "screen_name", "status_id", "reply_count", "ratio"
    )


def aggregate_ratios_by_mood(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the pooled ratio, exact median ratio and share of ratioed posts per category and audience mood.

    There are only a few groups and each is very large, so the median is computed with a distributed ranking.
    """
    group_keys = ["category1", "audience_mood"]
    labels = deduplicate_accounts(accounts, "category1", "audience_tone").selectExpr(
        "screen_name",
        "line_no",
        "category1",
        f"{tone_to_mood('audience_tone')} AS audience_mood",
    )
    posts = join_lookup(
        normalize_log(get_latest_scores(log)),
        labels,
        "screen_name",
        spread_by="log_seq",
        sample=sample_for_skew(log),
    )
    posts = posts.selectExpr(
        *group_keys,
        "line_no",
        "log_seq",
        "ratio",
        "reply_count",
        f"{APPROVALS} AS approvals",
    )
    return (
        rank_in_groups(
            posts, group_keys, ["ratio", "log_seq"], rank="place", size="size"
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(DISTINCT line_no) AS n_accounts",
                "count(*) AS n_posts",
                "try_divide(sum(reply_count), sum(approvals)) AS pooled_ratio",
                "max(if(place = (size + 1) DIV 2, ratio, NULL)) AS median_ratio",
                "count_if(ratio > 1) / count(*) AS share_ratioed",
            )
        )
    )
