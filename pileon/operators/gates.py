"""Determine which accounts are eligible for the bot to post about, and select a post for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.config import Settings
from pileon.functions.engagement import APPROVALS, IS_OPEN, reaches_share
from pileon.functions.sql import exprs, literal
from pileon.functions.times import hours_between, utc_date
from pileon.operators.accounts import (
    deduplicate_accounts,
    get_logged_names,
    with_followers,
)
from pileon.operators.log import normalize_log

# The candidate with the maximum value is selected: highest ratio, then newest post, then lowest `log_seq`.
_CANDIDATE_RANKING = (
    "struct(ratio, created_at, ~log_seq AS earliness, log_seq, status_id)"
)


def is_candidate(settings: Settings) -> str:
    """Return a SQL predicate for whether an open log row has enough approvals to be a candidate.

    The row must be normalized and include `followers_count`.
    """
    return f"coalesce(created_at IS NOT NULL AND {reaches_share(APPROVALS, settings.min_follower_share)}, false)"


def _aggregate_open_posts(
    log: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate open rows per account into the number that pass each check and the `best` candidate."""
    return (
        with_followers(normalize_log(log.where(IS_OPEN)), profiles)
        .selectExpr("*", f"{is_candidate(settings)} AS candidate")
        .groupBy("screen_name")
        .agg(
            *exprs(
                "count(*) AS n_open",
                "count(created_at) AS n_dated",
                "count_if(candidate) AS n_engaged",
                "max(followers_count) AS followers_count",
                f"max(if(candidate, {_CANDIDATE_RANKING}, NULL)) AS best",
            )
        )
    )


def evaluate_eligibility(
    log: DataFrame, accounts: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Return each listed account with `gate` set to the first eligibility check it fails, or to `eligible`."""
    gate_expr = f"""CASE WHEN topost IS DISTINCT FROM 1 THEN 'switched_off'
                    WHEN logged IS NULL THEN 'not_in_log'
                    WHEN n_open < {settings.min_open_posts} THEN 'under_{settings.min_open_posts}'
                    WHEN n_dated < {settings.min_dated_posts} THEN 'under_{settings.min_dated_posts}'
                    WHEN profiled IS NULL THEN 'no_profile'
                    WHEN n_engaged = 0 THEN 'low_engagement'
                    ELSE 'eligible' END"""
    count_cols = ["n_open", "n_dated", "n_engaged"]
    return (
        deduplicate_accounts(accounts, "topost")
        .join(
            get_logged_names(log).selectExpr("*", "true AS logged"),
            "screen_name",
            "left",
        )
        .join(
            profiles.selectExpr("screen_name", "true AS profiled"),
            "screen_name",
            "left",
        )
        .join(_aggregate_open_posts(log, profiles, settings), "screen_name", "left")
        .fillna(0, count_cols)
        .selectExpr("screen_name", *count_cols, f"{gate_expr} AS gate")
    )


def evaluate_cooldown(log: DataFrame, settings: Settings) -> DataFrame:
    """Check whether each account has enough open posts and its cooldown period has elapsed."""
    return (
        log.groupBy("screen_name")
        .agg(
            *exprs(
                f"count_if({IS_OPEN}) AS n_open", "max(timestamp_post) AS last_post_at"
            )
        )
        .selectExpr(
            "*",
            f"{hours_between('last_post_at', literal(settings.run_time))} AS hours_since",
        )
        .selectExpr(
            "*",
            f"""n_open >= {settings.min_open_posts}
                AND coalesce(hours_since >= {literal(settings.cooldown_hours)}, true) AS may_post""",
        )
    )


def choose_posts(
    log: DataFrame, accounts: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per eligible account, with its selected post and candidate count."""
    chosen = (
        _aggregate_open_posts(log, profiles, settings)
        .where(
            f"n_open >= {settings.min_open_posts} AND n_dated >= {settings.min_dated_posts} AND n_engaged > 0"
        )
        .join(
            deduplicate_accounts(accounts, "topost").where("topost = 1"),
            "screen_name",
            "left_semi",
        )
    )
    if settings.enforce_cooldown:
        chosen = chosen.join(
            evaluate_cooldown(log, settings).where("may_post"),
            "screen_name",
            "left_semi",
        )
    return chosen.selectExpr(
        "screen_name",
        "best.log_seq",
        "best.status_id",
        "best.ratio",
        "n_engaged AS n_candidates",
        "followers_count",
    )


def replay_choices(
    log: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Replay post selection for each day of the log using the current thresholds, ignoring stored outcomes.

    Each selection closes its candidates, which determines when the next one occurs. Rows are pre-aggregated by account
    and day, so the sequential step scales with the number of days rather than the number of posts.
    """
    dated_rows = normalize_log(
        log.where("created_at IS NOT NULL AND timestamp_scrape IS NOT NULL")
    )
    daily_stats = (
        with_followers(dated_rows, profiles)
        .selectExpr(
            "*",
            f"{is_candidate(settings)} AS candidate",
            f"{utc_date('timestamp_scrape')} AS run_date",
        )
        .groupBy("screen_name", "run_date")
        .agg(
            *exprs(
                "count(*) AS n_open",
                "count_if(candidate) AS n_candidates",
                f"max(if(candidate, {_CANDIDATE_RANKING}, NULL)) AS best",
            )
        )
    )

    def is_eligible(day: str) -> str:
        return f"{day}.n_open >= {max(settings.min_open_posts, settings.min_dated_posts)} AND {day}.n_candidates > 0"

    prev_state = "try_element_at(so_far, -1)"
    next_state = f"""CASE
        WHEN size(so_far) = 0 THEN day
        WHEN {is_eligible(prev_state)} THEN struct(
            day.run_date AS run_date,
            day.n_open + {prev_state}.n_open - {prev_state}.n_candidates AS n_open,
            day.n_candidates AS n_candidates,
            day.best AS best)
        ELSE struct(
            day.run_date AS run_date,
            day.n_open + {prev_state}.n_open AS n_open,
            day.n_candidates + {prev_state}.n_candidates AS n_candidates,
            greatest(day.best, {prev_state}.best) AS best)
        END"""
    daily_states = f"aggregate(days, slice(days, 1, 0), (so_far, day) -> concat(so_far, array({next_state})))"
    return (
        daily_stats.groupBy("screen_name")
        .agg(
            expr(
                "sort_array(collect_list(struct(run_date, n_open, n_candidates, best))) AS days"
            )
        )
        .selectExpr("screen_name", f"explode({daily_states}) AS day")
        .where(is_eligible("day"))
        .selectExpr(
            "screen_name",
            "day.run_date",
            "day.best.log_seq",
            "day.best.status_id",
            "day.best.ratio",
            "day.n_open",
            "day.n_candidates",
        )
    )
