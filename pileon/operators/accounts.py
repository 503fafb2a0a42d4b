"""Transformations for the account list and its lookup tables: tones, moods and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.functions.sql import exprs
from pileon.functions.text import fold_case, tone_to_mood
from pileon.operators.columns import filter_column_names, prefix_columns
from pileon.operators.joins import join_lookup
from pileon.operators.picking import get_top_row_per_group, get_latest_version


def get_tracked_names(accounts: DataFrame) -> DataFrame:
    """Return the distinct screen names whose posts are scored: those with `toscrape = 1` on any line."""
    return (
        accounts.where("toscrape = 1 AND screen_name IS NOT NULL")
        .select("screen_name")
        .distinct()
    )


def deduplicate_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by screen name, keeping the given columns from the first line, which takes precedence."""
    named_accounts = accounts.where("screen_name IS NOT NULL").selectExpr(
        "screen_name", "line_no", *columns
    )
    return get_top_row_per_group(named_accounts, ["screen_name"], "~line_no")


def get_logged_names(log: DataFrame) -> DataFrame:
    return log.select("screen_name").distinct()


def with_work_list_flags(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Add the `in_scrape_list` and `in_post_list` flags, each true on at most one line per screen name."""
    name_stats = (
        accounts.groupBy("screen_name")
        .agg(
            *exprs(
                "min(line_no) AS first_line",
                "min(if(toscrape = 1, line_no, NULL)) AS first_scraped_line",
            )
        )
        .join(
            get_logged_names(log).selectExpr("*", "true AS logged"),
            "screen_name",
            "left",
        )
    )
    return join_lookup(
        accounts, name_stats, "screen_name", spread_by="line_no", nulls_match=True
    ).selectExpr(
        *accounts.columns,
        "screen_name IS NOT NULL AND line_no <=> first_scraped_line AS in_scrape_list",
        "coalesce(line_no = first_line AND topost = 1 AND logged, false) AS in_post_list",
    )


def with_moods(accounts: DataFrame, tones: DataFrame) -> DataFrame:
    """Add `user_mood` and `audience_mood` with null-safe joins. A duplicate tone duplicates the matching accounts."""
    for role in ("user", "audience"):
        moods = prefix_columns(tones, f"{role}_")
        accounts = join_lookup(
            accounts,
            moods,
            f"{role}_tone",
            "left",
            spread_by="line_no",
            nulls_match=True,
        )
    return accounts


def get_distinct_tones(accounts: DataFrame) -> DataFrame:
    """Return each distinct value of the account list's tone columns, including null, with its mood."""
    tones = accounts.selectExpr(
        f"explode(array({', '.join(filter_column_names(accounts.columns, '_tone$'))})) AS tone"
    )
    return tones.distinct().selectExpr("tone", f"{tone_to_mood('tone')} AS mood")


def get_current_profiles(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the profile of each tracked name's latest owner. Names are case-insensitive, as on the platform."""
    name_key = f"{fold_case('screen_name')} AS name"
    output_cols = [
        "screen_name",
        "followers_count",
        "statuses_count",
        "display_name",
        "description",
    ]
    users = get_latest_version(
        lookups.selectExpr("user_id", "looked_up_at", *output_cols),
        "user_id",
        "looked_up_at",
    )
    latest_owners = get_top_row_per_group(
        users.selectExpr("*", name_key), ["name"], "struct(looked_up_at, user_id)"
    )
    tracked_names = accounts.where("toscrape = 1").selectExpr(name_key).distinct()
    return latest_owners.join(tracked_names, "name", "left_semi").selectExpr(
        *output_cols, "'' AS list_name"
    )


def with_followers(
    log: DataFrame, profiles: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Add the account's `followers_count` to each log row, or null if the account has no profile."""
    followers = profiles.selectExpr("screen_name", "followers_count")
    return join_lookup(
        log, followers, "screen_name", "left", spread_by="log_seq", sample=sample
    )
