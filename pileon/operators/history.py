"""Compare posts with the bot's posting history for the same account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pileon.config import Settings
from pileon.functions import messages
from pileon.functions.sql import assign, exprs
from pileon.operators.joins import join_lookup, sample_for_skew
from pileon.operators.log import normalize_log
from pileon.operators.picking import get_top_n_per_group

_REFERENCE_TYPES = ("high", "low", "previous")


def get_posted_history(
    log: DataFrame, timestamp_col: str, *extra_exprs: str
) -> DataFrame:
    """Return one row per account the bot has posted about, with the reference posts that later messages cite.

    The references are the posts with the highest ratio, the lowest ratio and the latest `timestamp_col`. A post is
    never compared with itself, so each reference type also has a second-ranked post as a fallback. Each reference is a
    struct of `status_id`, `ratio` and `extra_exprs`, which may use those two columns and `timestamp_post`.
    """
    epoch_micros = f"unix_micros({timestamp_col})"
    sort_keys = {
        "high": ("ratio", "0L"),
        "low": ("-ratio", "0L"),
        "previous": ("0D", epoch_micros),
    }
    ranking_exprs = ", ".join(
        f"max(struct({ratio_key} AS size, {time_key} AS age, ~log_seq AS earliness, '{ref_type}' AS role, ratio, timestamp_post))"
        for ref_type, (ratio_key, time_key) in sort_keys.items()
    )
    per_post = (
        normalize_log(log.where("posted = 1"))
        .groupBy("screen_name", "status_id")
        .agg(expr(f"array({ranking_exprs}) AS claims"))
        .selectExpr("screen_name", "status_id", "inline(claims)")
    )
    top_posts = get_top_n_per_group(
        per_post,
        ["screen_name", "role"],
        [desc("size"), desc("age"), desc("earliness")],
        2,
    )
    pivot_exprs = (
        f"max(if(role = '{ref_type}' AND place = {rank}, past, NULL)) AS {ref_type}_{rank}"
        for ref_type in _REFERENCE_TYPES
        for rank in (1, 2)
    )
    references = top_posts.selectExpr(
        "*", f"struct(status_id, ratio, {', '.join(extra_exprs)}) AS past"
    )
    return references.groupBy("screen_name").agg(*exprs(*pivot_exprs))


def _compare_with_history(
    posts: DataFrame, praise_below: float, true_lows: bool
) -> DataFrame:
    """Add `high`, `low`, `previous` and `verdict` to posts already joined to the output of `get_posted_history`."""
    ref_exprs = {
        ref_type: f"if({ref_type}_1.status_id = status_id, {ref_type}_2, {ref_type}_1)"
        for ref_type in _REFERENCE_TYPES
    }
    return assign(
        assign(posts, **ref_exprs), verdict=messages.verdict(praise_below, true_lows)
    )


def with_messages(
    posts: DataFrame,
    log: DataFrame,
    settings: Settings,
    *,
    one_per_account: bool = False,
) -> DataFrame:
    """Add the bot's message to normalized log rows as `text_post`.

    With `one_per_account`, the join key cannot be skewed, so a plain join is used.
    """
    history = get_posted_history(log, "created_at", *messages.HISTORY_TEXT_EXPRS)
    if one_per_account:
        joined = posts.join(history, "screen_name", "left")
    else:
        joined = join_lookup(posts, history, "screen_name", "left", spread_by="log_seq")
    passthrough_cols = [name for name in posts.columns if name != "text_post"]
    with_verdicts = _compare_with_history(
        joined, settings.praise_below, settings.true_lows
    )
    return with_verdicts.selectExpr(
        *passthrough_cols, f"{messages.message(settings)} AS text_post"
    )


def compute_verdicts(
    posts: DataFrame, log: DataFrame, praise_below: float
) -> DataFrame:
    """Compute verdicts for normalized log rows against the true all-time high and low and the last message sent."""
    posted = log.where("posted = 1")
    post_keys = ["status_id", "screen_name"]
    account_counts = posted.groupBy("screen_name").agg(expr("count(*) AS n_posted"))
    post_counts = posted.groupBy(*post_keys).agg(expr("count(*) AS n_own"))
    history = get_posted_history(log, "timestamp_post", "timestamp_post").join(
        account_counts, "screen_name"
    )
    joined = join_lookup(posts, post_counts, post_keys, "left", spread_by="log_seq")
    joined = join_lookup(
        joined,
        history,
        "screen_name",
        "left",
        spread_by="log_seq",
        sample=sample_for_skew(posts),
    )
    return _compare_with_history(joined, praise_below, true_lows=True).selectExpr(
        "log_seq",
        "screen_name",
        "ratio",
        "coalesce(n_posted, 0) - coalesce(n_own, 0) AS n_past",
        "high.ratio AS past_high",
        "low.ratio AS past_low",
        "previous.ratio AS previous_ratio",
        "previous.timestamp_post AS previous_at",
        "verdict",
    )
