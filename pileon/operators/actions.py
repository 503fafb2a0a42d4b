"""Build the bot's platform actions as rows for a separate sender. This module makes no network calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pileon.config import NOT_SENT, Settings
from pileon.functions.messages import format_greeting
from pileon.functions.sql import assign, exprs
from pileon.functions.text import post_url
from pileon.operators.log import normalize_log
from pileon.operators.timeline import get_latest_posts


def _steps(actions: list[str], text: str) -> str:
    """Return SQL for an array of (step_no, action, message). `message` is null for actions that publish no text."""
    steps = (
        f"struct({step_no} AS step_no, '{action}' AS action, "
        f"{text if action in ('retweet', 'quote', 'reply') else 'string(NULL)'} AS message)"
        for step_no, action in enumerate(actions, 1)
    )
    return f"array({', '.join(steps)})"


def prepare_messages(messages: DataFrame, settings: Settings) -> DataFrame:
    """Finalize each `text_post`, and record whether it can be sent in `status_id_post` and `error`.

    A quote must end with the post's URL. A message over the length limit is marked as not sent and does not fail the job.
    """
    if settings.switches.quote:
        messages = assign(
            messages, text_post=f"concat(text_post, ' ', {post_url(settings.site_url)})"
        )
    too_long = f"char_length(text_post) > {settings.max_message_length}"
    should_skip = too_long if settings.send and settings.switches.actions else "true"
    return assign(
        messages,
        status_id_post=f"if({should_skip}, '{NOT_SENT}', '')",
        error=f"if({too_long}, 'too_long', NULL)",
    )


def build_action_steps(prepared: DataFrame, settings: Settings) -> DataFrame:
    """Explode each message from `prepare_messages` into one row per action. Skipped messages get only `none`."""
    noop_steps = _steps(["none"], "text_post")
    steps = _steps(settings.switches.actions or ["none"], "text_post")
    return prepared.selectExpr(
        "*", f"inline(if(status_id_post = '{NOT_SENT}', {noop_steps}, {steps}))"
    ).selectExpr(
        "log_seq",
        "step_no",
        "action",
        "screen_name",
        "status_id",
        "message",
        "status_id_post",
        "error",
    )


def build_top_ratio_actions(log: DataFrame) -> DataFrame:
    """Build the retweet, reply and favorite actions that announce the highest ratio in the log."""
    output_cols = ["log_seq", "screen_name", "status_id", "ratio"]
    return (
        normalize_log(log.selectExpr(*output_cols))
        .orderBy(desc("ratio"), "log_seq")
        .limit(1)
        .selectExpr("*", f"{format_greeting(2)} AS text_post")
        .selectExpr(
            *output_cols,
            f"inline({_steps(['retweet', 'reply', 'favorite'], 'text_post')})",
        )
        .selectExpr("step_no", "action", *output_cols, "message")
    )


def delivery_states(
    log: DataFrame, own_posts: DataFrame, own_favorites: DataFrame, max_length: int
) -> DataFrame:
    """Reconcile posts logged as posted against the bot's activity, returning a `state` for each favorite and reply.

    The state is `repeated` or `sent` if the action was found. Otherwise it is `resend`, with the `message` from the
    post's latest record, unless that is empty (`no_text`) or `too_long`. A bot post that replies to or quotes the post
    counts as its reply.
    """
    records = log.where("posted = 1").selectExpr(
        "status_id", "struct(log_seq, screen_name, text_post) AS record"
    )
    target = "explode(array(reply_to_status_id, quoted_status_id)) AS status_id"
    replies = (
        own_posts.where("NOT is_retweet")
        .selectExpr("status_id AS answer", target)
        .where("status_id IS NOT NULL")
    )
    favorites = own_favorites.selectExpr("status_id", "1L AS favorited")
    state = f"""CASE WHEN n_found > 1 THEN 'repeated'
                     WHEN n_found = 1 THEN 'sent'
                     WHEN action = 'reply' AND coalesce(text_post, '') = '' THEN 'no_text'
                     WHEN action = 'reply' AND char_length(text_post) > {max_length} THEN 'too_long'
                     ELSE 'resend' END"""
    return (
        records.unionByName(replies.distinct(), allowMissingColumns=True)
        .unionByName(favorites, allowMissingColumns=True)
        .groupBy("status_id")
        .agg(
            *exprs(
                "max(record) AS record",
                "struct('favorite' AS action, coalesce(max(favorited), 0) AS n, bigint(NULL) AS sent) AS favorite",
                "struct('reply' AS action, count(answer) AS n, max(answer) AS sent) AS reply",
            )
        )
        .where("record IS NOT NULL")
        .selectExpr(
            "status_id",
            "record.*",
            "inline(array(favorite, reply)) AS (action, n_found, sent_status_id)",
        )
        .selectExpr(
            "status_id",
            "action",
            "log_seq",
            "screen_name",
            "n_found",
            "sent_status_id",
            f"{state} AS state",
            "if(action = 'reply' AND state = 'resend', text_post, NULL) AS message",
        )
    )


def union_own_activity(own_posts: DataFrame, own_favorites: DataFrame) -> DataFrame:
    """Union the bot's timeline and favorites, recording each row's source in `origin`."""
    timeline = own_posts.selectExpr("'timeline' AS origin", "*")
    return timeline.unionByName(
        own_favorites.selectExpr("'favorites' AS origin", "*"), allowMissingColumns=True
    )


def get_latest_favorites(own_favorites: DataFrame, n: int) -> DataFrame:
    """Return the `n` newest posts that each bot favorited. Duplicates keep their maximum counts, as counts only grow."""
    key_cols = ["favorited_by", "status_id"]
    count_cols = ["favorite_count", "retweet_count"]
    other_cols = [
        name for name in own_favorites.columns if name not in key_cols + count_cols
    ]
    latest = f"max(struct({', '.join(count_cols + other_cols)}))"
    aggs = [
        *(f"max({name}) AS {name}" for name in count_cols),
        *(f"{latest}.{name} AS {name}" for name in other_cols),
    ]
    deduplicated = own_favorites.groupBy(key_cols).agg(*exprs(*aggs))
    return get_latest_posts(
        deduplicated.select(own_favorites.columns), n, "favorited_by"
    )


def get_retweets_to_delete(activity: DataFrame) -> DataFrame:
    """Return the bot's retweets, deduplicated by `status_id` so that none is deleted twice."""
    retweets = activity.where("is_retweet").groupBy("status_id")
    return retweets.agg(*exprs("min(created_at) AS created_at", "count(*) AS n_rows"))
