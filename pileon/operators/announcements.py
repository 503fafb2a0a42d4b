"""Match the announcements on the bot's timeline to the log rows they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.messages import OPENING_WORD
from pileon.functions.sql import assign, exprs
from pileon.functions.text import fingerprint
from pileon.operators.joins import can_broadcast, join_lookup, bloom_filter_rows
from pileon.operators.log import normalized_expr
from pileon.operators.picking import get_top_row_per_group
from pileon.schemas import BASE_COLUMNS

IS_ANNOUNCEMENT = f"startswith(text, '{OPENING_WORD}')"

_POST_KEY = ["status_id", "user_id", "screen_name"]
_NORMALIZED_KEY_EXPRS = {
    f"{name}_as_read": normalized_expr(name)
    for name in BASE_COLUMNS
    if name not in _POST_KEY
}
_SCORE_KEY = [*_POST_KEY, *_NORMALIZED_KEY_EXPRS]


def announcements(own_posts: DataFrame) -> DataFrame:
    """Return the bot's distinct posts that announce a ratio."""
    return own_posts.where(IS_ANNOUNCEMENT).distinct()


def get_quoted_ids(own_posts: DataFrame) -> DataFrame:
    return own_posts.where(IS_ANNOUNCEMENT).selectExpr("quoted_status_id AS status_id")


def match_announcements(
    log: DataFrame, quoted_rows: DataFrame, own_posts: DataFrame
) -> DataFrame:
    """Return one row per announced score (a log row's base columns), with the latest message that quotes its post.

    `quoted_rows` is a subset of the log that must include every row for the IDs from `get_quoted_ids`.
    Among log rows with the same text, only the one logged first can be matched.
    """
    messages = own_posts.where(IS_ANNOUNCEMENT).selectExpr(
        *(f"quoted_{name} AS {name}" for name in _POST_KEY),
        "status_id AS message_id",
        "text AS message",
        "created_at AS sent_at",
    )
    latest_messages = get_top_row_per_group(messages, _POST_KEY, "message_id")
    scores = assign(quoted_rows, **_NORMALIZED_KEY_EXPRS).selectExpr(
        "log_seq", *_SCORE_KEY
    )
    quoted = join_lookup(scores, latest_messages, _POST_KEY, spread_by="log_seq")
    text_key = f"{fingerprint('text_as_read')} AS text"
    candidates = bloom_filter_rows(
        log.selectExpr("log_seq", f"{normalized_expr('text')} AS text_as_read"),
        scores,
        ["text_as_read"],
    )
    combined = candidates.selectExpr(text_key, "log_seq").unionByName(
        quoted.selectExpr(
            text_key, "log_seq", "struct(log_seq, * EXCEPT (log_seq)) AS quoted"
        ),
        allowMissingColumns=True,
    )
    first_per_text = combined.groupBy("text").agg(
        *exprs("min(log_seq) AS first_seq", "min(quoted) AS quoted")
    )
    return first_per_text.where("quoted.log_seq = first_seq").selectExpr(
        "quoted.* EXCEPT (log_seq)"
    )


def record_announcements(log: DataFrame, matches: DataFrame) -> DataFrame:
    """Mark matched log rows as posted, with their message's ID, text and timestamp. Return only the changed rows."""
    updates = {
        "considered": "1",
        "posted": "1",
        "status_id_post": "string(message_id)",
        "text_post": "message",
        "timestamp_post": "sent_at",
    }
    joined = join_lookup(
        assign(log, **_NORMALIZED_KEY_EXPRS),
        matches,
        _SCORE_KEY,
        spread_by="log_seq",
        nulls_match=True,
    )
    outdated = joined.where(
        " OR ".join(
            f"{name} IS DISTINCT FROM {value}" for name, value in updates.items()
        )
    )
    return assign(outdated, **updates).selectExpr(*log.columns)


def unused_announcements(
    own_posts: DataFrame, quoted_rows: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the announcements that are not in `matches`, each with the first `reason` that applies."""
    output_cols = [
        "status_id",
        "created_at",
        "text",
        "reply_to_status_id",
        *(f"quoted_{name}" for name in _POST_KEY),
    ]
    # For each quoted post, find all of its authors in the log and the message matched to each, if any.
    combined = quoted_rows.selectExpr(*_POST_KEY).unionByName(
        matches.selectExpr(*_POST_KEY, "message_id"), True
    )
    by_author = combined.groupBy(
        *exprs("status_id AS quoted_status_id", "user_id", "screen_name")
    )
    authors = by_author.agg(
        *exprs("true AS is_logged", "max(message_id) AS message_id")
    )
    messages = own_posts.where(IS_ANNOUNCEMENT).selectExpr(*output_cols)
    is_author = (
        "coalesce(user_id = quoted_user_id AND screen_name = quoted_screen_name, false)"
    )
    reason = f"""CASE WHEN any({is_author} AND message_id = status_id) THEN NULL
                      WHEN quoted_status_id IS NULL THEN 'no_quote'
                      WHEN count(is_logged) = 0 THEN 'not_logged'
                      WHEN NOT any({is_author}) THEN 'author_mismatch'
                      WHEN NOT any({is_author} AND message_id IS NOT NULL) THEN 'repeated_text'
                      ELSE 'superseded' END AS reason"""
    if not can_broadcast(authors):
        messages = messages.distinct()
    joined = join_lookup(
        messages, authors, "quoted_status_id", "left", spread_by="status_id"
    )
    return joined.groupBy(*output_cols).agg(expr(reason)).where("reason IS NOT NULL")
