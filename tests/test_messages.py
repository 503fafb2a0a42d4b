"""Tests for message text and the actions that send it."""

from dataclasses import replace

import pytest

from pileon.config import ActionFlags
from pileon.operators.actions import build_action_steps, prepare_messages
from pileon.operators.history import with_messages
from pileon.operators.log import normalize_log
from pileon.queries.trial import DEFAULT_SETTINGS
from tests.comparing import assert_rows
from tests.rows import INF, NAN, ago, announced_row, make_df, logged

HISTORY = [
    announced_row(1, ratio=2.125, timestamp_post=ago(12)),
    announced_row(2, ratio=0.5, timestamp_post=ago(5)),
    announced_row(3, ratio=1.0625, timestamp_post=None),
]
FIRST = "This is the first time I've scored you. Be aware of your ratio with future tweets! "


def messages(spark, posts: list[dict], **overrides) -> list[str]:
    log_df = make_df(spark, "score_log", HISTORY + posts)
    drafts_df = with_messages(
        normalize_log(log_df.where("posted = 0")),
        log_df,
        replace(DEFAULT_SETTINGS, **overrides),
    )
    return [
        row.text_post
        for row in sorted(drafts_df.select("log_seq", "text_post").collect())
    ]


def test_default_message_text(spark):
    posts = [
        logged(10, "bo", ratio=0.0005),
        logged(11, ratio=NAN),
        logged(12, ratio=INF),
        logged(13, ratio=1.5),
        logged(14, ratio=2.125),
        logged(15, ratio=1.5, status_id=1),
    ]
    prefix = "Congratulations @ann on your ratio of"
    assert messages(spark, posts) == [
        f"Congratulations @bo on your ratio of 0.001! {FIRST}",
        "You've been doing a good job with keeping your ratio low since the last time I tweeted about you (at NA). "
        "Keep it up! ",
        f"{prefix} Inf! This ratio breaks your previous all-time HIGH (2.12 at 05:01 PM, 02/29/2024)! ",
        f"{prefix} 1.500! This ratio breaks your previous all-time LOW (2.12 at 12:01 AM, 03/01/2024)! ",
        f"{prefix} 2.125! This ratio is HIGHER than the one (1.062) I tweeted about last (at NA)! ",
        f"{prefix} 1.500! This ratio breaks your previous all-time HIGH (1.06 at NA)! ",
    ]


def test_true_lows_compares_against_historical_minimum_ratio(spark):
    posts = [logged(10, ratio=0.25), logged(11, ratio=0.5), logged(12, ratio=1.5)]
    assert [
        text.split("! ", 1)[1] for text in messages(spark, posts, true_lows=True)
    ] == [
        "This ratio breaks your previous all-time LOW (0.50 at 12:01 AM, 03/01/2024)! ",
        "This ratio is LOWER than the one (1.062) I tweeted about last (at NA)! ",
        "This ratio is HIGHER than the one (1.062) I tweeted about last (at NA)! ",
    ]


@pytest.mark.parametrize(
    ("switches", "actions"),
    [
        (ActionFlags(), ["favorite", "reply"]),
        (ActionFlags(favorite=False, retweet=True), ["retweet", "reply"]),
        (ActionFlags(quote=True), ["favorite", "quote"]),
        (ActionFlags(favorite=False, reply=False), []),
    ],
)
def test_action_flags_are_independent_except_quote_overrides_reply(switches, actions):
    assert switches.actions == actions


def test_length_limit_counts_code_points(spark):
    log_df = make_df(
        spark,
        "score_log",
        [announced_row(1, text_post="😀" * 280), announced_row(2, text_post="x" * 281)],
    )
    prepared_df = prepare_messages(log_df, DEFAULT_SETTINGS)
    steps_df = build_action_steps(prepared_df, DEFAULT_SETTINGS).select(
        "log_seq", "action", "status_id_post", "error"
    )
    assert_rows(
        steps_df,
        [
            (1, "favorite", "", None),
            (1, "reply", "", None),
            (2, "none", "-42", "too_long"),
        ],
    )
