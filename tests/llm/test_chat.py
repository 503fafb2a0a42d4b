"""Tests for chat event replay and formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from pileon.llm.chat import (
    END,
    EVENT_KINDS,
    SEPARATOR,
    START,
    replay_events,
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def round_trip_events(spark, events, **options):
    parts = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA), **options
    ).sort("conv_id", "part", "section")
    loss_texts = extract_loss_texts(col("text"), col("loss_spans"))
    return parts.select(
        "*", parse_turns("text").alias("turns"), loss_texts.alias("loss")
    ).collect()


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(0)
    events = []
    texts = {}
    deleted = set()
    for seq in range(3000):
        key, kind = (rng.randrange(5), rng.randrange(100)), rng.choice(
            [*EVENT_KINDS, *["delta"] * 5, "ping", None]
        )
        events.append((*key, 0, seq, kind, "user", f"[{seq}]"))
        if kind == "delta":
            texts[key] = texts.get(key, "") + f"[{seq}]"
        elif kind in EVENT_KINDS:
            texts[key] = f"[{seq}]"
            (deleted.add if kind == "delete" else deleted.discard)(key)
    log = spark.createDataFrame(rng.sample(events + events[::3], 4000), EVENTS_SCHEMA)
    replayed = replay_events(
        with_conflicting_columns(log, "part", "event"), turns_per_part=7
    )
    assert_rows(
        replayed.select("conv_id", "turn", "text"),
        [(*key, texts[key]) for key in texts.keys() - deleted],
    )


def test_applies_chat_template_and_loss_mask(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Hi"),
        (1, 1, 0, 2, "message", "assistant", "Go away"),
        (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "H😀"),
        (1, 1, 0, 5, "delta", None, "llo"),
    ]
    [part] = round_trip_events(spark, events)
    assert (
        part.text
        == f"{START}user{SEPARATOR}Hi{END}{START}assistant{SEPARATOR}H😀llo{END}"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == ["H😀llo"]


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        START,
        SEPARATOR,
        END,
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        *"\\<|>\n$0",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(500)]
        + EDGE_CASE_TEXTS
        + ["x" * 10**6]
    )
    turns = [
        ("assistant" if i % 2 else texts[i // 2], text) for i, text in enumerate(texts)
    ]
    parts = round_trip_events(
        spark,
        [(1, i, 0, 0, "message", *turn) for i, turn in enumerate(turns)],
        turns_per_part=50,
    )
    assert len(parts) == 11
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        (role, text or "") for role, text in turns
    ]
    assert [text for part in parts for text in part.loss] == [
        text or "" for text in texts[1::2]
    ]
    full_text = "".join(part.text for part in parts)
    assert [full_text.count(token) for token in fragments[:7]] == [len(turns)] * 3 + [
        0
    ] * 4


def test_skewed_turn_is_split_into_sections_without_changing_content(
    spark, as_if_large
):
    events = [
        (1, turn, i, 0, "message", "assistant", f"{i % 70}")
        for turn in (None, 30)
        for i in range(300)
    ]
    events += [(1, 0, 0, 1, "delta", None, "again")] * 400 + [
        (1, 99, 0, 0, "message", "user", "last")
    ]
    events += [(None, turn, 0, 0, "message", "user", "other") for turn in range(40)]
    unsplit, split = (
        round_trip_events(spark, events, turns_per_part=20, crowd=skew_threshold)
        for skew_threshold in (10**6, 100)
    )
    assert (
        max(len(part.turns) for part in unsplit) == 300
        and max(len(part.turns) for part in split) == 20
    )
    for column in ("text", "turns", "loss"):
        assert [item for part in split for item in part[column]] == [
            item for part in unsplit for item in part[column]
        ]


@pytest.mark.parametrize("crowd", [10**6, 1], ids=["usual", "crowded"])
@pytest.mark.parametrize(
    "turns", [(0, 0, 1, 1), (None,) * 4], ids=["a turn per exchange", "no turns"]
)
def test_messages_within_turn_are_ordered_by_first_event(spark, turns, crowd):
    messages = [
        ("user", "Q1"),
        ("assistant", "A1"),
        ("user", "Q2"),
        ("assistant", "A2"),
    ]
    events = [
        (1, turn, -seq, seq, "message", *message)
        for seq, (turn, message) in enumerate(zip(turns, messages))
    ]
    parts = round_trip_events(
        spark,
        [*events, (1, turns[0], 0, 9, "edit", None, "Q1")],
        turns_per_part=3,
        crowd=crowd,
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == messages


def test_skew_handling_preserves_message_with_many_superseded_events(
    spark, as_if_large
):
    rng = random.Random(2)
    events = [
        (1, None, None, n, rng.choice(EVENT_KINDS), rng.choice(["user", None]), str(n))
        for n in range(3000)
    ]
    events += [
        (1, None, None, 3000, "edit", None, "a"),
        (1, None, None, 3001, "delta", None, "b"),
    ]
    events += [(1, None, 7, 5, "delta", "assistant", "begun later")]
    for skew_threshold in (10**6, 100):
        [part] = round_trip_events(spark, events, crowd=skew_threshold)
        assert [tuple(turn) for turn in part.turns] == [
            ("user", "ab"),
            ("assistant", "begun later"),
        ]


def test_message_order_ties_are_broken_by_role_and_text(spark):
    messages = [("assistant", "z"), ("user", "a"), ("user", "b"), ("user", "b")]
    [part] = round_trip_events(
        spark,
        [(1, 0, -i, 5, "message", *message) for i, message in enumerate(messages)],
    )
    assert [tuple(turn) for turn in part.turns] == messages


def test_handles_nulls_ties_and_empty_log(spark):
    events = [
        (None, 0, 2, None, "message", "user", "a"),
        (None, 0, 1, 7, "delta", "user", "c"),
        (None, 0, 1, 7, "edit", "user", "b"),
        (None, None, None, None, "message", None, None),
    ]
    [first, second] = round_trip_events(spark, events)
    assert [tuple(turn) for turn in first.turns + second.turns] == [
        ("", ""),
        ("user", "a"),
        ("user", "bc"),
    ]
    assert round_trip_events(spark, []) == []
