"""Rebuild conversations from their event logs, and render them as training text with a loss mask.

An event has the columns conv_id, turn (the message's position in the conversation), message_id, seq (the event's
position in the log), kind, role and text. The kinds are:

    message, edit, regenerate   reset the message to this text
    delta                       append this streamed text
    delete                      remove the message, unless a later event resets it

Conversations are split into parts with a bounded number of turns, so long ones are distributed across tasks. A skewed
part, e.g. one whose messages share a turn or have a null turn, is replayed per message and split into sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    floor,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from pileon.llm.frames import let, or_empty
from pileon.operators.joins import join_lookup, bloom_filter_rows
from pileon.operators.ordering import rank_in_groups
from pileon.session import materialize, materialize_counting

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]
_MESSAGE_ORDER = ["turn", "seq", "role", "text"]
# Matches a backslash, or the first character of a special token from this or another common chat template.
_ESCAPE_PATTERN = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Escape special tokens by inserting a backslash after their first character, and double existing backslashes."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def replay_events(events: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Return each message's final state: conv_id, part, turn, message_id, the `seq` of its first event, role and text.

    Events are deduplicated. Extra columns and events with an unknown or null kind are ignored. A null seq sorts first,
    and deltas sort last among events with the same seq. The latest non-null role is used, and a null text or role
    becomes an empty string. Null IDs and turns are treated as ordinary key values.
    """
    return _replay_log(_build_event_log(events, turns_per_part))


def _build_event_log(events: DataFrame, turns_per_part: int) -> DataFrame:
    part = floor(col("turn") / turns_per_part).alias("part")
    event = struct(
        "seq",
        (col("kind") == "delta").alias("appends"),
        "kind",
        or_empty("text").alias("text"),
        "role",
    )
    return events.where(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id", part, "turn", "message_id", event.alias("event")
    )


def _compact_log(log: DataFrame) -> DataFrame:
    """Keep each message's first event, its latest event with a role, and all events from its last reset onward."""
    markers = log.groupBy(*_MESSAGE_KEYS).agg(
        expr("min(event) AS began"),
        expr("max(if(event.role IS NULL, NULL, event)) AS named"),
        expr("max(if(event.appends, NULL, event)) AS restarted"),
    )
    joined = join_lookup(
        log, markers, _MESSAGE_KEYS, spread_by="event", nulls_match=True
    )
    return joined.where(
        "event = began OR event = named OR restarted IS NULL OR event >= restarted"
    ).select(log.columns)


def _replay_log(log: DataFrame) -> DataFrame:
    histories = log.groupBy(*_MESSAGE_KEYS).agg(
        sort_array(collect_set("event")).alias("history")
    )
    # The last reset overwrites all earlier text, so replay only that event and the deltas after it.
    history = col("history")
    last_reset_pos = array_max(
        transform(history, lambda event, i: when(event["appends"], 1).otherwise(i + 1))
    )
    replayed = histories.withColumn(
        "live", F.slice(history, last_reset_pos, size(history))
    )
    return replayed.where(col("live")[0]["kind"] != "delete").select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        history[0]["seq"].alias("seq"),
        or_empty(try_element_at(array_compact(history["role"]), lit(-1))).alias("role"),
        array_join("live.text", "").alias("text"),
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the formatted `text` and its `loss_spans` for each conv_id, part and `section`.

    A span holds the (start, end) code point offsets of one `trained_role` message body. Messages in the same turn are
    ordered by `seq`, so later edits do not reorder them, and then by role and text. A missing `section` or `seq` column
    defaults to 0.
    """
    messages = messages.withColumns(
        {
            name: expr("0L")
            for name in ("section", "seq")
            if name not in messages.columns
        }
    )
    header = concat(lit(START), escape(col("role")), lit(SEPARATOR))
    escaped = messages.withColumns({"header": header, "body": escape(col("text"))})
    window = Window.partitionBy(*_PART_KEYS, "section").orderBy(*_MESSAGE_ORDER)
    length = F.length("header") + F.length("body") + len(END)
    with_offsets = escaped.withColumn(
        "end",
        F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0)) - len(END),
    )
    turn = struct("end", concat("header", "body", lit(END)).alias("text"))
    span = when(
        col("role") == trained_role,
        struct((col("end") - F.length("body")).alias("start"), "end"),
    )
    return with_offsets.groupBy(*_PART_KEYS, "section").agg(
        array_join(sort_array(collect_list(turn))["text"], "").alias("text"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = 64, crowd: int = 2**14
) -> DataFrame:
    """Replay events and render the messages. Concatenating texts in part and section order gives a full conversation.

    `crowd` is the skew threshold: parts with at most that many events are shuffled once. Larger parts are distributed
    across tasks in sections of `turns_per_part` messages, which only changes how the text is split into rows. Empty
    input produces no rows.
    """
    log = _build_event_log(events, turns_per_part)
    skewed_keys, counts = materialize_counting(
        log.groupBy(*_PART_KEYS).count().where(f"count > {crowd}"), parts="true"
    )
    unskewed_log = (
        bloom_filter_rows(log, skewed_keys, _PART_KEYS, rejects=True)
        if counts["parts"]
        else log
    )
    rendered = render_messages(_replay_log(unskewed_log.repartition(*_PART_KEYS)))
    if not counts["parts"]:
        return rendered
    messages = materialize(
        _replay_log(
            _compact_log(bloom_filter_rows(log, skewed_keys, _PART_KEYS).distinct())
        )
    )
    ranked = rank_in_groups(
        messages,
        _PART_KEYS,
        [*_MESSAGE_ORDER, "message_id"],
        rank="place",
        size="n_messages",
    )
    return rendered.unionByName(
        render_messages(
            ranked.selectExpr("*", f"(place - 1) div {turns_per_part} AS section")
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, SEPARATOR, 1), START, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, SEPARATOR, -1)).alias("text"),
        )

    turns = split(formatted, rf"\Q{END}\E")
    return transform(
        let(turns, lambda segments: F.slice(segments, 1, size(segments) - 1)),
        parse_turn,
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans.cast("array<struct<start: int, end: int>>"),
        lambda span: unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
