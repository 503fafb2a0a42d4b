"""The posting job: select each eligible account's worst-ratio post, compose a message, and record the outcome."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from pileon.config import NOT_SENT, Settings
from pileon.functions.engagement import HAS_MESSAGE, IS_OPEN
from pileon.functions.sql import assign, literal
from pileon.functions.times import format_file_timestamp
from pileon.operators.actions import (
    build_action_steps,
    delivery_states,
    union_own_activity,
    prepare_messages,
    get_retweets_to_delete,
)
from pileon.operators.checks import (
    VIOLATES_ANY_RULE,
    check_at_most_one_row,
    rule_violations,
)
from pileon.operators.gates import choose_posts
from pileon.operators.history import with_messages
from pileon.operators.joins import build_id_filter
from pileon.operators.log import normalize_log
from pileon.operators.outcomes import record_choices
from pileon.plans.lookups import read_lookup
from pileon.plans.reports import write_report
from pileon.plans.selection import select_accounts
from pileon.plans.stored_log import (
    LAST_POST,
    back_up_log,
    build_view,
    change_log_rows,
    read_log,
)
from pileon.session import cached, run_in_parallel, scratch_scope
from pileon.sources.store import Store
from pileon.sources.tables import Tables

MESSAGES = "messages"
"""Messages from the latest posting run, one per account. A run for specific names writes to a separate table."""

DRAFTS = "draft_messages"
"""The messages that the latest dry run would have sent."""

ACTIONS = "actions"
"""Every action planned so far, with its run timestamp, for a sender to execute."""

UNRECORDED_ACTIONS = "unrecorded_actions"
"""Planned actions for posts that the log no longer marks as posted, e.g. after a restore."""

RESENDS = "resend_actions"
"""Recorded actions that were never delivered, each requeued once for a sender to execute."""

DELIVERY_STATES = "delivery_states"
DELIVERY_PROBLEMS = "delivery_problems"
DELETIONS = "delete_actions"
VIOLATIONS = "rule_violations"


def post_about_accounts(
    tables: Tables,
    store: Store,
    settings: Settings,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Run the posting job for all listed accounts, or for `names`, and return its messages.

    With `settings.send` disabled this is a dry run: the messages are reported, but the log, its views and the actions
    are unchanged. An account whose message is withheld keeps its open rows. Rerunning a completed run is a no-op.
    """
    accounts, job = select_accounts(tables, store, "post", names)
    log = read_log(store)
    profiles = read_lookup(tables, store, "profiles")
    run_timestamp = format_file_timestamp(settings.run_time)
    messages_table = MESSAGES + job.removeprefix("post")
    if settings.send and store.finished(job, run_timestamp):
        return store.read(messages_table)

    # Posted and invalid rows are few, so cache them, keeping their text only if a view must be built. Open rows can be
    # most of the log, so each step reads only the columns it needs from them and skips row groups with no open rows.
    posted_or_invalid = normalize_log(log).where(
        f"posted = 1 OR {HAS_MESSAGE} OR {VIOLATES_ANY_RULE}"
    )
    if store.has(LAST_POST) or not settings.send:
        posted_or_invalid = assign(posted_or_invalid, text="string(NULL)")

    def validate_log() -> None:
        violations = rule_violations(posted_or_invalid)
        write_report(
            store,
            VIOLATIONS,
            violations,
            "breach(es) of the log's rules",
            stop=settings.stop_on_violations,
        )
        if store.has(LAST_POST) and not settings.send:
            check_at_most_one_row(
                store.read(LAST_POST), f"an account in {LAST_POST}", per=["screen_name"]
            )

    def draft_messages() -> DataFrame:
        selected_posts = choose_posts(log, accounts, profiles, settings)
        drafts = prepare_messages(
            with_messages(
                selected_posts, posted_or_invalid, settings, one_per_account=True
            ),
            settings,
        )
        if settings.send:
            return write_report(store, messages_table, drafts, "message(s) drafted")
        return write_report(store, DRAFTS, drafts, "message(s) would have been sent")

    with store.run(job if settings.send else None, run_timestamp), scratch_scope(
        store.spark
    ), cached(posted_or_invalid):
        if settings.send:
            back_up_log(store, settings, job, settings.keep_daily_backups)
        _, messages = run_in_parallel(store.spark, validate_log, draft_messages)
        if settings.send:
            _record_outcomes(store, log, posted_or_invalid, messages, settings)
    return messages


def _record_outcomes(
    store: Store,
    log: DataFrame,
    posted_or_invalid: DataFrame,
    messages: DataFrame,
    settings: Settings,
) -> None:
    """Write the outcomes and queue the actions. The view rewrite validates that it had one message per account."""
    sent_messages = messages.where(f"status_id_post <> '{NOT_SENT}'")

    def write_outcomes() -> None:
        closed_rows = change_log_rows(
            store, record_choices(log, sent_messages, settings), log.where(IS_OPEN)
        )
        if not store.has(LAST_POST):
            message_rows = posted_or_invalid.where(HAS_MESSAGE)
            new_message_rows = closed_rows.where(HAS_MESSAGE)
            message_rows = message_rows.join(
                new_message_rows, "log_seq", "left_anti"
            ).unionByName(new_message_rows)
            store.replace(LAST_POST, build_view(LAST_POST, message_rows))

    run_in_parallel(
        store.spark,
        write_outcomes,
        lambda: queue_actions(store, build_action_steps(messages, settings), settings),
    )


def queue_actions(store: Store, steps: DataFrame, settings: Settings) -> None:
    """Append rows from `build_action_steps` to `ACTIONS`, skipping actions already queued for the same post."""
    if store.has(ACTIONS):
        queued_actions = build_id_filter(steps)(store.read(ACTIONS))
        steps = steps.join(
            queued_actions, ["status_id", "screen_name", "action"], "left_anti"
        ).select(steps.columns)
    with store.run():
        store.append(
            ACTIONS,
            steps.selectExpr("*", f"{literal(settings.run_time)} AS planned_at"),
        )


def report_unrecorded_actions(store: Store) -> DataFrame:
    """Write the `UNRECORDED_ACTIONS` report. The actions stay queued, since a sender may have executed them."""
    actions = store.read(ACTIONS).where("action <> 'none'")
    posted_keys = (
        read_log(store)
        .where("posted = 1")
        .select("status_id", "screen_name")
        .distinct()
    )
    with store.run():
        unrecorded = actions.join(posted_keys, posted_keys.columns, "left_anti")
        return write_report(
            store,
            UNRECORDED_ACTIONS,
            unrecorded,
            "planned action(s) are not recorded in the log",
        )


def resend_missing(tables: Tables, store: Store, settings: Settings) -> DataFrame:
    """Reconcile the log with the bot's activity, queue `RESENDS`, and return each recorded action's delivery state.

    Messages that were sent more than once or cannot be resent are reported. The log is not modified.
    """
    states = delivery_states(
        read_log(store),
        tables["own_posts"],
        tables["own_favorites"],
        settings.max_message_length,
    )
    with store.run():
        states = store.replace(DELIVERY_STATES, states)
        undelivered = states.where("state = 'resend'").select(
            "status_id", "action", "log_seq", "screen_name", "message"
        )
        if store.has(RESENDS):
            undelivered = undelivered.join(
                store.read(RESENDS), ["status_id", "action"], "left_anti"
            )
        problems = states.where("state NOT IN ('sent', 'resend')").drop("message")
        run_in_parallel(
            store.spark,
            lambda: store.append(
                RESENDS,
                undelivered.selectExpr(
                    "*", f"{literal(settings.run_time)} AS planned_at"
                ),
            ),
            lambda: write_report(
                store,
                DELIVERY_PROBLEMS,
                problems,
                "message(s) were repeated or cannot be sent again",
            ),
        )
    return states


def plan_retweet_cleanup(tables: Tables, store: Store) -> DataFrame:
    """Write a delete action for every retweet in the bot's own activity."""
    retweets = get_retweets_to_delete(
        union_own_activity(tables["own_posts"], tables["own_favorites"])
    )
    with store.run():
        return store.replace(DELETIONS, retweets.selectExpr("'delete' AS action", "*"))
