"""Queries for selecting posts, composing messages and planning actions."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pileon.config import Settings, ActionFlags
from pileon.functions.engagement import HAS_MESSAGE, IS_OPEN
from pileon.operators import actions, gates, history
from pileon.operators.log import normalize_log
from pileon.plans.daily import redo_day, run_day
from pileon.plans.posting import (
    ACTIONS,
    plan_retweet_cleanup,
    post_about_accounts,
    queue_actions,
    resend_missing,
)
from pileon.plans.stored_log import (
    LAST_POST,
    LAST_SCRAPE,
    LOG,
    read_log,
    snapshot_log,
    get_or_build_view,
)
from pileon.queries.trial import DEFAULT_SETTINGS, create_scratch_store
from pileon.schemas import OUTCOME_COLUMNS
from pileon.sources.tables import Tables

_SWITCH_PRESETS = {
    "default": ActionFlags(),
    "all": ActionFlags(favorite=True, retweet=True, quote=True, reply=True),
    "off": ActionFlags(favorite=False, retweet=False, quote=False, reply=False),
}


def choose_and_record(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each eligible account's highest-ratio candidate, mark its candidates as considered and return the log."""
    tables, store = create_scratch_store(spark, data_dir, LOG)
    post_about_accounts(tables, store, settings)
    return normalize_log(read_log(store)).selectExpr(
        "log_seq", "screen_name", "status_id", "ratio", *OUTCOME_COLUMNS
    )


def post_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the posting job with sending disabled and return the draft messages."""
    drafts = post_about_accounts(
        *create_scratch_store(spark, data_dir, LOG), replace(settings, send=False)
    )
    return drafts.selectExpr(
        "screen_name",
        "log_seq",
        "status_id",
        "ratio",
        "n_candidates",
        "status_id_post",
        "text_post",
    )


def daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run daily scoring and then posting on the same stored log, and return a per-account summary."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    return run_day(
        spark, replace(settings, data_dir=str(data_dir), store_dir=store.root)
    )


def restore_and_redo_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a day with no maturity delay, roll it back, rerun it with the delay and return a per-account summary."""
    _, store = create_scratch_store(spark, data_dir, LOG)
    settings = replace(
        settings, data_dir=str(data_dir), store_dir=store.root, report_names=True
    )
    for view in (LAST_SCRAPE, LAST_POST):
        get_or_build_view(store, view)
    backup = snapshot_log(store, "before-the-day", held=True)
    misconfigured_run = run_day(spark, replace(settings, maturity_hours=0))
    rolled_back = misconfigured_run.selectExpr(
        "screen_name", "n_added AS n_undone", "chosen_status_id AS undone_status_id"
    )
    rerun = redo_day(spark, settings, backup)
    store.refresh()
    action_counts = (
        store.read(ACTIONS)
        .groupBy("screen_name")
        .count()
        .withColumnRenamed("count", "n_actions")
    )
    summary = rolled_back.join(rerun, "screen_name", "full").join(
        action_counts, "screen_name", "left"
    )
    return summary.fillna(
        0, [name for name in summary.columns if name.startswith("n_")]
    )


def eligibility_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each listed account is eligible for posting, or the first eligibility check it fails."""
    tables = Tables(spark, data_dir)
    return gates.evaluate_eligibility(
        tables[LOG], tables["accounts"], tables["profiles"], settings
    )


def cooldown_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each account has enough open posts and is past its cooldown period."""
    return gates.evaluate_cooldown(Tables(spark, data_dir)[LOG], settings)


def rebuild_post_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay daily post selection over the log using the current eligibility rules."""
    tables = Tables(spark, data_dir)
    return gates.replay_choices(tables[LOG], tables["profiles"], settings)


def compose_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compose the message the bot would send for each post it has not yet considered."""
    log = Tables(spark, data_dir)[LOG]
    posts = normalize_log(
        log.where("considered = 0").selectExpr(
            "log_seq", "screen_name", "status_id", "ratio"
        )
    )
    return history.with_messages(posts, log, settings).drop("ratio")


def record_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each open post's ratio against its account's highest, lowest and latest announced ratios."""
    log = Tables(spark, data_dir)[LOG]
    return history.compute_verdicts(
        normalize_log(log.where(IS_OPEN)), log, settings.praise_below
    )


def plan_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan the actions for every logged message under the `default`, `all` and `off` action flag presets."""
    tables, store = create_scratch_store(spark, data_dir)
    messages = tables[LOG].where(f"posted = 1 AND {HAS_MESSAGE}")

    def build_preset_steps(preset: str) -> DataFrame:
        preset_settings = replace(settings, switches=_SWITCH_PRESETS[preset])
        steps = actions.build_action_steps(
            actions.prepare_messages(messages, preset_settings), preset_settings
        )
        return steps.selectExpr(
            "log_seq", f"'{preset}' AS setting", "* EXCEPT (log_seq)"
        )

    queue_actions(
        store,
        reduce(DataFrame.unionByName, map(build_preset_steps, _SWITCH_PRESETS)),
        settings,
    )
    return store.read(ACTIONS).drop("planned_at")


def resend_missing_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each logged favorite and message was sent, and requeue the missing ones."""
    return resend_missing(*create_scratch_store(spark, data_dir, LOG), settings)


def announce_top_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retweet, reply and favorite actions that would announce the highest logged ratio."""
    return actions.build_top_ratio_actions(Tables(spark, data_dir)[LOG])


def own_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the bot's own posts and favorites."""
    tables = Tables(spark, data_dir)
    return actions.union_own_activity(tables["own_posts"], tables["own_favorites"])


def latest_favorites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each bot's latest favorites for an initial load, using the same limit as the initial load of posts."""
    favorites = actions.get_latest_favorites(
        Tables(spark, data_dir)["own_favorites"], settings.first_load_posts
    )
    return favorites.selectExpr(
        "favorited_by", "place", "* EXCEPT (favorited_by, place)"
    )


def own_retweet_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one deletion for each distinct retweet in the bot's own activity."""
    return plan_retweet_cleanup(*create_scratch_store(spark, data_dir)).drop("action")
