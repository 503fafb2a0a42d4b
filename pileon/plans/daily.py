"""Entry point for scheduled runs."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pileon.config import NOT_SENT, Settings
from pileon.functions.sql import exprs
from pileon.functions.times import format_file_timestamp
from pileon.operators.picking import NEWEST
from pileon.plans.posting import ACTIONS, post_about_accounts, report_unrecorded_actions
from pileon.plans.scoring import score_accounts
from pileon.plans.stored_log import read_log, restore_log
from pileon.sources.store import Store
from pileon.sources.tables import Tables

logger = logging.getLogger(__name__)

JOBS = {"scrape": score_accounts, "post": post_about_accounts}


def run_action(
    spark: SparkSession,
    settings: Settings,
    action: str = "post",
    names: Collection[str] | None = None,
) -> DataFrame | None:
    """Run `scrape` or `post` on the folders configured in `settings`, for all accounts or only those in `names`.

    Returns the appended rows or the messages, respectively. Any other action logs a warning and returns None.
    """
    if action not in JOBS:
        logger.warning(
            "The action must be one of %s, not %r. Doing nothing.",
            ", ".join(JOBS),
            action,
        )
        return None
    settings.require_paths()
    return JOBS[action](
        Tables(spark, settings.data_dir),
        Store(spark, settings.store_dir),
        settings,
        names=names,
    )


def run_day(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run scoring, then posting, and return a summary per account. Safe to rerun after an interruption."""
    added_counts = (
        run_action(spark, settings, "scrape")
        .groupBy("screen_name")
        .agg(expr("count(*) AS n_added"))
    )
    sent_messages = run_action(spark, settings, "post").where(
        f"status_id_post <> '{NOT_SENT}'"
    )
    return (
        read_log(Store(spark, settings.store_dir))
        .groupBy("screen_name")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count_if(considered = 1) AS n_considered",
                "count_if(posted = 1) AS n_posted",
                f"max_by(status_id, {NEWEST}) AS mark_status_id",
            )
        )
        .join(added_counts, "screen_name", "left")
        .join(
            sent_messages.selectExpr("screen_name", "status_id AS chosen_status_id"),
            "screen_name",
            "left",
        )
        .selectExpr(
            "screen_name",
            "n_rows",
            "coalesce(n_added, 0) AS n_added",
            "n_considered",
            "n_posted",
            "chosen_status_id",
            "mark_status_id",
        )
    )


def redo_day(spark: SparkSession, settings: Settings, backup: str) -> DataFrame:
    """Roll a misconfigured daily run back to `backup` and rerun it. No action is planned twice.

    Safe to rerun after an interruption: the backup is restored only once per run time.
    """
    settings.require_paths()
    store = Store(spark, settings.store_dir)
    job = f"restore-{backup}"
    timestamp = format_file_timestamp(settings.run_time)
    if not store.finished(job, timestamp):
        with store.run(job, timestamp):
            restore_log(store, backup)
    summary = run_day(spark, settings)
    store.refresh()
    if store.has(ACTIONS):
        report_unrecorded_actions(store)
    return summary
