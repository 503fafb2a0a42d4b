"""Jobs that repair, deduplicate or reorder the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pileon.config import Settings
from pileon.functions.times import format_file_timestamp
from pileon.operators import announcements, dedup, outcomes
from pileon.operators.columns import reorder_columns
from pileon.operators.inspection import number_by_account
from pileon.operators.joins import build_id_filter, join_lookup, exclude_keys
from pileon.operators.log import normalize_log, top_ratio
from pileon.operators.renames import resolve_current_names
from pileon.plans.reports import write_report
from pileon.plans.stored_log import (
    LAST_POST,
    VIEWS,
    back_up_log,
    change_log_rows,
    get_change_count,
    read_log,
    rewrite_log,
    snapshot_log,
    get_or_build_view,
)
from pileon.schemas import LOG_COLUMNS
from pileon.session import run_in_parallel, materialize, scratch_scope
from pileon.sources.store import Store

UNUSED_ANNOUNCEMENTS = "unused_announcements"
REVERTED_ACCOUNTS = "reverted_accounts"
UNMATCHED_UPDATES = "unmatched_updates"
NAME_CONFLICTS = "name_conflicts"
TOP_RATIO = "top_ratio"


def _back_up_before_repair(store: Store, settings: Settings, job: str) -> None:
    """Back up the log with the run ID in the name, since repairs may rerun with new arguments at the same run time."""
    back_up_log(
        store, settings, f"{job}-{store.last_run}", settings.keep_repair_backups
    )


def resync_with_own_posts(
    own_posts: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Mark the posts announced on the bot's timeline, and return the repaired, normalized log."""
    log = read_log(store)
    run_timestamp = format_file_timestamp(settings.run_time)
    if not store.finished("resync", run_timestamp):
        with store.run("resync", run_timestamp), scratch_scope(store.spark):
            _back_up_before_repair(store, settings, "resync")
            quoted_rows = materialize(
                read_log(
                    store, build_id_filter(announcements.get_quoted_ids(own_posts))
                )
            )
            matches = materialize(
                announcements.match_announcements(log, quoted_rows, own_posts)
            )

            def report_unused() -> None:
                unused = announcements.unused_announcements(
                    own_posts, quoted_rows, matches
                )
                stop = settings.stop_on_unused_announcements
                write_report(
                    store,
                    UNUSED_ANNOUNCEMENTS,
                    unused,
                    "announcement(s) match no log row",
                    stop=stop,
                )

            def write_changes() -> None:
                change_log_rows(
                    store,
                    announcements.record_announcements(quoted_rows, matches),
                    quoted_rows,
                )

            run_in_parallel(store.spark, report_unused, write_changes)
    return normalize_log(read_log(store))


def merge_updates(
    updates: DataFrame, store: Store, settings: Settings, *, matched_only: bool = False
) -> DataFrame:
    """Merge posting outcomes into the log, and return it with each row's `n_updates`.

    If any send failed for an account, all of its updates are excluded. With `matched_only` the log keeps only the
    rows that matched an update.
    """
    log = read_log(store)

    def get_valid_updates() -> DataFrame:
        reverted = write_report(
            store,
            REVERTED_ACCOUNTS,
            outcomes.get_failed_accounts(updates),
            "account(s) reverted",
        )
        return materialize(outcomes.exclude_accounts(updates.distinct(), reverted))

    with store.run(), scratch_scope(store.spark):
        _back_up_before_repair(store, settings, "merge")
        valid_updates, target_rows = run_in_parallel(
            store.spark,
            get_valid_updates,
            lambda: materialize(read_log(store, build_id_filter(updates))),
        )

        def write_changes() -> DataFrame:
            merged = outcomes.apply_updates(target_rows, valid_updates)
            if not matched_only:
                return change_log_rows(store, merged, target_rows, [LAST_POST])
            written_rows = rewrite_log(store, merged)
            get_or_build_view(store, LAST_POST)
            return written_rows

        def report_unmatched() -> None:
            write_report(
                store,
                UNMATCHED_UPDATES,
                outcomes.unmatched_updates(valid_updates, target_rows),
                "update(s) match no row",
            )

        changed_rows, _ = run_in_parallel(store.spark, write_changes, report_unmatched)
    unchanged_rows = exclude_keys(
        log, changed_rows, ["log_seq"], get_change_count(store)
    ).selectExpr("*", "0L AS n_updates")
    return changed_rows if matched_only else changed_rows.unionByName(unchanged_rows)


def merge_renamed(store: Store, settings: Settings) -> DataFrame:
    """Merge each user's history under their current name, and return the log with `logged_name` and `outcome`."""
    log = read_log(store)
    resolved_rows = materialize(resolve_current_names(log))
    conflicts = (
        resolved_rows.where("outcome = 'conflict'")
        .groupBy("user_id", "logged_name")
        .count()
    )
    with store.run():
        _back_up_before_repair(store, settings, "rename")
        target_rows = read_log(store, build_id_filter(resolved_rows, "log_seq"))
        change_log_rows(
            store, resolved_rows.where("outcome = 'renamed'"), target_rows, VIEWS
        )
        write_report(
            store,
            NAME_CONFLICTS,
            conflicts,
            "old name(s) kept because the new one is shared",
        )
    rename_outcomes = resolved_rows.selectExpr(
        "log_seq", "logged_name AS old_name", "outcome AS noted"
    )
    repaired_log = join_lookup(
        read_log(store),
        rename_outcomes,
        "log_seq",
        "left",
        spread_by="log_seq",
        few_match=True,
    )
    return repaired_log.selectExpr(
        *log.columns,
        "coalesce(old_name, screen_name) AS logged_name",
        "coalesce(noted, 'unchanged') AS outcome",
    )


def _back_up_and_rewrite(df: DataFrame, store: Store, settings: Settings) -> DataFrame:
    with store.run():
        _back_up_before_repair(store, settings, "dedup")
        return rewrite_log(store, df)


def deduplicate_by_reply_count(store: Store, settings: Settings) -> DataFrame:
    """Keep each post's rows with the most replies, and rewrite the log sorted by account and descending ratio."""
    deduplicated = dedup.keep_max_reply_rows(read_log(store))
    return _back_up_and_rewrite(
        deduplicated.orderBy("screen_name", desc("ratio"), "log_seq"), store, settings
    )


def deduplicate_by_period(
    store: Store, settings: Settings, unit: str = "hour", ignore: str | None = None
) -> DataFrame:
    """Remove duplicate rows scored within the same `unit` of time."""
    return _back_up_and_rewrite(
        dedup.keep_first_per_period(read_log(store), unit, ignore), store, settings
    )


def sort_by_account(store: Store, settings: Settings) -> DataFrame:
    """Renumber the log by account and time, and return it with each row's `old_seq`.

    A snapshot named after the run time is taken first. The job fails if that snapshot already exists.
    """
    log = read_log(store)
    with store.run():
        snapshot_log(store, format_file_timestamp(settings.run_time))
        renumbered = number_by_account(log, "new_seq").withColumnsRenamed(
            {"log_seq": "old_seq", "new_seq": "log_seq"}
        )
        return rewrite_log(
            store,
            reorder_columns(renumbered, LOG_COLUMNS).sortWithinPartitions("log_seq"),
        )


def refresh_top_ratio(
    store: Store, settings: Settings, min_age_hours: float = 24
) -> DataFrame:
    """Rebuild the view of each account's highest ratio among posts at least `min_age_hours` old."""
    with store.run():
        return store.replace(
            TOP_RATIO, top_ratio(read_log(store), settings.run_time, min_age_hours)
        )
