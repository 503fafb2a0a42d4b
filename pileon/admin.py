"""Commands that set up, repair and analyse a store: `python -m pileon.admin --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from pileon.cli import add_settings_options, plain_errors, start
from pileon.config import Settings
from pileon.functions.times import TIME_UNITS
from pileon.operators.backups import filter_live_files
from pileon.operators.timeline import Direction
from pileon.plans import exchange, lookups, repair, stored_log
from pileon.plans.catch_up import catch_up
from pileon.plans.consolidation import (
    INCREMENTAL_TABLES,
    consolidate,
    read_current_rows,
)
from pileon.plans.counters import READINGS, get_load_history, update_counters
from pileon.plans.daily import redo_day
from pileon.plans.posting import plan_retweet_cleanup, resend_missing
from pileon.plans.profiling import profile_log
from pileon.plans.scoring import score_accounts, score_timeline
from pileon.session import build_session
from pileon.sources.list_csv import read_list_csv
from pileon.sources.store import Store
from pileon.sources.tables import Tables
from pileon.sources.text_files import read_files
from pileon.streaming.marks import start_account_marks_stream
from pileon.streaming.maturity import start_maturity_stream, release_due_posts
from pileon.streaming.outcomes import start_outcomes_stream
from pileon.streaming.replies import (
    start_hourly_replies_stream,
    start_reply_counts_stream,
)
from pileon.streaming.runner import read_stream
from pileon.streaming.scoring import start_scoring_stream, release_matured_posts


@dataclass
class Commands:
    """Admin subcommands, one per method. Docstrings are the help text, and `_ARGUMENTS` defines the arguments."""

    tables: Tables
    store: Store
    settings: Settings

    def create_log(self) -> None:
        """Create an empty log."""
        stored_log.create_log(self.store)

    def take_over_log(self) -> None:
        """Initialize the log from the landed score_log table. The table is not copied, so do not modify it."""
        stored_log.init_from_landed_table(self.store, self.tables)

    def migrate_logs(self, folder: str, file_name: str) -> None:
        """Initialize the log from the CSV logs under a folder."""
        exchange.migrate_logs(
            filter_live_files(read_files(self.store.spark, folder), file_name),
            self.store,
        )

    def copy_pruned(self, folder: str, target: str, keep: int | None) -> None:
        """Copy all files under a folder to a new one, excluding older backups of CSV logs."""
        keep = self.settings.keep_daily_backups if keep is None else keep
        exchange.copy_pruned(
            read_files(self.store.spark, folder, ending=""), target, keep
        )

    def recover_records(self, folder: str) -> None:
        """Store the records that are missing from the CSV logs under a folder but present in their backups."""
        exchange.recover_records(read_files(self.store.spark, folder), self.store)

    def import_list(self, table: str, path: str) -> None:
        """Import a manually maintained CSV lookup that overrides the landed table in future runs."""
        lookups.replace_lookup(
            self.tables,
            self.store,
            self.settings,
            table,
            read_list_csv(self.store.spark, path, table),
        )

    def score_timeline(self) -> None:
        """Score all mature posts in the timeline table, ignoring the account list and high-water marks."""
        stored_log.read_log(self.store)
        update_counters(self.tables, self.store, self.settings)
        score_timeline(
            self.tables["timeline_posts"],
            self.store.read(READINGS),
            self.store,
            self.settings,
        )

    def backfill(self, accounts: list[str] | None) -> None:
        """Score posts older than each account's earliest logged post."""
        score_accounts(
            self.tables, self.store, self.settings, Direction.UNTIL, accounts
        )

    def catch_up(self, days: int) -> None:
        """Catch up on missed daily scoring runs for the given number of days."""
        run_times = [
            self.settings.run_time - timedelta(days=days_ago)
            for days_ago in range(days)
        ]
        catch_up(self.tables, self.store, self.settings, run_times)

    def update_counters(self) -> None:
        """Parse reply counts from unprocessed pages and print the load history."""
        update_counters(self.tables, self.store, self.settings)
        for load in get_load_history(self.store):
            print(
                f"load {load.number}: {load.n_fetches} fetch(es), {load.n_failed} failed"
            )

    def follow(self, job: str, every: str | None) -> None:
        """Run a streaming job on new files in its source folders, once or at a trigger interval."""
        store, settings = self.store, self.settings

        def stream_table(table: str) -> DataFrame:
            return read_stream(store.spark, self.tables.path(table), table)

        match job:
            case "scores":
                log = stored_log.read_log(store)
                query = start_scoring_stream(
                    stream_table("timeline_posts"),
                    stream_table("post_pages"),
                    log,
                    store,
                    settings,
                    every,
                )
            case "maturity":
                query = start_maturity_stream(
                    stream_table("timeline_posts"), store, settings, every
                )
            case "reply-counts":
                query = start_reply_counts_stream(
                    stream_table("search_posts"), store, every
                )
            case "hourly-replies":
                accounts = lookups.read_lookup(self.tables, store, "accounts")
                query = start_hourly_replies_stream(
                    stream_table("search_posts"), accounts, store, every
                )
            case "marks":
                query = start_account_marks_stream(
                    stream_table("score_log"), store, every
                )
            case _:
                query = start_outcomes_stream(
                    stream_table("outcome_updates"), store, every
                )
        query.awaitTermination()
        if job == "maturity":
            release_due_posts(store, settings)
        elif job == "scores":
            release_matured_posts(store, settings)

    def resync(self) -> None:
        """Repair the log's outcomes from the bot's own timeline."""
        repair.resync_with_own_posts(
            self.tables["own_posts"], self.store, self.settings
        )

    def resend(self) -> None:
        """Requeue favorites and messages that are in the log but missing from the bot's own activity."""
        resend_missing(self.tables, self.store, self.settings)

    def merge_outcomes(self) -> None:
        """Merge the landed outcome updates into the log."""
        repair.merge_updates(self.tables["outcome_updates"], self.store, self.settings)

    def merge_renamed(self) -> None:
        """Merge each renamed user's history under their current name."""
        repair.merge_renamed(self.store, self.settings)

    def keep_most_replies(self) -> None:
        """Keep only the rows with the highest reply count for each post."""
        repair.deduplicate_by_reply_count(self.store, self.settings)

    def drop_repeats(self, unit: str, ignore: str | None) -> None:
        """Deduplicate rows scored in the same time period."""
        repair.deduplicate_by_period(self.store, self.settings, unit, ignore)

    def resort(self) -> None:
        """Take a snapshot, then renumber the log by account and time."""
        repair.sort_by_account(self.store, self.settings)

    def refresh_top_ratio(self) -> None:
        """Rebuild the view of each account's highest settled ratio."""
        repair.refresh_top_ratio(self.store, self.settings)

    def rebuild_tones(self) -> None:
        """Rebuild the tone lookup from the account list."""
        lookups.rebuild_tone_table(self.tables, self.store, self.settings)

    def rebuild_profiles(self) -> None:
        """Rebuild the profiles from the latest user lookups."""
        lookups.rebuild_profile_table(self.tables, self.store, self.settings)

    def clean_retweets(self) -> None:
        """Plan the deletion of the bot's own retweets."""
        plan_retweet_cleanup(self.tables, self.store)

    def analyze(self) -> None:
        """Store the account ranking and its chart data, and show the accounts with the highest ratios."""
        profiles = lookups.read_lookup(self.tables, self.store, "profiles")
        profile_log(
            stored_log.read_log(self.store), profiles, self.store, self.settings
        ).orderBy("ratio_rank").show()

    def export(self, mode: str) -> None:
        """Write the log as CSV and print the output folders."""
        print(
            *exchange.export_log(
                stored_log.read_log(self.store), self.store, self.settings, mode
            ),
            sep="\n",
        )

    def show(self, table: str) -> None:
        """Print the first rows of a stored table."""
        read_current_rows(self.store, table).show(truncate=False)

    def consolidate(self, table: str) -> None:
        """Compact an incremental table into one folder to speed up reads."""
        consolidate(self.store, table)

    def backups(self) -> None:
        """List the log's backups, oldest first."""
        print(*self.store.backups(stored_log.LOG), sep="\n")

    def hold_backup(self, name: str) -> None:
        """Create a backup of the log that is retained until restored, and print its full name."""
        print(stored_log.snapshot_log(self.store, name, held=True))

    def redo_day(self, backup: str) -> None:
        """Restore a backup, then rerun scoring and posting at the given run time."""
        redo_day(self.store.spark, self.settings, backup)

    def restore(self, backup: str) -> None:
        """Restore the log from a backup."""
        stored_log.restore_log(self.store, backup)

    def expired(self) -> None:
        """List the folders no longer referenced by any table or backup."""
        print(*self.store.expired_folders(), sep="\n")


_ARGUMENTS = {
    "migrate_logs": {"folder": {}, "--file-name": {"default": "score-log.csv"}},
    "copy_pruned": {
        "folder": {},
        "target": {},
        "--keep": {"type": int, "help": "backups to keep of each log"},
    },
    "import_list": {
        "table": {"choices": ["accounts", "tones", "profiles"]},
        "path": {},
    },
    "backfill": {"--accounts": {"nargs": "+", "metavar": "NAME"}},
    "catch_up": {"days": {"type": int}},
    "follow": {
        "job": {
            "choices": [
                "scores",
                "maturity",
                "reply-counts",
                "hourly-replies",
                "marks",
                "outcomes",
            ]
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "such as '5 minutes' (default: stop when all has been read)",
        },
    },
    "drop_repeats": {
        "--unit": {"choices": TIME_UNITS, "default": "hour"},
        "--ignore": {"metavar": "PATTERN"},
    },
    "export": {"--mode": {"choices": ["overwrite", "append"], "default": "overwrite"}},
    "show": {"table": {}},
    "consolidate": {"table": {"choices": INCREMENTAL_TABLES}},
    "recover_records": {"folder": {}},
    "hold_backup": {"name": {}},
    "redo_day": {"backup": {}},
    "restore": {"backup": {}},
}


@plain_errors()
def main(arguments: Sequence[str] | None = None) -> None:
    """Parse `arguments` (default: `sys.argv[1:]`) and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m pileon.admin", description="Set up, repair and analyse a store."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            parameters = [
                subparser.add_argument(flag, **kwargs).dest
                for flag, kwargs in _ARGUMENTS.get(name, {}).items()
            ]
            subparser.set_defaults(method=method, parameters=parameters)
            add_settings_options(subparser)
    options = parser.parse_args(arguments)
    settings = start(options)
    settings.require_paths()
    spark = build_session()
    commands = Commands(
        Tables(spark, settings.data_dir), Store(spark, settings.store_dir), settings
    )
    options.method(
        commands, **{name: getattr(options, name) for name in options.parameters}
    )


if __name__ == "__main__":
    main()
