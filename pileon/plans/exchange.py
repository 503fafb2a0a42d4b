"""Jobs that import CSV logs, export the log as CSV, and prune CSV backups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.config import Settings
from pileon.errors import SettingsError
from pileon.functions.times import format_file_timestamp
from pileon.operators.backups import (
    find_lost_records,
    rank_backups,
    summarize_recovery,
    filter_retained_files,
)
from pileon.plans.reports import write_report
from pileon.plans.stored_log import LOG, create_log, read_log
from pileon.session import run_in_parallel, materialize
from pileon.sources import log_csv
from pileon.sources.store import Store
from pileon.sources.tables import conform_to_schema
from pileon.sources.text_files import write_files

IMPORT_PROBLEMS = "import_problems"
DAMAGED_RECORDS = "damaged_records"
RECOVERED_RECORDS = "recovered_records"
RECOVERY_REPORT = "recovery_report"
EXPORT = "score_log_csv"
LOG_FILES = "log_files"


def _split_and_materialize(files: DataFrame) -> DataFrame:
    input_cols = [
        name for name in files.columns if name in ("file_path", "n_bytes", "csv_text")
    ]
    return materialize(
        log_csv.parse_csv_files(files.select(input_cols), log_csv.REQUIRED_HEADERS)
    )


def import_logs(files: DataFrame, store: Store) -> DataFrame:
    """Parse CSV logs into typed records. Skipped files and malformed records are reported without failing the job."""
    parsed = _split_and_materialize(files)
    with store.run():
        write_report(
            store,
            IMPORT_PROBLEMS,
            log_csv.import_problems(parsed),
            "file(s) skipped or with misshapen records",
        )
    return log_csv.cast_records(parsed)


def migrate_logs(files: DataFrame, store: Store) -> DataFrame:
    """Initialize the store's log from CSV logs, ordered by file path and record number, and return it.

    Records whose ids are not valid integers cannot be matched to a post, so they are reported and excluded.
    """
    with store.run():
        create_log(store)
        records = import_logs(files, store)
        has_valid_ids = "try_cast(user_id AS bigint) IS NOT NULL AND try_cast(status_id AS bigint) IS NOT NULL"
        sorted_records = records.where(has_valid_ids).orderBy("file_path", "record_no")
        log_rows = conform_to_schema(
            sorted_records.selectExpr(
                "1 + monotonically_increasing_id() AS log_seq", "*"
            ),
            LOG,
        )
        run_in_parallel(
            store.spark,
            lambda: store.append(LOG, log_rows),
            lambda: write_report(
                store,
                DAMAGED_RECORDS,
                records.where(f"NOT ({has_valid_ids})"),
                "record(s) with damaged ids",
            ),
        )
    return read_log(store)


def recover_records(files: DataFrame, store: Store) -> DataFrame:
    """Store the records that are missing from live CSV logs but present in their backups. No input file is modified."""
    parsed = _split_and_materialize(files)
    with store.run():
        recovered = store.replace(RECOVERED_RECORDS, find_lost_records(parsed))
        write_report(
            store,
            RECOVERY_REPORT,
            summarize_recovery(recovered, parsed),
            "log(s) had lost records",
        )
    return recovered


def export_log(
    log: DataFrame, store: Store, settings: Settings, mode: str = "overwrite"
) -> list[str]:
    """Write the log as CSV, overwriting or appending to the previous export. Returns the export's folders.

    Appended rows are written to separate files, so a header never appears between records.
    """
    if mode not in ("overwrite", "append"):
        raise SettingsError(f"the mode must be overwrite or append, not {mode!r}")
    with store.run():
        if settings.backup:
            store.back_up(
                EXPORT,
                f"{store.last_run}-{format_file_timestamp(settings.run_time)}",
                settings.keep_daily_backups,
            )
        folder = store.new_folder(EXPORT)
        log_csv.write_log_csv(log, folder)
        store.attach(
            EXPORT,
            [folder],
            log_csv.CSV_SCHEMA,
            append=mode == "append",
            **log_csv.EXPORT_READ_OPTIONS,
        )
    return store.folders(EXPORT)


def prune_log_files(store: Store, keep: int) -> DataFrame:
    """Prune the stored files, retaining the `keep` newest backups of each log. Returns all backups, ranked."""
    files = store.read(LOG_FILES)
    ranked_backups = rank_backups(files)
    with store.run():
        store.replace(LOG_FILES, filter_retained_files(files, ranked_backups, keep))
    return ranked_backups


def copy_pruned(files: DataFrame, output_dir: str, keep: int) -> None:
    """Copy files to a new folder, retaining the `keep` newest backups of each log. The originals are not modified."""
    write_files(filter_retained_files(files, rank_backups(files), keep), output_dir)
