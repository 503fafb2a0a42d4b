"""Queries for CSV logs, their backups and the manually maintained account list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pileon.config import Settings
from pileon.operators.accounts import with_work_list_flags
from pileon.operators.backups import diff_against_latest_backup, filter_live_files
from pileon.plans import exchange
from pileon.plans.stored_log import LOG
from pileon.queries.trial import DEFAULT_SETTINGS, create_scratch_store
from pileon.session import create_scratch_folder
from pileon.sources import list_csv, log_csv
from pileon.sources.tables import Tables
from pileon.sources.text_files import round_trip_files


def import_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all CSV logs from a folder, stripping ID prefixes and casting every column."""
    tables, store = create_scratch_store(spark, data_dir)
    return exchange.import_logs(round_trip_files(tables["log_files"]), store)


def migrate_csv_logs(
    spark: SparkSession, data_dir: str, file_name: str = "score-log.csv"
) -> DataFrame:
    """Merge the live CSV logs of legacy installations into one stored log for the daily jobs."""
    tables, store = create_scratch_store(spark, data_dir)
    return exchange.migrate_logs(
        filter_live_files(tables["log_files"], file_name), store
    )


def export_log_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the log to CSV and return the parsed export."""
    tables, store = create_scratch_store(spark, data_dir)
    exchange.export_log(tables[LOG], store, settings)
    return log_csv.parse_export(store.read(exchange.EXPORT))


def load_account_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the account list through CSV and flag the rows that add an account to the scrape or post list."""
    tables = Tables(spark, data_dir)
    folder = f"{create_scratch_folder(spark)}/accounts"
    list_csv.write_list_csv(tables["accounts"], folder)
    return with_work_list_flags(
        list_csv.read_list_csv(spark, folder, "accounts", line_end="\n"), tables[LOG]
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in each CSV log to identify the files an import would skip."""
    return log_csv.check_headers(Tables(spark, data_dir)["log_files"])


def prune_backups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every backup with its daily and repair retention flags. Daily retention is applied to a scratch copy."""
    _, store = create_scratch_store(spark, data_dir, exchange.LOG_FILES)
    return exchange.prune_log_files(store, settings.keep_daily_backups).selectExpr(
        "*",
        f"age_rank <= {settings.keep_daily_backups} AS keep_daily",
        f"age_rank <= {settings.keep_repair_backups} AS keep_repair",
    )


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-post differences between each CSV log and its latest backup."""
    return diff_against_latest_backup(Tables(spark, data_dir)["log_files"])


def recover_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each scored post missing from a live CSV log from the latest backup that contains it."""
    tables, store = create_scratch_store(spark, data_dir)
    return exchange.recover_records(tables["log_files"], store)
