"""Dated copies of CSV logs: `log-2024-01-05_15-01-00.csv` is a backup of `log.csv`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pileon.errors import SettingsError
from pileon.functions import csv_text
from pileon.functions.sql import assign, exprs, literal
from pileon.operators.joins import join_lookup
from pileon.operators.ordering import rank_in_groups
from pileon.operators.picking import get_top_row_per_group
from pileon.schemas import BASE_COLUMNS, OUTCOME_COLUMNS
from pileon.sources.log_csv import (
    missing_headers_expr,
    explode_records,
    parse_csv_files,
    cast_records,
)

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}"
_BACKUP_SUFFIX_PATTERN = literal(rf"-({_TIMESTAMP_PATTERN})\.csv\z")


def _backups(files: DataFrame) -> DataFrame:
    return files.where(f"file_path RLIKE {_BACKUP_SUFFIX_PATTERN}").selectExpr(
        "*",
        f"regexp_replace(file_path, {_BACKUP_SUFFIX_PATTERN}, '.csv') AS live_path",
        f"regexp_extract(file_path, {_BACKUP_SUFFIX_PATTERN}, 1) AS stamp",
    )


def filter_live_files(files: DataFrame, file_name: str) -> DataFrame:
    """Return the files named `file_name` in any directory, excluding backups and other renamed copies."""
    return files.where(f"substring_index(file_path, '/', -1) = {literal(file_name)}")


def rank_backups(files: DataFrame) -> DataFrame:
    """Rank each log's backups newest first (`age_rank`) by file name, because restores change modification times."""
    backups = _backups(files.select("file_path"))
    ranked = rank_in_groups(
        backups, ["live_path"], [desc("stamp")], rank="age", size="n_backups"
    )
    return ranked.selectExpr(*backups.columns, "int(age) AS age_rank")


def filter_retained_files(
    files: DataFrame, ranks: DataFrame, max_backups: int
) -> DataFrame:
    """Return the `max_backups` newest backups of each log, plus all files that are not backups."""
    if max_backups < 1:
        raise SettingsError("at least one backup must be kept")
    return files.join(
        ranks.where(f"age_rank > {max_backups}"), "file_path", "left_anti"
    )


def diff_against_latest_backup(files: DataFrame) -> DataFrame:
    """Return the posts that were added, removed, duplicated or newly announced in each log since its latest backup."""
    headers = ["status_id", "posted"]
    is_readable = f"size({missing_headers_expr(csv_text.header('csv_text'), headers)}) = 0 AS readable"
    listing = files.selectExpr("file_path", is_readable)
    live_files = listing.where("readable").selectExpr("file_path AS live_path")
    file_pairs = (
        get_top_row_per_group(_backups(listing), ["live_path"], "stamp")
        .where("readable")
        .join(live_files, "live_path", "left_semi")
        .selectExpr("live_path", "file_path AS backup_path")
        .selectExpr("*", "explode(array(live_path, backup_path)) AS file_path")
    )
    is_backup = "file_path = backup_path"
    is_live = "file_path = live_path"
    return (
        explode_records(
            parse_csv_files(
                files.selectExpr("file_path", "csv_text").join(file_pairs, "file_path"),
                headers,
            ),
            headers,
        )
        .groupBy("live_path", "status_id", "backup_path")
        .agg(
            *exprs(
                f"count_if({is_backup}) AS n_before",
                f"count_if({is_live}) AS n_after",
                f"any({is_backup} AND posted = '1') AS posted_before",
                f"any({is_live} AND posted = '1') AS posted_after",
            )
        )
        .where("n_before <> n_after OR posted_before <> posted_after")
        .withColumnRenamed("live_path", "file_path")
        .selectExpr(
            "*",
            "CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
        )
    )


def find_lost_records(parsed_files: DataFrame) -> DataFrame:
    """Return the records of posts that appear in a log's backups but are missing from the live log.

    `parsed_files` must have been parsed with the required headers. Records come from the latest backup that contains
    the post. Those without a valid integer `user_id` and `status_id` are ignored.
    """
    id_regex = literal(r"\A[0-9]++\z")
    ids = {
        name: f"if({name} RLIKE {id_regex}, try_cast({name} AS bigint), NULL)"
        for name in ("user_id", "status_id")
    }
    records = assign(cast_records(parsed_files), **ids).dropna(subset=list(ids))
    posts = records.select("file_path", "status_id")
    backup_posts = _backups(posts).select("live_path", "status_id", "file_path")
    lost = (
        backup_posts.unionByName(
            posts.withColumnRenamed("file_path", "live_path"), allowMissingColumns=True
        )
        .groupBy("live_path", "status_id")
        .agg(
            *exprs(
                "max(file_path) AS file_path",
                "every(file_path IS NOT NULL) AS only_in_backups",
            )
        )
        .where("only_in_backups")
    )
    return join_lookup(
        records, lost, ["file_path", "status_id"], spread_by="record_no", few_match=True
    ).selectExpr(
        "live_path",
        "file_path AS backup_path",
        "record_no",
        *BASE_COLUMNS,
        *OUTCOME_COLUMNS,
    )


def summarize_recovery(recovered: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Count the rows from `find_lost_records` per log, with the live file's state: `read`, `skipped` or `missing`."""
    live_files = parsed_files.where("piece_no = 0").selectExpr(
        "file_path AS live_path", "size(missing) > 0 AS skipped"
    )
    state = "CASE skipped WHEN true THEN 'skipped' WHEN false THEN 'read' ELSE 'missing' END AS live_file"
    counts = recovered.groupBy("live_path").agg(expr("count(*) AS n_recovered"))
    return counts.join(live_files, "live_path", "left").selectExpr(
        "live_path", "n_recovered", state
    )
