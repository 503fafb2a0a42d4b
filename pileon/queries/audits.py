"""Data quality checks and log inspection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pileon.functions.engagement import HAS_MESSAGE
from pileon.operators import checks, inspection
from pileon.operators.accounts import (
    get_logged_names,
    get_distinct_tones,
    get_tracked_names,
)
from pileon.operators.announcements import announcements
from pileon.operators.checks import RowCountCheck
from pileon.operators.log import get_ratio_extremes
from pileon.plans.stored_log import LOG
from pileon.session import materialize
from pileon.sources.tables import Tables

_ROW_ID_COLUMNS = ["log_seq", "screen_name", "status_id"]
_UNIQUE_KEYS = {
    "accounts": "screen_name",
    "tones": "tone",
    "score_log": "status_id",
    "timeline_posts": "status_id",
}


def log_rule_violations(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Return violations of the log's seven integrity rules. With `raise_on_failure`, raise if any are found."""
    return checks.rule_violations(Tables(spark, data_dir)[LOG], stop=raise_on_failure)


def duplicate_key_check(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Return duplicates of keys that should be unique. With `raise_on_failure`, raise if any are found."""
    tables = Tables(spark, data_dir)
    return checks.find_duplicate_keys(
        {name: (tables[name], key) for name, key in _UNIQUE_KEYS.items()},
        stop=raise_on_failure,
    )


def row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between related tables. A failed check logs, warns or raises depending on its severity."""
    tables = Tables(spark, data_dir)
    log, accounts = tables[LOG], tables["accounts"]
    count_checks = [
        RowCountCheck(
            "last_post_view",
            get_logged_names(log.where(HAS_MESSAGE)),
            "<=",
            log,
            "stop",
        ),
        RowCountCheck(
            "announcements",
            log.where("posted = 1"),
            "=",
            announcements(tables["own_posts"]),
            "warn",
        ),
        RowCountCheck(
            "tones", tables["tones"], "<=", get_distinct_tones(accounts), "message"
        ),
        RowCountCheck(
            "profiles", tables["profiles"], "<=", get_tracked_names(accounts), "message"
        ),
    ]
    comparisons = materialize(checks.compare_row_counts(count_checks))
    checks.handle_failed_checks(comparisons)
    return comparisons


def stored_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows whose stored ratio differs from the ratio recomputed from their counts."""
    return checks.find_stale_ratios(Tables(spark, data_dir)[LOG])


def renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users logged under more than one screen name."""
    return checks.find_renamed_users(Tables(spark, data_dir)[LOG])


def account_ratio_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with the highest and lowest ratio for each account."""
    return get_ratio_extremes(Tables(spark, data_dir)[LOG])


def ratio_rank_in_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank log rows within each account by descending ratio."""
    return inspection.rank_by_ratio(
        Tables(spark, data_dir)[LOG].selectExpr(*_ROW_ID_COLUMNS, "ratio")
    )


def head_tail_rows(
    spark: SparkSession, data_dir: str, n_overall: int = 5, n_per_account: int = 3
) -> DataFrame:
    """Return the first and last log rows, both overall and per account."""
    log = Tables(spark, data_dir)[LOG].selectExpr(*_ROW_ID_COLUMNS, "ratio")
    output_columns = ["side", "log_seq", "row_no", "screen_name", "status_id", "ratio"]
    overall_rows = inspection.get_head_and_tail(log, n_overall).selectExpr(
        "'log' AS extent", *output_columns
    )
    account_rows = inspection.get_head_and_tail(
        log, n_per_account, ["screen_name"]
    ).selectExpr("'account' AS extent", *output_columns)
    return overall_rows.unionByName(account_rows)


def head_tail_by_value(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return log rows whose reply count is at most `n` or greater than the maximum minus `n`."""
    return inspection.get_head_and_tail_by_value(
        Tables(spark, data_dir)[LOG].selectExpr(*_ROW_ID_COLUMNS, "reply_count"),
        "reply_count",
        n,
    )
