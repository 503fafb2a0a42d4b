"""Data quality checks. Each returns the rows that violate a rule; the caller decides whether to fail the job."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.errors import DataCheckError, SettingsError
from pileon.functions.engagement import RATIO
from pileon.functions.sql import exprs, literal
from pileon.operators.columns import require_columns
from pileon.operators.joins import join_lookup
from pileon.operators.log import normalize_log
from pileon.schemas import LOG_COLUMNS

logger = logging.getLogger(__name__)

SEVERITIES = ("message", "warn", "stop")

LOG_VIOLATION_CONDITIONS = {
    "considered_not_flag": "(considered IN (0, 1)) IS NOT TRUE",
    "posted_not_flag": "(posted IN (0, 1)) IS NOT TRUE",
    "post_id_filled": "status_id_post <> ''",
    "posted_unconsidered": "posted = 1 AND considered = 0",
    "considered_without_time": "considered = 1 AND timestamp_post IS NULL",
    "posted_without_text": "posted = 1 AND text_post = ''",
    "text_without_post": "posted = 0 AND text_post <> ''",
}
VIOLATES_ANY_RULE = " OR ".join(LOG_VIOLATION_CONDITIONS.values())

_IS_INVALID_CHANGE = "(count(new) <> 1 OR count(*) <> 2)"


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataCheckError` with an example row if `violations` is not empty."""
    example = violations.first()
    if example is not None:
        raise DataCheckError(f"{message}, for example {example.asDict()}")


def check_at_most_one_row(
    df: DataFrame, description: str, per: Sequence[str] = ()
) -> None:
    """Raise `DataCheckError` if `df` has more than one row, either overall or for any value of the `per` key."""
    raise_on_violations(
        df.groupBy(*per).count().where("count > 1"),
        f"{description} should have at most one row",
    )


def rule_violations(log: DataFrame, *, stop: bool = False) -> DataFrame:
    """Return one row per log row and violated integrity rule, using a single scan."""
    require_columns(log.columns, LOG_COLUMNS, "the log")
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in LOG_VIOLATION_CONDITIONS.items()
    )
    violations = (
        normalize_log(log)
        .where(VIOLATES_ANY_RULE)
        .selectExpr(
            "log_seq",
            f"explode(array({rule_exprs})) AS rule_name",
            "screen_name",
            "status_id",
        )
        .where("rule_name IS NOT NULL")
    )
    if stop:
        raise_on_violations(violations, "the log breaks its rules")
    return violations


def find_duplicate_keys(
    table_keys: Mapping[str, tuple[DataFrame, str]], *, stop: bool = False
) -> DataFrame:
    """Return the duplicate key values, including null, for each `table name: (df, key column)` entry."""
    duplicates_per_table = (
        df.groupBy(column)
        .agg(expr("count(*) AS n_rows"))
        .where("n_rows > 1")
        .selectExpr(
            f"{literal(f'{table}.{column}')} AS check_name",
            f"string({column}) AS key_value",
            "n_rows",
        )
        for table, (df, column) in table_keys.items()
    )
    duplicates = reduce(DataFrame.unionByName, duplicates_per_table)
    if stop:
        raise_on_violations(duplicates, "a key occurs more than once")
    return duplicates


@dataclass(frozen=True)
class RowCountCheck:
    """A check that the row count of `left` equals (relation `=`) or does not exceed (`<=`) that of `right`."""

    name: str
    left: DataFrame
    relation: str
    right: DataFrame
    severity: str = "stop"

    def __post_init__(self) -> None:
        if self.relation not in ("=", "<="):
            raise SettingsError(
                f"{self.name}: the relation must be = or <=, not {self.relation!r}"
            )
        if self.severity not in SEVERITIES:
            raise SettingsError(
                f"{self.name}: give exactly one severity of {SEVERITIES}, not {self.severity!r}"
            )


def compare_row_counts(checks: Sequence[RowCountCheck]) -> DataFrame:
    """Return one row per check, with both counts and whether it passed. All tables are counted in one job."""
    if len({check.name for check in checks}) < len(checks):
        raise SettingsError(
            "a check is listed twice, and so could have more than one severity"
        )
    counts = (
        df.selectExpr(
            f"{literal(check.name)} AS check_name",
            f"'{check.severity}' AS severity",
            f"'{check.relation}' AS relation",
            *count_exprs,
        )
        for check in checks
        for df, count_exprs in (
            (check.left, ["count(*) AS n_left", "0L AS n_right"]),
            (check.right, ["0L AS n_left", "count(*) AS n_right"]),
        )
    )
    passed = "if(relation = '=', n_left = n_right, n_left <= n_right) AS passed"
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("check_name", "severity", "relation")
        .agg(*exprs("sum(n_left) AS n_left", "sum(n_right) AS n_right"))
        .selectExpr("check_name", "n_left", "n_right", passed, "severity")
    )


def handle_failed_checks(comparisons: DataFrame) -> None:
    """Log, warn or raise for each failed check from `compare_row_counts`, in order of increasing severity."""
    for row in sorted(
        comparisons.where("NOT passed").collect(),
        key=lambda row: SEVERITIES.index(row.severity),
    ):
        message = f"row count check '{row.check_name}' failed: {row.n_left} rows against {row.n_right}"
        if row.severity == "stop":
            raise DataCheckError(message)
        if row.severity == "warn":
            warnings.warn(message, stacklevel=2)
        else:
            logger.warning(message)


def check_row_counts(*checks: RowCountCheck) -> None:
    """Run the row count checks and handle each failure according to its severity."""
    handle_failed_checks(compare_row_counts(checks))


def flag_invalid_changes(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Add a `misfit` flag to `changes`, true unless a change matches a log row 1:1 on `log_seq` and `status_id`."""
    key_cols = ["log_seq", "status_id"]
    columns = changes.columns
    new_rows = changes.selectExpr(*key_cols, f"struct({', '.join(columns)}) AS new")
    return (
        new_rows.unionByName(log.select(key_cols), allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(*exprs("first(new, true) AS row", f"{_IS_INVALID_CHANGE} AS misfit"))
        .where("row IS NOT NULL")
        .select("row.*", "misfit")
    )


def count_invalid_changes(changes: DataFrame, log: DataFrame) -> int:
    """Count the rows that `flag_invalid_changes` would flag. Only the two key columns are read and shuffled."""
    key_cols = ["log_seq", "status_id"]
    return (
        changes.selectExpr(*key_cols, "true AS new")
        .unionByName(log.select(key_cols), allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(expr(f"count(new) > 0 AND {_IS_INVALID_CHANGE} AS misfit"))
        .where("misfit")
        .count()
    )


def find_stale_ratios(log: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the log rows whose stored ratio differs from the ratio recomputed from their counts."""
    return (
        normalize_log(log)
        .selectExpr(
            "log_seq",
            "screen_name",
            "status_id",
            "ratio AS stored_ratio",
            f"nanvl({RATIO}, 0D) AS expected_ratio",
        )
        .where(
            f"stored_ratio <> expected_ratio AND abs(stored_ratio - expected_ratio) > {literal(tolerance)}"
        )
    )


def find_renamed_users(log: DataFrame) -> DataFrame:
    """Return one row per screen name for users logged under more than one.

    High-water marks and records are keyed by screen name, so a rename resets them.
    """
    name_stats = log.groupBy("user_id", "screen_name").agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(posted = 1) AS n_posted",
            "min(created_at) AS first_created_at",
            "max(created_at) AS last_created_at",
        )
    )
    renamed_users = (
        log.groupBy("user_id")
        .agg(
            *exprs(
                "min(screen_name) < max(screen_name) AS renamed",
                "max_by(screen_name, struct(status_id, log_seq)) AS current_name",
            )
        )
        .where("renamed")
        .drop("renamed")
    )
    return join_lookup(name_stats, renamed_users, "user_id", spread_by="screen_name")
