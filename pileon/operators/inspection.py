"""Inspect the log through rankings, row numbering and head/tail views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, expr

from pileon.operators.log import normalize_log
from pileon.operators.ordering import number_rows, rank_in_groups
from pileon.operators.picking import get_top_n_per_group


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column in ascending order, with nulls last."""
    return df.select(column).distinct().orderBy(asc_nulls_last(column))


def rank_by_ratio(log: DataFrame) -> DataFrame:
    """Add each row's `ratio_rank` within its account, highest ratio first, and the account's `n_rows`."""
    order_by = [desc("ratio"), "log_seq"]
    return rank_in_groups(
        normalize_log(log), ["screen_name"], order_by, rank="ratio_rank", size="n_rows"
    )


def number_by_account(log: DataFrame, output_col: str) -> DataFrame:
    """Add a global 1-based row number, ordered by account and creation time."""
    return number_rows(
        log, ["screen_name", asc_nulls_last("created_at"), "log_seq"], output_col
    )


def get_head_and_tail(
    log: DataFrame, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first and last `n` rows of the log, or of each group, with their `side` and `row_no`.

    A row in both the head and the tail appears twice. A group with fewer than `n` rows produces only head rows.
    """
    if group_cols:
        head, tail = (
            get_top_n_per_group(log, group_cols, [order], n)
            for order in (asc("log_seq"), desc("log_seq"))
        )
        tail = tail.join(
            log.groupBy(*group_cols).agg(expr("count(*) AS size")), list(group_cols)
        )
    else:
        head, tail = (_take_log_rows(log, n, ascending) for ascending in (True, False))
        tail = tail.withColumn("size", log.selectExpr("count(*)").scalar())
    return head.selectExpr(
        "'head' AS side", "bigint(place) AS row_no", *log.columns
    ).unionByName(
        tail.where(f"size >= {n}").selectExpr(
            "'tail' AS side", "size + 1 - place AS row_no", *log.columns
        )
    )


def _take_log_rows(log: DataFrame, n: int, ascending: bool) -> DataFrame:
    """Return the first `n` rows by `log_seq` in the given sort direction, with their 1-based rank as `place`."""
    return (
        log.orderBy("log_seq", ascending=ascending)
        .limit(n)
        .selectExpr(
            f"sort_array(collect_list(struct(log_seq, struct(*) AS row)), {ascending}) AS ends"
        )
        .selectExpr("posexplode(ends)")
        .selectExpr("col.row.*", "pos + 1 AS place")
    )


def get_head_and_tail_by_value(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return rows where `column <= n` (`side` is head) or `column > max(column) - n` (`side` is tail)."""
    is_tail = col(column) > df.selectExpr(f"max({column}) - {n}L").scalar()
    is_head = f"{column} <= {n}"
    return df.where(expr(is_head) | is_tail).selectExpr(
        "*", f"if({is_head}, 'head', 'tail') AS side"
    )
