"""Build and normalize score log rows, and find each account's highest and lowest ratios."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pileon.functions.engagement import RATIO, is_mature
from pileon.functions.sql import exprs
from pileon.operators.picking import (
    HIGHEST_RATIO,
    LOWEST_RATIO,
    get_top_row_per_group,
    get_latest_version,
)
from pileon.schemas import LOG_COLUMNS, POST_COLUMNS

_NORMALIZED_EXPRS = {
    "favorite_count": "coalesce(favorite_count, 0)",
    "retweet_count": "coalesce(retweet_count, 0)",
    "reply_count": "coalesce(reply_count, 0)",
    "ratio": "nanvl(coalesce(ratio, 0D), 0D)",
    "status_id_post": "coalesce(status_id_post, '')",
    "text_post": "coalesce(text_post, '')",
}


def normalized_expr(column: str) -> str:
    """Return the SQL expression that `normalize_log` uses for a column."""
    return _NORMALIZED_EXPRS.get(column, column)


def normalize_log(log: DataFrame) -> DataFrame:
    """Replace null counts and null or NaN ratios with 0, and null message ids and text with empty strings."""
    return log.selectExpr(
        *(f"{normalized_expr(name)} AS {name}" for name in log.columns)
    )


def build_log_rows(
    posts: DataFrame,
    scrape_time_expr: str,
    after_seq: int,
    run_cols: Sequence[str] = (),
) -> DataFrame:
    """Score posts that have a `reply_count` and return them as open log rows with `log_seq` above `after_seq`.

    Within an account, sequence numbers follow `created_at`, with ties in timeline order (higher id first). They are
    not consecutive, so each task can assign them independently. `scrape_time_expr` is the SQL expression for
    `timestamp_scrape`. The `run_cols` are kept in the output and used as the leading sort keys.
    """
    return posts.orderBy(
        *run_cols, "screen_name", "created_at", desc("status_id")
    ).selectExpr(
        f"{after_seq}L + 1 + monotonically_increasing_id() AS log_seq",
        *POST_COLUMNS,
        "reply_count",
        f"{RATIO} AS ratio",
        f"{scrape_time_expr} AS timestamp_scrape",
        "0 AS considered",
        "0 AS posted",
        "string(NULL) AS status_id_post",
        "string(NULL) AS text_post",
        "cast(NULL AS timestamp_ltz) AS timestamp_post",
        *run_cols,
    )


def get_latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest log row for each post."""
    return get_latest_version(log, "status_id", "log_seq")


def top_ratio(log: DataFrame, run_time: datetime, min_age_hours: float) -> DataFrame:
    """Return each account's highest-ratio post among those at least `min_age_hours` old."""
    mature_posts = log.where(is_mature(run_time, min_age_hours)).select(LOG_COLUMNS)
    return get_top_row_per_group(
        normalize_log(mature_posts), ["screen_name"], HIGHEST_RATIO
    )


def get_ratio_extremes(log: DataFrame) -> DataFrame:
    """Return each account's rows with the highest (`hi`) and lowest (`lo`) stored ratio, ignoring null and NaN."""
    output_cols = "log_seq, status_id, created_at, ratio, text"
    return (
        log.where("ratio IS NOT NULL AND NOT isnan(ratio)")
        .groupBy("screen_name")
        .agg(
            *exprs(
                f"max_by(struct('hi' AS extreme, {output_cols}), {HIGHEST_RATIO}) AS hi",
                f"max_by(struct('lo' AS extreme, {output_cols}), {LOWEST_RATIO}) AS lo",
            )
        )
        .selectExpr("screen_name", "inline(array(hi, lo))")
    )
