"""Posting volume and engagement metrics per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pileon.functions.engagement import APPROVALS
from pileon.functions.numbers import divide, divide_half_even, rounded_quotient
from pileon.functions.sql import exprs
from pileon.functions.times import MICROS_PER_HOUR, micros_between
from pileon.operators.log import normalize_log
from pileon.operators.ordering import number_rows

_MEAN_TO_TOTAL_COLUMN = {
    "favorite_count": "total_favorites",
    "retweet_count": "total_retweets",
    "reply_count": "total_replies",
}
_PROFILE_COLUMNS = ["followers_count", "statuses_count"]

_TIME_SPAN_MICROS = micros_between("first_created_at", "last_created_at")
_HOURS_BETWEEN_POSTS = f"{_TIME_SPAN_MICROS} / {MICROS_PER_HOUR} / n_rows"


def aggregate_by_account(log: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute totals and any `extra_aggs` per account. An account's time span is null if any `created_at` is null."""
    no_null_timestamps = "count(created_at) = count(*)"
    agg_exprs = exprs(
        "count(*) AS n_rows",
        *(
            f"sum({column}) AS {total_column}"
            for column, total_column in _MEAN_TO_TOTAL_COLUMN.items()
        ),
        f"sum({APPROVALS}) AS total_approvals",
        f"count_if(reply_count > {APPROVALS}) AS n_ratioed",
        "max(reply_count) AS max_replies",
        f"if({no_null_timestamps}, min(created_at), NULL) AS first_created_at",
        f"if({no_null_timestamps}, max(created_at), NULL) AS last_created_at",
        *extra_aggs,
    )
    return normalize_log(log).groupBy("screen_name").agg(*agg_exprs)


def compute_account_ratios(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop accounts whose overall ratio is undefined (0/0), and join follower and status counts."""
    profile_counts = profiles.selectExpr("screen_name", *_PROFILE_COLUMNS)
    return totals.where("total_replies <> 0 OR total_approvals <> 0").join(
        profile_counts, "screen_name", "left"
    )


def compute_rounded_metrics(account_stats: DataFrame) -> DataFrame:
    """Return each account's posting interval, ratio and mean counts, using exact rounding for display."""
    interval_denominator = f"cast(n_rows AS decimal(20, 0)) * {MICROS_PER_HOUR}"
    return account_stats.selectExpr(
        "screen_name",
        f"{rounded_quotient(_TIME_SPAN_MICROS, interval_denominator, 1)} AS hour_between",
        f"{rounded_quotient('total_replies', 'total_approvals', 5)} AS ratio",
        *(
            f"{divide_half_even(total_column, 'n_rows')} AS {mean_column}"
            for mean_column, total_column in _MEAN_TO_TOTAL_COLUMN.items()
        ),
        *_PROFILE_COLUMNS,
    )


def rank_accounts_by_ratio(account_stats: DataFrame) -> DataFrame:
    """Add `ratio_rank` to the output of `compute_rounded_metrics`, ranking by descending ratio, then by name."""
    return number_rows(
        compute_rounded_metrics(account_stats),
        [desc("ratio"), "screen_name"],
        "ratio_rank",
    )


def unpivot_metrics(account_stats: DataFrame) -> DataFrame:
    """Return unrounded metrics in long format, with one row per account and metric."""
    wide_df = account_stats.selectExpr(
        "screen_name",
        f"{divide('total_replies', 'total_approvals')} AS ratio",
        f"{_HOURS_BETWEEN_POSTS} AS hour_between",
        *(
            f"{total_column} / n_rows AS {mean_column}"
            for mean_column, total_column in _MEAN_TO_TOTAL_COLUMN.items()
        ),
        *(f"double({column}) AS {column}" for column in _PROFILE_COLUMNS),
    )
    long_df = wide_df.unpivot(
        ["screen_name", "ratio", "hour_between"], None, "metric", "metric_value"
    )
    return long_df.selectExpr(
        "screen_name", "metric", "metric_value", "ratio", "hour_between"
    )


def compute_posting_volumes(log: DataFrame) -> DataFrame:
    """Return each account's row count, distinct post count, share of the log and posting interval, ranked by volume."""
    ranked = number_rows(
        aggregate_by_account(log, "count(DISTINCT status_id) AS n_posts").selectExpr(
            "screen_name", "n_rows", "n_posts", "first_created_at", "last_created_at"
        ),
        [desc("n_rows"), "screen_name"],
        "volume_rank",
    )
    return ranked.withColumn(
        "n_all", ranked.selectExpr("sum(n_rows)").scalar()
    ).selectExpr(
        "screen_name",
        "n_rows",
        "n_posts",
        "n_rows / n_all AS row_share",
        "first_created_at",
        "last_created_at",
        f"{_HOURS_BETWEEN_POSTS} AS hour_between",
        "volume_rank",
    )


def find_ratioed_accounts(totals: DataFrame) -> DataFrame:
    """Return accounts whose overall ratio exceeds 1 at five decimals, with counts that help spot a single outlier post."""
    return totals.where(
        f"nanvl({rounded_quotient('total_replies', 'total_approvals', 5)}, 0) > 1"
    ).selectExpr(
        "screen_name",
        f"{divide('total_replies', 'total_approvals')} AS ratio",
        "total_replies",
        "total_approvals",
        "n_rows",
        "n_ratioed",
        "max_replies",
    )
