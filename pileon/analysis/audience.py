"""Audience metrics: distinct repliers and most-replied posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pileon.functions.engagement import IS_REPLY
from pileon.functions.sql import exprs
from pileon.functions.times import utc_date
from pileon.operators.joins import bloom_filter_rows

_SKETCH_BITS = 14
_NUM_SALTS = 128


def estimate_distinct_repliers(
    search_posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count reply rows and estimate distinct repliers for each listed account, per month and overall (`all`).

    Theta sketches are exact and compact for the many small accounts, and within about 1% at any cardinality. The
    estimate is unaffected by row order or duplicates. Aggregation runs in two stages, first salted by partition id
    and then by period, so the input is scanned once and no task receives all sketches for a hot key.
    """
    listed_accounts = accounts.selectExpr("screen_name AS account").distinct()
    replies = search_posts.where(
        "NOT is_retweet AND reply_to_screen_name IS NOT NULL"
    ).selectExpr(
        "reply_to_screen_name AS account",
        f"trunc({utc_date('created_at')}, 'month') AS month",
        f"spark_partition_id() % {_NUM_SALTS} AS lane",
        "user_id",
    )
    return (
        bloom_filter_rows(replies, listed_accounts, ["account"])
        .groupBy("account", "month", "lane")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"theta_sketch_agg(user_id, {_SKETCH_BITS}) AS people",
            )
        )
        .selectExpr(
            "*", "explode(array(left(string(month), 7), 'all')) AS period_label"
        )
        .groupBy("account", "period_label")
        .agg(
            *exprs(
                "sum(n_rows) AS n_rows",
                f"theta_sketch_estimate(theta_union_agg(people, {_SKETCH_BITS})) AS n_repliers",
            )
        )
        .join(listed_accounts, "account")
    )


def find_most_replied_posts(search_posts: DataFrame, min_share: float) -> DataFrame:
    """Return the posts that receive at least `min_share` of all replies.

    Deduplicating refetched replies is required and dominates the cost; after that, exact counts are as cheap as a sketch.
    """
    replies = (
        search_posts.where(IS_REPLY)
        .selectExpr("reply_to_status_id", "status_id")
        .distinct()
    )
    counts = replies.groupBy("reply_to_status_id").agg(expr("count(*) AS n_replies"))
    return counts.where(
        col("n_replies")
        >= counts.selectExpr(f"ceil(sum(n_replies) * {min_share})").scalar()
    )
