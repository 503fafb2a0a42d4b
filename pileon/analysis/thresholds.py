"""Post and account statistics for tuning the follower threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.engagement import APPROVALS, per_follower, reaches_share
from pileon.functions.sql import exprs
from pileon.functions.text import binarize_category
from pileon.operators.accounts import deduplicate_accounts, with_followers
from pileon.operators.log import normalize_log

_FACETS = ("category", "user_tone", "audience_tone")


def compute_engagement_per_follower(
    log: DataFrame, profiles: DataFrame, min_share: float
) -> DataFrame:
    """Compute approvals and replies per follower for each row, and flag whether each meets `min_share`."""
    return with_followers(normalize_log(log), profiles).selectExpr(
        "log_seq",
        "screen_name",
        "followers_count",
        f"{APPROVALS} AS ratio_den",
        "reply_count AS ratio_num",
        f"{per_follower(APPROVALS)} AS ratio_den_frac",
        f"{per_follower('reply_count')} AS ratio_num_frac",
        f"int({reaches_share(APPROVALS, min_share)}) AS ratio_den_exc",
        f"int({reaches_share('reply_count', min_share)}) AS ratio_num_exc",
    )


def evaluate_candidate_thresholds(
    log: DataFrame, profiles: DataFrame, basis_points: Sequence[int]
) -> DataFrame:
    """Count rows that meet or miss each candidate threshold, by approvals (`den`) and replies (`num`), in one pass."""
    count_exprs = []
    for metric, metric_expr in (("den", APPROVALS), ("num", "reply_count")):
        for threshold in basis_points:
            meets_threshold = reaches_share(metric_expr, threshold / 10_000)
            count_exprs += [
                f"""struct('{metric}' AS metric, {threshold} AS threshold_bp, {reached} AS reached,
                           count_if(int({meets_threshold}) = {reached}) AS n_rows, count({meets_threshold}) AS n_judged)"""
                for reached in (0, 1)
            ]
    return (
        with_followers(normalize_log(log), profiles)
        .selectExpr(f"array({', '.join(count_exprs)}) AS sides")
        .selectExpr("inline(sides)")
        .where("n_rows > 0")
        .selectExpr(
            "metric",
            "threshold_bp",
            "reached",
            "n_rows",
            "n_rows / n_judged AS row_share",
        )
    )


def threshold_count_exprs(min_share: float) -> list[str]:
    """Build the `n_below` and `n_reached` aggregate expressions for normalized log rows with `followers_count`."""
    meets_threshold = reaches_share(APPROVALS, min_share)
    return [
        f"count_if(NOT {meets_threshold}) AS n_below",
        f"count_if({meets_threshold}) AS n_reached",
    ]


def count_by_account_and_threshold(
    log: DataFrame, profiles: DataFrame, min_share: float
) -> DataFrame:
    """Count each account's rows that meet or miss the follower threshold `min_share`."""
    return (
        with_followers(normalize_log(log), profiles)
        .groupBy("screen_name")
        .agg(*exprs(*threshold_count_exprs(min_share)))
    )


def compute_overall_shares(threshold_counts: DataFrame) -> DataFrame:
    """Return the count and share of rows that meet or miss the threshold across all accounts."""
    return (
        threshold_counts.selectExpr(
            "sum(n_below) AS n_below", "sum(n_reached) AS n_reached"
        )
        .selectExpr(
            "stack(2, 0, n_below, 1, n_reached) AS (reached, n_rows)",
            "n_below + n_reached AS n_judged",
        )
        .where("n_rows > 0")
        .selectExpr("reached", "n_rows", "n_rows / n_judged AS row_share")
    )


def compute_account_shares(threshold_counts: DataFrame) -> DataFrame:
    """Return each account's threshold counts as shares of the account total and of the overall total."""
    return (
        threshold_counts.where("n_below + n_reached > 0")
        .withColumn(
            "n_all", threshold_counts.selectExpr("sum(n_below + n_reached)").scalar()
        )
        .selectExpr(
            "screen_name",
            "n_below",
            "n_reached",
            "n_below / (n_below + n_reached) AS share_below",
            "n_reached / (n_below + n_reached) AS share_reached",
            "n_below / n_all AS overall_below",
            "n_reached / n_all AS overall_reached",
        )
    )


def with_facets(account_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the binary category (politics or not), user tone and audience tone. Unlisted accounts get nulls."""
    labels = deduplicate_accounts(
        accounts, "category1", "user_tone", "audience_tone"
    ).selectExpr(
        "screen_name",
        f"{binarize_category('category1')} AS category",
        "user_tone",
        "audience_tone",
    )
    return account_stats.join(labels, "screen_name", "left")


def compute_share_histograms(
    threshold_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count accounts per facet value, binned by their share of rows that meet the threshold.

    Bins are right-closed and centred on multiples of 0.1. Integer arithmetic avoids rounding errors at bin edges.
    """
    stack_args = ", ".join(f"'{facet}', {facet}" for facet in _FACETS)
    return (
        with_facets(
            threshold_counts.selectExpr("*", "n_below + n_reached AS n").where("n > 0"),
            accounts,
        )
        .selectExpr(
            f"stack({len(_FACETS)}, {stack_args}) AS (facet, facet_value)",
            "int((20 * n_reached + n - 1) DIV (2 * n)) AS bin_no",
        )
        .groupBy("facet", "facet_value", "bin_no")
        .agg(expr("count(*) AS n_accounts"))
    )
