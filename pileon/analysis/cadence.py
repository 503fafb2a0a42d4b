"""Regression of ratio on posting interval for large accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.analysis.accounts import compute_rounded_metrics
from pileon.functions.numbers import is_finite
from pileon.functions.sql import exprs


def filter_large_active_accounts(account_stats: DataFrame) -> DataFrame:
    """Return accounts with over a million followers, a posting interval under 24 hours and an overall ratio below 1."""
    return compute_rounded_metrics(account_stats).where(
        f"followers_count > 1000000 AND hour_between < 24 AND ratio < 1 AND {is_finite('ratio')}"
    )


def fit_linear_regression(accounts: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit of `ratio` on `hour_between`. Undefined statistics are null."""
    has_x_variance = "min(hour_between) < max(hour_between)"
    return accounts.selectExpr(
        "count(*) AS n_accounts",
        f"if({has_x_variance}, regr_slope(ratio, hour_between), NULL) AS slope",
        f"if({has_x_variance}, regr_intercept(ratio, hour_between), NULL) AS intercept",
        f"if({has_x_variance} AND min(ratio) < max(ratio), regr_r2(ratio, hour_between), NULL) AS r_squared",
    )


def fit_loess(
    accounts: DataFrame,
    num_points: int = 80,
    span: float = 0.75,
    min_distinct_intervals: int = 10,
) -> DataFrame:
    """Fit a local quadratic regression (LOESS) of `ratio` on `hour_between` at evenly spaced grid points.

    Each point applies tricube weights to the nearest `span` fraction of accounts. Posting intervals are multiples of
    0.1 hours below 24, so any number of accounts aggregates to at most 240 weighted values before fitting.
    Distances use integer arithmetic, so accounts on a neighbourhood boundary get exactly zero weight.
    """
    point_window = "OVER (PARTITION BY point_no)"
    min_tenths = f"min(tenths) {point_window}"
    max_tenths = f"max(tenths) {point_window}"
    weighted = (
        accounts.selectExpr("bigint(rint(hour_between * 10)) AS tenths", "ratio")
        .groupBy("tenths")
        .agg(*exprs("count(*) AS n", "avg(ratio) AS y"))
        .selectExpr("*", f"explode(sequence(1, {num_points})) AS point_no")
        .selectExpr(
            "*",
            f"{min_tenths} * ({num_points} - point_no) + {max_tenths} * (point_no - 1) AS target",
            f"floor({span} * sum(n) {point_window}) AS n_near",
            f"count(*) {point_window} AS n_paces",
        )
        .where(f"n_paces >= {min_distinct_intervals}")
        .selectExpr("*", f"tenths * {num_points - 1} - target AS gap")
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY point_no ORDER BY abs(gap)) AS n_within"
        )
        .selectExpr(
            "*", f"min(if(n_within >= n_near, abs(gap), NULL)) {point_window} AS radius"
        )
        .selectExpr(
            "*",
            "if(abs(gap) < radius, n * pow(1 - pow(abs(gap) / radius, 3), 3), NULL) AS w",
        )
    )

    # The fit uses a polynomial basis that is orthogonal under the weights: 1, x and `quadratic_term`.
    def quadratic_term(x: str) -> str:
        return f"({x} * {x} - skew * {x} - spread)"

    centred = weighted.selectExpr(
        "*", f"sum(w * gap) {point_window} / sum(w) {point_window} AS centre"
    )
    moments = centred.selectExpr("*", "gap - centre AS x").selectExpr(
        "*",
        f"sum(w * x * x) {point_window} / sum(w) {point_window} AS spread",
        f"try_divide(sum(w * x * x * x) {point_window}, sum(w * x * x) {point_window}) AS skew",
    )
    fitted = f"""sum(w * y) / sum(w)
                 - sum(w * y * x) / sum(w * x * x) * max(centre)
                 + sum(w * y * {quadratic_term('x')}) / sum(w * pow({quadratic_term('x')}, 2)) * max({quadratic_term('(-centre)')})"""
    return moments.groupBy("point_no").agg(
        *exprs(
            f"max(target) / {10 * (num_points - 1)} AS hour_between",
            f"if(count(w) >= 3, {fitted}, NULL) AS fitted_ratio",
        )
    )
