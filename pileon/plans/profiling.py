"""The analysis job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pileon.analysis import accounts, cadence, distributions, thresholds
from pileon.config import Settings
from pileon.operators.accounts import with_followers
from pileon.session import run_in_parallel, materialize
from pileon.sources.store import Store

RANKING = "account_ranking"


def profile_log(
    log: DataFrame, profiles: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Write the account ranking (worst ratio first) and the tables for its charts, and return the ranking.

    The log is scanned once. All outputs are derived from its per-account aggregates.
    """
    count_exprs = thresholds.threshold_count_exprs(settings.min_follower_share)
    totals = materialize(
        accounts.aggregate_by_account(with_followers(log, profiles), *count_exprs)
    )
    account_ratios = accounts.compute_account_ratios(totals, profiles)
    output_builders = {
        RANKING: lambda: accounts.rank_accounts_by_ratio(account_ratios),
        "rows_per_account": lambda: totals.selectExpr("screen_name", "n_rows"),
        "overall_threshold_shares": lambda: thresholds.compute_overall_shares(totals),
        "account_threshold_shares": lambda: thresholds.compute_account_shares(totals),
        "ratioed_accounts": lambda: accounts.find_ratioed_accounts(totals),
        "metric_histograms": lambda: distributions.compute_log_histograms(
            accounts.unpivot_metrics(account_ratios)
        ),
        "cadence_line": lambda: cadence.fit_linear_regression(
            cadence.filter_large_active_accounts(account_ratios)
        ),
    }

    def write_output(name: str) -> None:
        store.replace(name, output_builders[name]())

    with store.run():
        run_in_parallel(
            store.spark, *(partial(write_output, name) for name in output_builders)
        )
    return store.read(RANKING)
