"""Log profiling queries: accounts, thresholds, distributions and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pileon.analysis import accounts, cadence, distributions, posts, thresholds
from pileon.config import Settings
from pileon.models.audience_tone import classify_tones
from pileon.models.reply_counts import estimate_replies
from pileon.plans.profiling import profile_log
from pileon.plans.stored_log import LOG
from pileon.queries.trial import DEFAULT_SETTINGS, create_scratch_store
from pileon.sources.tables import Tables

_CANDIDATE_BASIS_POINTS = (1, 5, 10)
_PERCENTILES = (25, 50, 75, 90, 99)


def _load_account_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return accounts.compute_account_ratios(
        accounts.aggregate_by_account(tables[LOG]), tables["profiles"]
    )


def analyze_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the analysis job and return each account's mean engagement, audience, cadence and ratio, worst first."""
    tables, store = create_scratch_store(spark, data_dir)
    return profile_log(tables[LOG], tables["profiles"], store, settings)


def posts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's posting volume and frequency, most active first."""
    return accounts.compute_posting_volumes(Tables(spark, data_dir)[LOG])


def ratioed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with more total replies than approvals."""
    return accounts.find_ratioed_accounts(
        accounts.aggregate_by_account(Tables(spark, data_dir)[LOG])
    )


def account_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the account summary to one row per account and metric, for charts."""
    return accounts.unpivot_metrics(_load_account_ratios(spark, data_dir))


def metric_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each account metric, using ten bins on a shared log scale."""
    return distributions.compute_log_histograms(account_metrics_long(spark, data_dir))


def cadence_ratio_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of ratio on hours between posts, for large, active accounts."""
    return cadence.fit_linear_regression(
        cadence.filter_large_active_accounts(_load_account_ratios(spark, data_dir))
    )


def cadence_ratio_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve to the same accounts as `cadence_ratio_line`, to show nonlinear trends."""
    return cadence.fit_loess(
        cadence.filter_large_active_accounts(_load_account_ratios(spark, data_dir))
    )


def follower_scaled_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each log row's replies and approvals per follower, and flag those that meet the threshold."""
    tables = Tables(spark, data_dir)
    return thresholds.compute_engagement_per_follower(
        tables[LOG], tables["profiles"], settings.min_follower_share
    )


def threshold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all log rows that would pass each of three candidate follower thresholds."""
    tables = Tables(spark, data_dir)
    return thresholds.evaluate_candidate_thresholds(
        tables[LOG], tables["profiles"], _CANDIDATE_BASIS_POINTS
    )


def account_threshold_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of each account's rows that meet the follower threshold, with its category and tones."""
    tables = Tables(spark, data_dir)
    threshold_counts = thresholds.count_by_account_and_threshold(
        tables[LOG], tables["profiles"], settings.min_follower_share
    )
    return thresholds.with_facets(
        thresholds.compute_account_shares(threshold_counts), tables["accounts"]
    )


def threshold_share_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin accounts by the share of their rows that meet the threshold, per category and per tone."""
    tables = Tables(spark, data_dir)
    threshold_counts = thresholds.count_by_account_and_threshold(
        tables[LOG], tables["profiles"], settings.min_follower_share
    )
    return thresholds.compute_share_histograms(threshold_counts, tables["accounts"])


def scrape_run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scoring run's timestamp, row count and post age."""
    return posts.compute_run_volumes(Tables(spark, data_dir)[LOG])


def mood_ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratios by category and audience mood, to show whether hostile audiences correlate with worse ratios."""
    tables = Tables(spark, data_dir)
    return posts.aggregate_ratios_by_mood(tables[LOG], tables["accounts"])


def daily_ratio_leaders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n: int = 10,
) -> DataFrame:
    """Return each day's `n` worst-ratio accounts with their worst post, excluding low-engagement posts."""
    tables = Tables(spark, data_dir)
    return posts.rank_daily_top_accounts(
        tables[LOG], tables["profiles"], settings.min_follower_share, n
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's ratio quantiles, as a baseline for judging how unusual a new score is."""
    return distributions.estimate_ratio_quantiles(
        Tables(spark, data_dir)[LOG], _PERCENTILES
    )


def estimate_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict reply counts for logged posts that lack one, and for held-out posts used to evaluate the model."""
    tables = Tables(spark, data_dir)
    return estimate_replies(tables[LOG], tables["profiles"]).rows


def classify_audience_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict audience tone for unlabeled accounts, and for held-out accounts used to evaluate the model."""
    tables = Tables(spark, data_dir)
    return classify_tones(tables["accounts"], tables["search_posts"], tables[LOG]).rows
