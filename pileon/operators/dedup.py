"""Deduplicate scores in the log.

A group of duplicates can be arbitrarily large, so each is aggregated to the values that identify the rows to keep, and
only groups with rows to drop are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.functions.sql import assign, exprs
from pileon.functions.times import truncate_time
from pileon.operators.columns import filter_column_names
from pileon.operators.joins import join_lookup, bloom_filter_rows
from pileon.operators.log import normalize_log
from pileon.schemas import LOG_COLUMNS


def keep_max_reply_rows(log: DataFrame) -> DataFrame:
    """Keep the rows with the highest reply count for each post, including ties."""
    normalized = normalize_log(log)
    conflicts = (
        normalized.groupBy("status_id")
        .agg(*exprs("max(reply_count) AS most", "min(reply_count) AS fewest"))
        .where("fewest < most")
    )
    return (
        join_lookup(
            normalized,
            conflicts,
            "status_id",
            "left",
            spread_by="log_seq",
            few_match=True,
        )
        .where("most IS NULL OR reply_count = most")
        .selectExpr(*log.columns)
    )


def keep_first_per_period(
    log: DataFrame, unit: str = "hour", ignore_pattern: str | None = None
) -> DataFrame:
    """Deduplicate rows scored in the same UTC `unit`, keeping the first one logged and its exact duplicates.

    Columns whose name matches the regular expression `ignore_pattern` are excluded from the comparison.
    """
    ignored = {
        "log_seq",
        "timestamp_scrape",
        *(filter_column_names(LOG_COLUMNS, ignore_pattern) if ignore_pattern else ()),
    }
    # Put a high-cardinality key first to speed up the join's sort.
    key_cols = [
        name
        for name in dict.fromkeys(["status_id", *LOG_COLUMNS, "period"])
        if name not in ignored
    ]
    normalized = assign(
        normalize_log(log), period=truncate_time("timestamp_scrape", unit)
    )
    times_differ = "min(timestamp_scrape) < max(timestamp_scrape) AS times_differ"
    # Hash the short columns to find the few candidate duplicates, so that only their text columns are shuffled.
    hashed = assign(
        normalized,
        outline=f"xxhash64({', '.join(name for name in key_cols if 'text' not in name)})",
    )
    candidate_hashes = (
        hashed.groupBy("outline").agg(*exprs(times_differ)).where("times_differ")
    )
    conflicts = (
        bloom_filter_rows(hashed, candidate_hashes, ["outline"])
        .groupBy(*key_cols)
        .agg(*exprs("min_by(timestamp_scrape, log_seq) AS kept_time", times_differ))
        .where("times_differ")
    )
    return (
        join_lookup(
            normalized,
            conflicts,
            key_cols,
            "left",
            spread_by="log_seq",
            nulls_match=True,
            few_match=True,
        )
        .where("kept_time IS NULL OR timestamp_scrape = kept_time")
        .selectExpr(*log.columns)
    )
