"""Update the log's outcome columns with posting results. Rows are never inserted, deleted or reordered."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.config import NOT_SENT, Settings
from pileon.functions.engagement import IS_OPEN
from pileon.functions.sql import assign, exprs, literal
from pileon.operators.gates import is_candidate
from pileon.operators.joins import join_lookup
from pileon.operators.log import normalize_log
from pileon.schemas import OUTCOME_COLUMNS

SENDING_FAILED = f"(status_id_post <=> '{NOT_SENT}')"

_UPDATE_JOIN_KEYS = ["status_id", "screen_name", "timestamp_scrape"]
_SEQ_COLUMNS = {name: f"{name}_seq" for name in OUTCOME_COLUMNS}


def record_choices(log: DataFrame, sent: DataFrame, settings: Settings) -> DataFrame:
    """Return the candidate rows of each account in `sent`, marked as considered, with the chosen row marked posted."""
    choices = sent.selectExpr(
        "screen_name",
        "followers_count",
        "log_seq AS chosen_seq",
        "text_post AS message",
    )
    joined = join_lookup(
        normalize_log(log.where(IS_OPEN)), choices, "screen_name", spread_by="log_seq"
    )
    is_chosen = "log_seq = chosen_seq"
    updated = assign(
        joined.where(is_candidate(settings)),
        considered="1",
        timestamp_post=literal(settings.run_time),
        posted=f"int({is_chosen})",
        status_id_post=f"if({is_chosen}, '', status_id_post)",
        text_post=f"if({is_chosen}, message, text_post)",
    )
    return updated.selectExpr(*log.columns)


def get_failed_accounts(updates: DataFrame) -> DataFrame:
    """Return the accounts for which sending failed at least once."""
    return updates.where(SENDING_FAILED).select("screen_name").distinct()


def exclude_accounts(updates: DataFrame, accounts: DataFrame) -> DataFrame:
    return join_lookup(
        updates, accounts, "screen_name", "left_anti", spread_by="update_seq"
    )


def _with_latest_values(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Join log rows to the latest non-null update of each outcome column, as `new_<column>`."""
    latest_exprs = (
        f"max(if({name} IS NULL, NULL, struct(update_seq AS seq, {name} AS value))) AS new_{name}"
        for name in OUTCOME_COLUMNS
    )
    latest = updates.groupBy(*_UPDATE_JOIN_KEYS).agg(
        *exprs(*latest_exprs, "count(*) AS n_updates", "max(update_seq) AS newest_seq")
    )
    return join_lookup(
        log, latest, _UPDATE_JOIN_KEYS, spread_by="log_seq", nulls_match=True
    )


def apply_updates(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge deduplicated updates into the log column by column, and return the matched rows with `n_updates`.

    An update matches every row with the same account, post and scrape time, using null-safe equality. A null value
    leaves the column unchanged; otherwise the highest `update_seq` takes precedence.
    """
    joined = _with_latest_values(log, updates)
    merged = assign(
        joined,
        **{name: f"coalesce(new_{name}.value, {name})" for name in OUTCOME_COLUMNS},
    )
    return merged.selectExpr(*log.columns, "n_updates")


def with_update_seqs(log: DataFrame) -> DataFrame:
    """Add any missing sequence columns that `get_updated_rows` uses to track applied updates."""
    missing_cols = [
        name
        for name in (*_SEQ_COLUMNS.values(), "last_update_seq")
        if name not in log.columns
    ]
    return log.selectExpr("*", *(f"bigint(NULL) AS {name}" for name in missing_cols))


def get_updated_rows(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the log rows matched by `updates`, with their new outcomes.

    Each row stores the sequence number of the update that last set each column. Updates are therefore idempotent and
    can arrive out of order across calls: an older update never overwrites a newer one.
    """
    log = with_update_seqs(log)
    assignments = {"last_update_seq": "greatest(last_update_seq, newest_seq)"}
    for name, seq_col in _SEQ_COLUMNS.items():
        assignments[name] = (
            f"if({seq_col} >= new_{name}.seq, {name}, coalesce(new_{name}.value, {name}))"
        )
        assignments[seq_col] = f"greatest({seq_col}, new_{name}.seq)"
    return assign(_with_latest_values(log, updates), **assignments).selectExpr(
        *log.columns
    )


def unmatched_updates(updates: DataFrame, log: DataFrame) -> DataFrame:
    """Return the updates that match no row of `log`. Expects deduplicated `updates`."""
    log_keys = log.selectExpr(*_UPDATE_JOIN_KEYS).distinct()
    return join_lookup(
        updates,
        log_keys,
        _UPDATE_JOIN_KEYS,
        "left_anti",
        spread_by="update_seq",
        nulls_match=True,
    )
