"""SQL expressions for post scoring eligibility and engagement metrics."""

from datetime import datetime, timedelta

from pileon.functions.numbers import divide
from pileon.functions.sql import literal

APPROVALS = "(bigint(favorite_count) + retweet_count)"
RATIO = divide("reply_count", APPROVALS)

IS_ORIGINAL = "(NOT is_retweet AND reply_to_status_id IS NULL)"
IS_REPLY = "(NOT is_retweet AND reply_to_status_id IS NOT NULL)"
IS_OPEN = "(considered = 0 AND posted = 0)"
HAS_MESSAGE = "(text_post <> '')"


def is_mature(run_time: datetime, hours: float) -> str:
    """Check whether the post has had at least `hours` to collect replies as of `run_time`."""
    return f"(created_at <= {literal(run_time - timedelta(hours=hours))})"


def per_follower(metric: str) -> str:
    return divide(metric, "followers_count")


def reaches_share(metric: str, min_share: float) -> str:
    """Check whether `metric` per follower is at least `min_share`. Return null for a null follower count or 0/0."""
    return f"(nanvl({per_follower(metric)}, NULL) >= {literal(float(min_share))})"
