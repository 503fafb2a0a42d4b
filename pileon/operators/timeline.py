"""Select the timeline posts that a scoring run processes, and find those it skips."""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pileon.functions.engagement import IS_ORIGINAL, is_mature
from pileon.operators.joins import can_broadcast, join_lookup, sample_for_skew
from pileon.operators.ordering import with_nearest_positions
from pileon.operators.picking import get_latest_version, get_top_n_per_group


class Direction(Enum):
    """The direction of a scoring run relative to each account's watermark."""

    SINCE = "since"
    UNTIL = "until"


def get_original_posts(timeline: DataFrame) -> DataFrame:
    """Return the latest version of each post, excluding retweets and replies. Quotes count as original."""
    return get_latest_version(timeline).where(IS_ORIGINAL)


def get_mature_posts(
    timeline: DataFrame, run_time: datetime, maturity_hours: float
) -> DataFrame:
    """Return the original posts that are at least `maturity_hours` old at `run_time`."""
    return get_original_posts(timeline).where(is_mature(run_time, maturity_hours))


def get_latest_posts(
    posts: DataFrame, n: int, group_col: str = "screen_name"
) -> DataFrame:
    """Return the `n` posts with the highest ids per `group_col`, ranked in the `place` column."""
    return get_top_n_per_group(posts, [group_col], [desc("status_id")], n)


def get_earliest_posts(posts: DataFrame, n: int) -> DataFrame:
    """Return each account's first `n` posts, ranked in the `post_no` column."""
    return get_top_n_per_group(
        posts, ["screen_name"], ["created_at", "status_id"], n, "post_no"
    )


def get_watermarks(view: DataFrame) -> DataFrame:
    """Return each account's watermark (`mark`), which is its `status_id` in the given log view."""
    return view.selectExpr("screen_name", "status_id AS mark")


def _filter_by_watermark(
    posts: DataFrame,
    watermarks: DataFrame,
    direction: Direction,
    how: str,
    sample: DataFrame,
) -> DataFrame:
    is_beyond_watermark = (
        "status_id > mark" if direction is Direction.SINCE else "status_id <= mark"
    )
    joined = join_lookup(
        posts, watermarks, "screen_name", how, spread_by="status_id", sample=sample
    )
    return joined.where(f"mark IS NULL OR {is_beyond_watermark}")


def get_ids_beyond_watermarks(
    timeline: DataFrame, watermarks: DataFrame, direction: Direction, *, unmarked: bool
) -> DataFrame:
    """Return the ids of the fetched posts beyond `watermarks`, reading only two timeline columns.

    If `unmarked` is true, also include the posts of accounts with no watermark.
    """
    fetches = timeline.selectExpr("screen_name", "status_id")
    if not can_broadcast(watermarks):
        fetches = fetches.distinct()
    return _filter_by_watermark(
        fetches,
        watermarks,
        direction,
        "left" if unmarked else "inner",
        sample_for_skew(timeline),
    ).select("status_id")


def get_pending_posts(
    timeline: DataFrame,
    watermarks: DataFrame,
    direction: Direction,
    initial_load_size: int,
) -> DataFrame:
    """Return the latest version of each post that a run would process.

    These are the posts above their account's watermark, or at or below it for a backfill. Accounts with no watermark
    get their `initial_load_size` newest posts. If that limit excludes posts, the newest excluded one is also returned,
    flagged `is_edge`, to record the cutoff.
    """
    posts = _filter_by_watermark(
        get_latest_version(timeline),
        watermarks,
        direction,
        "left",
        sample_for_skew(timeline),
    )
    incremental_posts = posts.where("mark IS NOT NULL").selectExpr(
        "* EXCEPT (mark)", "false AS is_edge"
    )
    initial_posts = get_latest_posts(posts.where("mark IS NULL"), initial_load_size + 1)
    return incremental_posts.unionByName(
        initial_posts.selectExpr(
            "* EXCEPT (mark, place)", f"place > {initial_load_size} AS is_edge"
        )
    )


def get_pending_id_ranges(
    pending: DataFrame, watermarks: DataFrame, direction: Direction
) -> DataFrame:
    """Return the id range (`above`, `up_to`] that `get_pending_posts` fully covers for each account.

    A null bound means unbounded. Accounts with neither bound are omitted.
    """
    lower_bound, upper_bound = (
        ("mark", "bigint(NULL)")
        if direction is Direction.SINCE
        else ("bigint(NULL)", "mark")
    )
    cutoffs = pending.where("is_edge").selectExpr(
        "screen_name", "status_id AS above", "bigint(NULL) AS up_to"
    )
    return watermarks.selectExpr(
        "screen_name", f"{lower_bound} AS above", f"{upper_bound} AS up_to"
    ).unionByName(cutoffs)


def get_posts_to_load(pending: DataFrame, screen_names: DataFrame) -> DataFrame:
    """Filter the output of `get_pending_posts` to the accounts in `screen_names`, dropping the cutoff rows."""
    posts = pending.where("NOT is_edge").drop("is_edge")
    return join_lookup(
        posts, screen_names, "screen_name", "left_semi", spread_by="status_id"
    )


def get_logged_ids(log: DataFrame) -> DataFrame:
    return log.select("status_id").distinct()


def not_logged(posts: DataFrame, log: DataFrame) -> DataFrame:
    """Return the posts whose id is not in the log under any screen name."""
    return posts.join(get_logged_ids(log), "status_id", "left_anti")


def compute_coverage(
    timeline: DataFrame, log: DataFrame, run_time: datetime, maturity_hours: float
) -> DataFrame:
    """Count each account's mature posts above its highest logged id, and label the account new, idle or continuing."""
    watermarks = log.groupBy("screen_name").agg(expr("max(status_id) AS mark"))
    posts = get_mature_posts(timeline, run_time, maturity_hours)
    new_post_counts = (
        join_lookup(
            posts,
            watermarks,
            "screen_name",
            "left",
            spread_by="status_id",
            sample=sample_for_skew(timeline),
        )
        .where("mark IS NULL OR status_id > mark")
        .groupBy("screen_name")
        .agg(expr("count(*) AS n"))
    )
    return new_post_counts.join(watermarks, "screen_name", "full").selectExpr(
        "screen_name",
        "coalesce(n, 0) AS n_posts",
        "if(mark IS NULL, 'new_account', if(n IS NULL, 'no_new_posts', 'continuing')) AS coverage",
        "concat('Scoring ', n, ' tweet(s) for ', screen_name, '.') AS message",
    )


def find_missed_posts(timeline: DataFrame, log: DataFrame) -> DataFrame:
    """Find unlogged original posts between two logged posts of an account, which both daily runs and backfills skip."""
    unlogged = not_logged(
        get_original_posts(timeline).selectExpr(
            "status_id", "screen_name", "created_at"
        ),
        log,
    )
    logged = log.selectExpr("screen_name", "status_id").distinct()
    return (
        with_nearest_positions(unlogged, logged, "screen_name", "status_id")
        .where("below IS NOT NULL AND above IS NOT NULL")
        .withColumnsRenamed({"below": "previous_logged_id", "above": "next_logged_id"})
    )
