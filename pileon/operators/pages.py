"""Parse reply counts from the stored web pages of posts, since the platform's API does not provide them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.config import FAILED_COUNT
from pileon.functions import markup, tags
from pileon.functions.sql import exprs, literal
from pileon.functions.text import post_url
from pileon.functions.times import utc_date
from pileon.operators.picking import get_latest_version

# The id of the HTML element that contains a post's reply count is this prefix followed by the post's id.
COUNTER_ID_PREFIX = "profile-tweet-action-reply-count-aria-"

_COUNTER_ID_EXPR = f"concat('{COUNTER_ID_PREFIX}', status_id)"

_OUTCOME_EXPR = """CASE WHEN reply_count IS NOT NULL THEN 'ok'
                   WHEN element IS NULL THEN 'no_page'
                   WHEN digits IS NULL THEN 'no_element'
                   WHEN digits = '' THEN 'no_digits'
                   ELSE 'overflow' END"""


def parse_reply_counts(pages: DataFrame) -> DataFrame:
    """Replace `html` with `reply_count` (null if parsing fails) and an `outcome` of `ok` or the failure reason.

    Parsing runs row by row in the scan stage, so pages are never shuffled and streaming DataFrames are supported.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    regex_input = f"concat({_COUNTER_ID_EXPR}, ' ', html)"
    element = f"regexp_extract({regex_input}, {literal(markup.PLAIN_ELEMENT)}, {markup.PLAIN_ELEMENT_GROUP})"
    digits = f"""CASE WHEN element = '{markup.FALLBACK_MARKER}' THEN {tags.extract_element_digits("html", _COUNTER_ID_EXPR)}
                      WHEN element <> '' THEN regexp_replace(element, {literal(markup.NON_DIGIT_CONTENT)}, '') END"""
    # Exploding single-element arrays stops the optimizer from inlining the expressions and searching a page twice.
    return (
        pages.selectExpr("*", f"explode(array({element})) AS element")
        .selectExpr(*passthrough_cols, "element", f"explode(array({digits})) AS digits")
        .selectExpr("*", "try_cast(digits AS int) AS reply_count")
        .selectExpr(*passthrough_cols, "reply_count", f"{_OUTCOME_EXPR} AS outcome")
    )


def get_latest_reply_counts(pages: DataFrame) -> DataFrame:
    """Return the parse result of each post's latest fetch. Earlier fetches are stale and never used as a fallback."""
    return get_latest_version(
        parse_reply_counts(
            pages.selectExpr("status_id", "fetched_at", "screen_name", "html")
        )
    )


def with_reply_counts(posts: DataFrame, reply_counts: DataFrame) -> DataFrame:
    """Add the latest `reply_count` to deduplicated posts; null if parsing failed or the post was never fetched."""
    unioned = posts.selectExpr("status_id", "struct(*) AS post").unionByName(
        reply_counts.select("status_id", "fetched_at", "reply_count"),
        allowMissingColumns=True,
    )
    merged = unioned.groupBy("status_id").agg(
        *exprs("first(post, true) AS post", "max_by(reply_count, fetched_at) AS n")
    )
    return merged.where("post IS NOT NULL").selectExpr("post.*", "n AS reply_count")


def get_reply_counts_per_fetch(pages: DataFrame) -> DataFrame:
    """Return the parse result of every fetch, with `FAILED_COUNT` in place of a null count."""
    parsed = parse_reply_counts(pages.selectExpr("status_id", "fetched_at", "html"))
    count_expr = f"coalesce(reply_count, {FAILED_COUNT}) AS reply_count"
    return parsed.selectExpr(
        "status_id", "fetched_at", count_expr, "outcome"
    ).distinct()


def count_failures_per_day(pages: DataFrame) -> DataFrame:
    """Count fetches, failures (no reply count) and failures without an HTTP 200 status, per account and UTC day."""
    fetches = parse_reply_counts(pages).selectExpr(
        "* EXCEPT (reply_count, outcome)", "reply_count IS NULL AS failed"
    )
    return (
        fetches.distinct()
        .groupBy("screen_name", expr(f"{utc_date('fetched_at')} AS fetch_date"))
        .agg(
            *exprs(
                "count(*) AS n_fetches",
                "count_if(failed) AS n_failed",
                "count_if(failed AND http_status IS DISTINCT FROM 200) AS n_http_errors",
                "every(failed) AS all_failed",
            )
        )
    )


def get_pages_to_fetch(posts: DataFrame, pages: DataFrame, site_url: str) -> DataFrame:
    """Return the posts that were never fetched or whose latest fetch failed, with their URL and CSS selector."""
    attempts = (
        pages.selectExpr(
            "status_id",
            "fetched_at",
            "http_status",
            "html IS NOT NULL AND http_status <=> 200 AS usable",
        )
        .distinct()
        .groupBy("status_id")
        .agg(
            *exprs(
                "count(*) AS n_attempts",
                "max_by(http_status, fetched_at) AS last_http_status",
                "max_by(usable, fetched_at) AS usable",
            )
        )
    )
    return (
        posts.join(attempts, "status_id", "left")
        .where("usable IS NOT TRUE")
        .selectExpr(
            "status_id",
            "screen_name",
            f"{post_url(site_url)} AS url",
            f"concat('#', {_COUNTER_ID_EXPR}) AS selector",
            "coalesce(n_attempts, 0) AS n_attempts",
            "last_http_status",
        )
    )
