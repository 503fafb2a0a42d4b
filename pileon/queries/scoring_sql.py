"""DuckDB reference SQL for the queries in `scoring`."""

from pileon.queries.shared_sql import (
    COUNTERS_CTE,
    FETCHES_CTE,
    IS_MATURE,
    IS_ORIGINAL,
    POSTS_CTE,
    RATIO,
    RUN_TIME,
    SCRAPE_TIMESTAMP,
    TRACKED_ACCOUNTS_CTE,
    to_utc,
)

_SCORED_COLUMNS = f"""user_id, screen_name, created_at, status_id, favorite_count, retweet_count, text, reply_count,
              {RATIO} AS ratio, {SCRAPE_TIMESTAMP} AS timestamp_scrape"""


def _build_scoring_sql(
    sort_direction: str, comparison_op: str, extra_columns: str
) -> str:
    return f"""
WITH {POSTS_CTE}, {TRACKED_ACCOUNTS_CTE}, {COUNTERS_CTE},
marks AS (
    SELECT screen_name, status_id AS mark FROM score_log
    QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY created_at {sort_direction} NULLS LAST, log_seq) = 1),
loaded AS (
    SELECT * FROM posts JOIN tracked USING (screen_name) LEFT JOIN marks USING (screen_name)
    QUALIFY coalesce(
        status_id {comparison_op} mark, row_number() OVER (PARTITION BY screen_name ORDER BY status_id DESC) <= 100))
SELECT {_SCORED_COLUMNS}, {extra_columns}
FROM loaded JOIN counters USING (status_id)
WHERE {IS_ORIGINAL} AND {IS_MATURE} AND reply_count IS NOT NULL"""


# These two queries omit `log_seq` because only its ordering is deterministic, not its values.
POSTS_SCORED_SINCE_MARKS = _build_scoring_sql(
    "DESC", ">", "0 AS considered, 0 AS posted"
)
ALL_MATURE_POSTS_SCORED = f"""
WITH {POSTS_CTE}, {COUNTERS_CTE}
SELECT {_SCORED_COLUMNS}, 0 AS considered, 0 AS posted
FROM posts JOIN counters USING (status_id) WHERE {IS_MATURE} AND reply_count IS NOT NULL"""

BACKFILL_AND_SCORE = _build_scoring_sql(
    "ASC", "<=", "status_id IN (SELECT status_id FROM score_log) AS already_logged"
)


def _build_missed_run_ctes(number: int) -> str:
    """Build the CTEs for one run: `run_<number>` for the rows it appends and `log_<number>` for the resulting log."""
    run_at = f"({RUN_TIME} - INTERVAL {24 * (7 - number)} HOUR)"
    as_of_filter = f"""WHERE fetched_at <= {run_at}
               QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) = 1"""
    return f"""
run_{number} AS MATERIALIZED (
    SELECT status_id, screen_name, {run_at} AS run_at, created_at, favorite_count, retweet_count, reply_count,
           {RATIO} AS ratio
    FROM (SELECT * FROM timeline_posts {as_of_filter})
    JOIN (SELECT status_id, reply_count FROM fetches {as_of_filter}) USING (status_id)
    JOIN (SELECT screen_name, max(status_id) AS mark FROM log_{number - 1} GROUP BY ALL) USING (screen_name)
    WHERE status_id > mark AND {IS_ORIGINAL} AND created_at <= {run_at} - INTERVAL 12 HOUR AND reply_count IS NOT NULL),
log_{number} AS MATERIALIZED (FROM log_{number - 1} UNION ALL SELECT screen_name, status_id FROM run_{number})"""


CATCH_UP_MISSED_RUNS = f"""
WITH {FETCHES_CTE}, log_0 AS (SELECT screen_name, status_id FROM score_log), {",".join(map(_build_missed_run_ctes, range(1, 8)))}
{" UNION ALL ".join(f"SELECT * FROM run_{number}" for number in range(1, 8))}"""

CACHE_TIMELINES = f"""
WITH pulls AS (
    SELECT *, if(fetched_at <= {RUN_TIME} - INTERVAL 96 HOUR, {RUN_TIME} - INTERVAL 96 HOUR, {RUN_TIME}) AS cached_at
    FROM timeline_posts),
loads AS (FROM pulls QUALIFY row_number() OVER (PARTITION BY cached_at, status_id ORDER BY fetched_at DESC) = 1)
SELECT screen_name, status_id, user_id, created_at, favorite_count, retweet_count, text, cached_at
FROM loads WHERE {IS_ORIGINAL} AND created_at <= cached_at - INTERVAL 12 HOUR
QUALIFY cached_at = max(cached_at) OVER (PARTITION BY screen_name)"""

PAGE_REPLY_COUNTS = f"""
WITH {FETCHES_CTE}
SELECT status_id, fetched_at, coalesce(f.reply_count, -42) AS reply_count,
       CASE WHEN html IS NULL THEN 'no_page' WHEN digits IS NULL THEN 'no_element' WHEN digits = '' THEN 'no_digits'
            WHEN f.reply_count IS NULL THEN 'overflow' ELSE 'ok' END AS outcome
FROM fetches f"""

UPDATE_REPLY_COUNTERS = f"""
WITH {FETCHES_CTE}
SELECT status_id, screen_name, fetched_at, coalesce(reply_count, -42) AS reply_count,
       CASE WHEN fetched_at <= {RUN_TIME} - INTERVAL 48 HOUR THEN 1
            WHEN fetched_at > {RUN_TIME} - INTERVAL 24 HOUR THEN 2 ELSE 3 END AS load_no,
       count(*) OVER post AS n_fetches, count(*) FILTER (fetches.reply_count IS NULL) OVER post AS n_failed
FROM fetches WINDOW post AS (PARTITION BY status_id)
QUALIFY fetched_at = max(fetched_at) OVER post"""

PAGE_FETCH_WORKLIST = f"""
WITH {POSTS_CTE},
tries AS (
    SELECT status_id, http_status, html, count(DISTINCT fetched_at) OVER (PARTITION BY status_id) AS n
    FROM post_pages QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) = 1)
SELECT status_id, screen_name, 'https://social.example/' || screen_name || '/status/' || status_id AS url,
       '#profile-tweet-action-reply-count-aria-' || status_id AS selector,
       coalesce(n, 0) AS n_attempts, http_status AS last_http_status
FROM posts LEFT JOIN tries USING (status_id)
WHERE {IS_ORIGINAL} AND {IS_MATURE} AND status_id NOT IN (SELECT status_id FROM score_log)
  AND (html IS NULL OR http_status IS DISTINCT FROM 200)"""

FETCH_FAILURE_REPORT = f"""
WITH {FETCHES_CTE}
SELECT screen_name, {to_utc("fetched_at")}::DATE AS fetch_date, count(*) AS n_fetches,
       count(*) - count(reply_count) AS n_failed,
       count(*) FILTER (reply_count IS NULL AND http_status IS DISTINCT FROM 200) AS n_http_errors,
       count(reply_count) = 0 AS all_failed
FROM fetches GROUP BY 1, 2"""

EARLIEST_ORIGINAL_POSTS = f"""
WITH {POSTS_CTE}
SELECT screen_name, row_number() OVER (PARTITION BY screen_name ORDER BY created_at, status_id)::INTEGER AS post_no,
       status_id, created_at, favorite_count, retweet_count, text
FROM posts WHERE {IS_ORIGINAL} QUALIFY post_no <= 10"""

ACCOUNT_COVERAGE_DIFF = f"""
WITH {POSTS_CTE},
batch AS (
    SELECT screen_name, count(*) AS n FROM posts p
    WHERE {IS_ORIGINAL} AND {IS_MATURE}
      AND NOT EXISTS (FROM score_log l WHERE l.screen_name = p.screen_name AND l.status_id >= p.status_id)
    GROUP BY ALL)
SELECT screen_name, coalesce(n, 0) AS n_posts,
       CASE WHEN logged IS NULL THEN 'new_account' WHEN n IS NULL THEN 'no_new_posts' ELSE 'continuing' END AS coverage,
       'Scoring ' || n || ' tweet(s) for ' || screen_name || '.' AS message
FROM batch FULL JOIN (SELECT DISTINCT screen_name, true AS logged FROM score_log) USING (screen_name)"""

MISSED_POSTS_AUDIT = f"""
WITH {POSTS_CTE}
SELECT p.status_id, p.screen_name, p.created_at, a.status_id AS previous_logged_id, b.status_id AS next_logged_id
FROM (FROM posts WHERE {IS_ORIGINAL} AND status_id NOT IN (SELECT status_id FROM score_log)) p
ASOF JOIN score_log a ON a.screen_name = p.screen_name AND p.status_id > a.status_id
ASOF JOIN score_log b ON b.screen_name = p.screen_name AND p.status_id < b.status_id"""
