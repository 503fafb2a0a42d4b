"""DuckDB reference SQL for the final output tables of `streams`."""

from pileon.queries.shared_sql import (
    COUNTERS_CTE,
    IS_MATURE,
    IS_ORIGINAL,
    POSTS_CTE,
    RATIO,
    RUN_TIME,
    TRACKED_ACCOUNTS_CTE,
    build_merge_outcomes_sql,
)

STREAM_SCORE_POSTS = f"""
WITH {POSTS_CTE}, {COUNTERS_CTE}
SELECT status_id, screen_name, created_at, favorite_count, retweet_count, reply_count, {RATIO} AS ratio
FROM posts JOIN counters USING (status_id)
WHERE {IS_ORIGINAL} AND {IS_MATURE} AND reply_count IS NOT NULL AND status_id NOT IN (SELECT status_id FROM score_log)"""

STREAM_ACCOUNT_MARKS = """
SELECT screen_name, count(*) AS n_rows, count(*) FILTER (considered = 0 AND posted = 0) AS n_open,
       first(status_id ORDER BY created_at NULLS LAST, log_seq) AS first_status_id,
       first(status_id ORDER BY created_at DESC NULLS LAST, log_seq) AS last_status_id,
       first(status_id ORDER BY created_at DESC NULLS LAST, log_seq) FILTER (text_post <> '') AS last_post_status_id
FROM score_log GROUP BY 1"""

STREAM_MATURITY_RELEASE = f"""
WITH kept AS (FROM timeline_posts WHERE {IS_ORIGINAL}),
firsts AS (
    SELECT status_id, screen_name, created_at,
           ceil((epoch_us(greatest(fetched_at, created_at + INTERVAL 12 HOUR)) - epoch_us({RUN_TIME})) / 8.64e10)
               AS days,
           {RUN_TIME} + to_hours(24 * days::BIGINT) AS due_at
    FROM kept QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at) = 1)
SELECT status_id, f.screen_name, f.created_at, due_at, due_at <= {RUN_TIME} AS released, favorite_count, retweet_count
FROM firsts f JOIN kept USING (status_id) WHERE fetched_at <= due_at
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) = 1"""

STREAM_REPLY_COUNTS = """
SELECT reply_to_status_id, count(DISTINCT status_id) AS n_replies, min(created_at) AS first_reply_at,
       max(created_at) AS last_reply_at
FROM search_posts WHERE NOT is_retweet AND reply_to_status_id IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_REPLIES = f"""
WITH {TRACKED_ACCOUNTS_CTE}
SELECT reply_to_screen_name AS account, to_timestamp(floor(epoch_us(created_at) / 3.6e9) * 3600) AS hour_start,
       count(DISTINCT status_id) AS n_replies
FROM search_posts WHERE NOT is_retweet AND reply_to_screen_name IN (FROM tracked) GROUP BY 1, 2"""

STREAM_MERGE_OUTCOMES = build_merge_outcomes_sql(
    "status_id_post IS DISTINCT FROM '-42'", "max(update_seq) AS last_update_seq"
)
