"""Reference DuckDB SQL for the queries in `replies`."""

from pileon.queries.shared_sql import (
    FETCHES_CTE,
    SEARCH_POSTS_CTE,
    IS_MATURE,
    IS_ORIGINAL,
    POSTS_CTE,
    RATIO,
    RUN_TIME,
    TRACKED_ACCOUNTS_CTE,
    ascii_lower,
)

_REPLY_COUNT_SUBQUERY = "SELECT count(*) FROM found f WHERE NOT f.is_retweet AND f.reply_to_status_id = p.status_id"

SCORE_FROM_SEARCH = f"""
WITH {POSTS_CTE}, {SEARCH_POSTS_CTE}
SELECT *, {RATIO} AS ratio FROM (
    SELECT status_id, screen_name, created_at, favorite_count, retweet_count, ({_REPLY_COUNT_SUBQUERY}) AS reply_count
    FROM posts p WHERE {IS_ORIGINAL} AND {IS_MATURE})"""

SPOT_CHECK_SECOND_POST = f"""
WITH {POSTS_CTE}, {SEARCH_POSTS_CTE},
second AS (FROM posts QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY status_id DESC) = 2)
SELECT *, n_replies::DOUBLE / favorite_count AS ratio FROM (
    SELECT screen_name, status_id, created_at, favorite_count,
           ({_REPLY_COUNT_SUBQUERY} AND f.status_id > p.status_id) AS n_replies
    FROM second p)"""

MENTION_SEARCH = f"""
WITH {SEARCH_POSTS_CTE}, {TRACKED_ACCOUNTS_CTE},
wanted AS (
    SELECT screen_name AS account, {ascii_lower("screen_name")} AS folded, min(status_id) AS since_id
    FROM timeline_posts JOIN tracked USING (screen_name) GROUP BY ALL),
named AS (
    SELECT *, {ascii_lower("reply_to_screen_name")} AS folded, true AS as_reply FROM found
    UNION ALL
    SELECT *, unnest(regexp_extract_all({ascii_lower("text")}, '[a-z0-9_]+')), false FROM found)
SELECT account, status_id, created_at, bool_or(as_reply) AS by_reply, bool_or(NOT as_reply) AS by_text
FROM named JOIN wanted USING (folded) WHERE NOT is_retweet AND status_id > since_id GROUP BY ALL"""

REPLY_MATURITY_CURVE = f"""
WITH {POSTS_CTE}, {SEARCH_POSTS_CTE},
delays AS (
    SELECT p.status_id, epoch_us(f.created_at) - epoch_us(p.created_at) AS delay
    FROM (FROM posts WHERE {IS_ORIGINAL} AND created_at <= {RUN_TIME} - INTERVAL 72 HOUR) p
    JOIN found f ON f.reply_to_status_id = p.status_id AND NOT f.is_retweet),
answered AS (SELECT max(delay) AS delay FROM delays GROUP BY status_id),
counts AS (
    SELECT lag_hours, (SELECT count(*) FROM delays WHERE delay <= lag_hours * 3600000000) AS n_replies,
           (SELECT count(*) FROM answered WHERE delay <= lag_hours * 3600000000) AS n_settled
    FROM (SELECT unnest([1, 3, 6, 12, 24, 48]) AS lag_hours))
SELECT lag_hours, n_replies, n_replies / (SELECT nullif(count(*), 0) FROM delays) AS reply_share,
       n_settled, n_settled / (SELECT nullif(count(*), 0) FROM answered) AS settled_share
FROM counts"""

PAGE_VS_SEARCH_REPLIES = f"""
WITH {FETCHES_CTE}, {SEARCH_POSTS_CTE},
latest AS (FROM fetches QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) = 1)
SELECT screen_name, count(*) AS n_posts, sum(reply_count)::BIGINT AS page_replies, sum(n)::BIGINT AS search_replies,
       search_replies / nullif(page_replies, 0) AS coverage, count(*) FILTER (n > reply_count) AS n_search_higher
FROM (SELECT *, ({_REPLY_COUNT_SUBQUERY}) AS n FROM latest p WHERE reply_count IS NOT NULL) GROUP BY 1"""

REPLY_THREAD_SIZES = f"""
WITH RECURSIVE {POSTS_CTE}, {SEARCH_POSTS_CTE},
thread AS (
    SELECT status_id AS root, screen_name, status_id, NULL::BIGINT AS user_id, 0 AS depth FROM posts WHERE {IS_ORIGINAL}
    UNION ALL
    SELECT root, t.screen_name, f.status_id, f.user_id, depth + 1
    FROM thread t JOIN found f ON f.reply_to_status_id = t.status_id AND NOT f.is_retweet AND f.status_id <> root)
SELECT root AS status_id, screen_name, count(*) FILTER (depth = 1) AS n_direct, count(*) - 1 AS n_total,
       count(DISTINCT user_id) AS n_authors, max(depth) AS max_depth
FROM thread GROUP BY 1, 2"""

EXACT_DISTINCT_REPLIERS = """
SELECT account, coalesce(month, 'all') AS period_label, count(*) AS n_rows, count(DISTINCT user_id) AS n_repliers
FROM (
    SELECT reply_to_screen_name AS account, strftime(make_timestamp(epoch_us(created_at)), '%Y-%m') AS month, user_id
    FROM search_posts WHERE NOT is_retweet AND reply_to_screen_name IN (SELECT screen_name FROM accounts))
GROUP BY account, ROLLUP (month)"""

APPROX_MOST_REPLIED_POSTS = """
SELECT reply_to_status_id, count(DISTINCT status_id) AS n_replies
FROM search_posts WHERE NOT is_retweet AND reply_to_status_id IS NOT NULL
GROUP BY 1 QUALIFY n_replies * 1000 >= sum(n_replies) OVER ()"""
