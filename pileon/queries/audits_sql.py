"""Reference DuckDB SQL for the queries in `audits`."""

from pileon.queries.shared_sql import LOG_CTE, RATIO

LOG_RULE_VIOLATIONS = f"WITH {LOG_CTE} " + " UNION ALL ".join(
    f"SELECT log_seq, '{rule}' AS rule_name, screen_name, status_id FROM log WHERE {violation_condition}"
    for rule, violation_condition in [
        ("considered_not_flag", "considered NOT IN (0, 1)"),
        ("posted_not_flag", "posted NOT IN (0, 1)"),
        ("post_id_filled", "status_id_post <> ''"),
        ("posted_unconsidered", "posted = 1 AND considered = 0"),
        ("considered_without_time", "considered = 1 AND timestamp_post IS NULL"),
        ("posted_without_text", "posted = 1 AND text_post = ''"),
        ("text_without_post", "posted = 0 AND text_post <> ''"),
    ]
)

DUPLICATE_KEY_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}.{key}' AS check_name, {key}::VARCHAR AS key_value, count(*) AS n_rows
        FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for table, key in [
        ("accounts", "screen_name"),
        ("tones", "tone"),
        ("score_log", "status_id"),
        ("timeline_posts", "status_id"),
    ]
)

ROW_COUNT_CHECKS = """
SELECT check_name, n_left, n_right, if(severity = 'warn', n_left = n_right, n_left <= n_right) AS passed, severity
FROM (
    SELECT 'last_post_view' AS check_name, 'stop' AS severity,
           (SELECT count(DISTINCT screen_name) FROM score_log WHERE text_post <> '') AS n_left,
           (SELECT count(*) FROM score_log) AS n_right
    UNION ALL
    SELECT 'announcements', 'warn', (SELECT count(*) FROM score_log WHERE posted = 1),
           (SELECT count(DISTINCT status_id) FROM own_posts WHERE starts_with(text, 'Congratulations'))
    UNION ALL
    SELECT 'tones', 'message', (SELECT count(*) FROM tones),
           (SELECT count(*) FROM (SELECT user_tone FROM accounts UNION SELECT audience_tone FROM accounts))
    UNION ALL
    SELECT 'profiles', 'message', (SELECT count(*) FROM profiles),
           (SELECT count(DISTINCT screen_name) FROM accounts WHERE toscrape = 1))"""

STORED_RATIO_AUDIT = f"""
WITH {LOG_CTE}
SELECT log_seq, screen_name, status_id, ratio AS stored_ratio, if(isnan({RATIO}), 0, {RATIO}) AS expected_ratio
FROM log WHERE NOT (stored_ratio = expected_ratio OR abs(stored_ratio - expected_ratio) <= 1e-6)"""

RENAMED_ACCOUNTS = """
WITH renamed AS (
    SELECT user_id, first(screen_name ORDER BY status_id DESC, log_seq DESC) AS current_name
    FROM score_log GROUP BY 1 HAVING count(DISTINCT screen_name) > 1)
SELECT user_id, screen_name, count(*) AS n_rows, count(*) FILTER (posted = 1) AS n_posted,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at, current_name
FROM score_log JOIN renamed USING (user_id) GROUP BY ALL"""

ACCOUNT_RATIO_EXTREMES = " UNION ALL ".join(
    f"""SELECT screen_name, '{extreme}' AS extreme, log_seq, status_id, created_at, ratio, text
        FROM score_log WHERE NOT isnan(ratio)
        QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY ratio {order}, log_seq) = 1"""
    for extreme, order in [("hi", "DESC"), ("lo", "ASC")]
)

RATIO_RANK_IN_ACCOUNT = f"""
WITH {LOG_CTE}
SELECT log_seq, screen_name, status_id, ratio,
       row_number() OVER (PARTITION BY screen_name ORDER BY ratio DESC, log_seq) AS ratio_rank,
       count(*) OVER (PARTITION BY screen_name) AS n_rows
FROM log"""

HEAD_TAIL_ROWS = """
WITH placed AS (
    SELECT *, 'log' AS extent, 5 AS n, row_number() OVER (ORDER BY log_seq) AS row_no, count(*) OVER () AS size
    FROM score_log
    UNION ALL
    SELECT *, 'account', 3, row_number() OVER (PARTITION BY screen_name ORDER BY log_seq),
           count(*) OVER (PARTITION BY screen_name)
    FROM score_log)
SELECT extent, 'head' AS side, log_seq, row_no, screen_name, status_id, ratio FROM placed WHERE row_no <= n
UNION ALL
SELECT extent, 'tail', log_seq, row_no, screen_name, status_id, ratio
FROM placed WHERE size >= n AND row_no > size - n"""

HEAD_TAIL_BY_VALUE = """
SELECT log_seq, screen_name, status_id, reply_count, if(reply_count <= 5, 'head', 'tail') AS side
FROM score_log WHERE reply_count <= 5 OR reply_count > (SELECT max(reply_count)::BIGINT - 5 FROM score_log)"""
