"""DuckDB reference SQL for the queries in `upkeep`."""

from pileon.queries.shared_sql import (
    LOG_CTE,
    MOOD_CASE_TEMPLATE,
    RUN_TIME,
    ascii_lower,
    build_merge_outcomes_sql,
    to_utc,
)


def _build_view_sql(condition: str, order_by: str) -> str:
    return f"""
WITH {LOG_CTE} SELECT * FROM log WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY {order_by} NULLS LAST, log_seq) = 1"""


LAST_SCRAPE_VIEW = _build_view_sql("true", "created_at DESC")
FIRST_SCRAPE_VIEW = _build_view_sql("true", "created_at")
LAST_POST_VIEW = _build_view_sql("text_post <> ''", "created_at DESC")

REFRESH_TOP_RATIO_VIEW = f"""
SELECT * EXCLUDE (considered, posted, status_id_post, text_post, timestamp_post)
FROM ({_build_view_sql(f"created_at <= {RUN_TIME} - INTERVAL 24 HOUR", "ratio DESC")})"""

RESYNC_LOG_WITH_OWN_POSTS = f"""
WITH {LOG_CTE},
firsts AS (FROM log QUALIFY row_number() OVER (PARTITION BY text ORDER BY log_seq) = 1),
matched AS (
    SELECT f.log_seq AS twin, o.status_id AS own_id, o.text AS own_text, o.created_at AS own_time
    FROM firsts f JOIN own_posts o
      ON quoted_user_id = f.user_id AND quoted_screen_name = f.screen_name AND quoted_status_id = f.status_id
    WHERE starts_with(o.text, 'Congratulations')
    QUALIFY row_number() OVER (PARTITION BY f.log_seq ORDER BY o.status_id DESC) = 1),
twins AS (
    SELECT *, min(log_seq) OVER (
        PARTITION BY user_id, screen_name, created_at, status_id, favorite_count, retweet_count, text, reply_count,
                     ratio, timestamp_scrape) AS twin
    FROM log)
SELECT log_seq, screen_name, status_id, if(own_id IS NULL, considered, 1) AS considered,
       if(own_id IS NULL, posted, 1) AS posted, coalesce(own_id::VARCHAR, status_id_post) AS status_id_post,
       coalesce(own_text, text_post) AS text_post, coalesce(own_time, timestamp_post) AS timestamp_post
FROM twins LEFT JOIN matched USING (twin)"""

_QUOTED_JOIN_CONDITION = "l.user_id = a.quoted_user_id AND l.screen_name = a.quoted_screen_name AND l.status_id = a.quoted_status_id"

UNUSED_ANNOUNCEMENTS = f"""
WITH firsts AS (FROM score_log QUALIFY row_number() OVER (PARTITION BY text ORDER BY log_seq) = 1)
SELECT status_id, created_at, text, reply_to_status_id, quoted_status_id, quoted_user_id, quoted_screen_name,
       CASE WHEN quoted_status_id IS NULL THEN 'no_quote'
            WHEN quoted_status_id NOT IN (SELECT status_id FROM score_log) THEN 'not_logged'
            WHEN NOT EXISTS (FROM score_log l WHERE {_QUOTED_JOIN_CONDITION}) THEN 'author_mismatch'
            WHEN NOT EXISTS (FROM firsts l WHERE {_QUOTED_JOIN_CONDITION}) THEN 'repeated_text'
            WHEN status_id < max(status_id) OVER (PARTITION BY quoted_status_id, quoted_user_id, quoted_screen_name)
                 THEN 'superseded' END AS reason
FROM (SELECT DISTINCT * FROM own_posts WHERE starts_with(text, 'Congratulations')) a QUALIFY reason IS NOT NULL"""

MERGE_RENAMED_ACCOUNTS = """
WITH users AS (
    SELECT user_id, first(screen_name ORDER BY status_id DESC, log_seq DESC) AS name FROM score_log GROUP BY 1),
named AS (SELECT *, count(*) OVER (PARTITION BY name) > 1 AS is_shared FROM users)
SELECT log_seq, user_id, if(is_shared, l.screen_name, name) AS screen_name, l.screen_name AS logged_name, status_id,
       ratio, considered, posted, text_post,
       CASE WHEN l.screen_name = name THEN 'unchanged' WHEN is_shared THEN 'conflict' ELSE 'renamed' END AS outcome
FROM score_log l JOIN named USING (user_id)"""

MERGE_OUTCOMES = build_merge_outcomes_sql(
    "screen_name NOT IN (SELECT screen_name FROM outcome_updates WHERE status_id_post = '-42')",
    "count(update_seq) AS n_updates",
)

_SCORING_COLUMNS = """log_seq, screen_name, status_id, favorite_count, retweet_count, reply_count, ratio, timestamp_scrape,
              considered, posted"""

DEDUP_LOG_MAX_REPLIES = f"""
WITH {LOG_CTE} SELECT {_SCORING_COLUMNS} FROM log QUALIFY reply_count = max(reply_count) OVER (PARTITION BY status_id)"""

DEDUP_LOG_BY_HOUR = f"""
WITH {LOG_CTE} SELECT {_SCORING_COLUMNS}, text_post FROM log
QUALIFY timestamp_scrape IS NOT DISTINCT FROM first_value(timestamp_scrape) OVER (
    PARTITION BY user_id, screen_name, created_at, status_id, favorite_count, retweet_count, text, reply_count, ratio,
                 considered, posted, status_id_post, text_post, timestamp_post,
                 date_trunc('hour', {to_utc("timestamp_scrape")})
    ORDER BY log_seq)"""

RESORT_LOG = """
SELECT log_seq, row_number() OVER (ORDER BY screen_name, created_at NULLS LAST, log_seq) AS new_seq,
       screen_name, created_at, status_id, ratio
FROM score_log"""

REBUILD_TONES = f"""
SELECT tone, {MOOD_CASE_TEMPLATE.format("tone")} AS mood
FROM (SELECT user_tone AS tone FROM accounts UNION SELECT audience_tone FROM accounts)"""

REBUILD_PROFILES = f"""
WITH users AS (FROM user_lookups QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY looked_up_at DESC) = 1)
SELECT screen_name, followers_count, statuses_count, display_name, description, '' AS list_name
FROM users WHERE {ascii_lower("screen_name")} IN (SELECT {ascii_lower("screen_name")} FROM accounts WHERE toscrape = 1)
QUALIFY row_number() OVER (PARTITION BY {ascii_lower("screen_name")} ORDER BY looked_up_at DESC, user_id DESC) = 1"""

ACCOUNT_MOODS = """
SELECT line_no, screen_name, user_tone, u.mood AS user_mood, audience_tone, a.mood AS audience_mood
FROM accounts
LEFT JOIN tones u ON u.tone IS NOT DISTINCT FROM user_tone
LEFT JOIN tones a ON a.tone IS NOT DISTINCT FROM audience_tone"""
