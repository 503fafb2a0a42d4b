"""Reference DuckDB SQL for the queries in `posting`."""

from pileon.queries.scoring_sql import POSTS_SCORED_SINCE_MARKS
from pileon.queries.shared_sql import (
    MEETS_ENGAGEMENT_THRESHOLD,
    LISTED_ACCOUNTS_CTE,
    LOG_CTE,
    IS_MATURE,
    RUN_TIME,
    format_decimal,
    to_utc,
)


def _format_message_time(column: str) -> str:
    return f"coalesce(strftime({to_utc(column)}, '%I:%M %p, %m/%d/%Y'), 'NA')"


_HISTORY_JOIN = """
log r LEFT JOIN (FROM log WHERE posted = 1) h ON h.screen_name = r.screen_name AND h.status_id <> r.status_id"""

_MESSAGE_CTES = f"""
compared AS (
    SELECT r.log_seq, r.screen_name, r.status_id, r.ratio, max(h.ratio) AS high,
           first(h.timestamp_post ORDER BY h.ratio DESC, h.log_seq) AS high_at,
           first(h.timestamp_post ORDER BY h.ratio, h.log_seq) AS low_at,
           first(h.ratio ORDER BY h.created_at DESC NULLS LAST, h.log_seq) AS latest,
           first(h.timestamp_post ORDER BY h.created_at DESC NULLS LAST, h.log_seq) AS latest_at
    FROM {_HISTORY_JOIN} WHERE r.considered = 0 GROUP BY 1, 2, 3, 4),
messages AS (
    SELECT log_seq, screen_name, status_id,
        CASE WHEN high IS NOT NULL AND ratio < 0.25
        THEN 'You''ve been doing a good job with keeping your ratio low since the last time I tweeted about you (at '
             || {_format_message_time("latest_at")} || '). Keep it up! '
        ELSE 'Congratulations @' || screen_name || ' on your ratio of ' || {format_decimal("ratio", 3)} || '! ' || CASE
            WHEN high IS NULL
                 THEN 'This is the first time I''ve scored you. Be aware of your ratio with future tweets! '
            WHEN ratio > high THEN 'This ratio breaks your previous all-time HIGH ('
                 || {format_decimal("high", 2)} || ' at ' || {_format_message_time("high_at")} || ')! '
            WHEN ratio < high THEN 'This ratio breaks your previous all-time LOW ('
                 || {format_decimal("high", 2)} || ' at ' || {_format_message_time("low_at")} || ')! '
            ELSE 'This ratio is HIGHER than the one (' || {format_decimal("latest", 3)} || ') I tweeted about last (at '
                 || {_format_message_time("latest_at")} || ')! ' END
        END AS text_post
    FROM compared)"""

_CANDIDATE_CTES = f"""
open_rows AS (
    FROM log WHERE considered = 0 AND posted = 0 AND created_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY screen_name) >= 23),
candidates AS (
    SELECT log_seq, screen_name, status_id, ratio, count(*) OVER (PARTITION BY screen_name) AS n_candidates,
           row_number() OVER (PARTITION BY screen_name ORDER BY ratio DESC, created_at DESC, log_seq) = 1 AS chosen
    FROM open_rows JOIN listed USING (screen_name) JOIN profiles USING (screen_name)
    WHERE topost = 1 AND {MEETS_ENGAGEMENT_THRESHOLD})"""

COMPOSE_MESSAGES = f"WITH {LOG_CTE}, {_MESSAGE_CTES} SELECT * FROM messages"

CHOOSE_AND_RECORD = f"""
WITH {LOG_CTE}, {LISTED_ACCOUNTS_CTE}, {_MESSAGE_CTES}, {_CANDIDATE_CTES}
SELECT log_seq, l.screen_name, l.status_id, l.ratio, if(chosen IS NULL, considered, 1) AS considered,
       if(chosen, 1, posted) AS posted, if(chosen, '', status_id_post) AS status_id_post,
       if(chosen, m.text_post, l.text_post) AS text_post,
       if(chosen IS NULL, timestamp_post, {RUN_TIME}) AS timestamp_post
FROM log l LEFT JOIN candidates USING (log_seq) LEFT JOIN messages m USING (log_seq)"""

POST_DRY_RUN = f"""
WITH {LOG_CTE}, {LISTED_ACCOUNTS_CTE}, {_MESSAGE_CTES}, {_CANDIDATE_CTES}
SELECT c.screen_name, log_seq, c.status_id, ratio, n_candidates, '-42' AS status_id_post, text_post
FROM candidates c JOIN messages USING (log_seq) WHERE chosen"""

DAILY_RUN = f"""
WITH added AS (
    SELECT *, true AS is_new,
           (SELECT coalesce(max(log_seq), 0) FROM score_log)
               + row_number() OVER (ORDER BY created_at, status_id DESC) AS log_seq
    FROM ({POSTS_SCORED_SINCE_MARKS})),
extended AS (FROM score_log UNION ALL BY NAME FROM added),
{LOG_CTE.replace("score_log", "extended")}, {LISTED_ACCOUNTS_CTE}, {_CANDIDATE_CTES}
SELECT l.screen_name, count(*) AS n_rows, count(is_new) AS n_added,
       count(*) FILTER (considered = 1 OR chosen IS NOT NULL) AS n_considered,
       count(*) FILTER (posted = 1 OR chosen) AS n_posted, max(l.status_id) FILTER (chosen) AS chosen_status_id,
       first(l.status_id ORDER BY created_at DESC NULLS LAST, log_seq) AS mark_status_id
FROM log l LEFT JOIN candidates USING (log_seq) GROUP BY 1"""

RESTORE_AND_REDO_DAY = f"""
SELECT screen_name, coalesce(u.n_added, 0) AS n_undone, u.chosen_status_id AS undone_status_id,
       coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_added, 0) AS n_added, coalesce(r.n_considered, 0) AS n_considered,
       coalesce(r.n_posted, 0) AS n_posted, r.chosen_status_id, r.mark_status_id,
       2 * len(list_distinct([u.chosen_status_id, r.chosen_status_id])) AS n_actions
FROM ({DAILY_RUN.replace(IS_MATURE, f"created_at <= {RUN_TIME}")}) u FULL JOIN ({DAILY_RUN}) r USING (screen_name)"""

ELIGIBILITY_REPORT = f"""
WITH {LOG_CTE}, {LISTED_ACCOUNTS_CTE}
SELECT a.screen_name, count(*) FILTER (considered = 0 AND posted = 0) AS n_open,
       count(created_at) FILTER (considered = 0 AND posted = 0) AS n_dated,
       count(created_at) FILTER (considered = 0 AND posted = 0 AND {MEETS_ENGAGEMENT_THRESHOLD}) AS n_engaged,
       CASE WHEN max(topost) IS DISTINCT FROM 1 THEN 'switched_off' WHEN count(log_seq) = 0 THEN 'not_in_log'
            WHEN n_open < 10 THEN 'under_10' WHEN n_dated < 23 THEN 'under_23'
            WHEN count(p.screen_name) = 0 THEN 'no_profile' WHEN n_engaged = 0 THEN 'low_engagement'
            ELSE 'eligible' END AS gate
FROM listed a LEFT JOIN log l ON l.screen_name = a.screen_name LEFT JOIN profiles p ON p.screen_name = a.screen_name
GROUP BY 1"""

COOLDOWN_GATE = f"""
SELECT screen_name, count(*) FILTER (considered = 0 AND posted = 0) AS n_open, max(timestamp_post) AS last_post_at,
       (epoch_us({RUN_TIME}) - epoch_us(last_post_at)) / 3.6e9 AS hours_since,
       n_open >= 10 AND (hours_since IS NULL OR hours_since >= 23) AS may_post
FROM score_log GROUP BY 1"""

REBUILD_POST_DECISIONS = f"""
WITH RECURSIVE {LOG_CTE},
dated AS (
    SELECT log.*, {to_utc("timestamp_scrape")}::DATE AS opened, coalesce({MEETS_ENGAGEMENT_THRESHOLD}, false) AS engaged
    FROM log LEFT JOIN profiles USING (screen_name) WHERE created_at IS NOT NULL AND timestamp_scrape IS NOT NULL),
days AS (
    SELECT DISTINCT screen_name, opened AS run_date, count(*) OVER so_far AS n_rows,
           count(*) FILTER (engaged) OVER so_far AS n_engaged
    FROM dated WINDOW so_far AS (PARTITION BY screen_name ORDER BY opened)),
runs AS (
    SELECT DISTINCT screen_name, NULL::DATE AS after_date, DATE '-infinity' AS run_date, 0::BIGINT AS n_closed,
           0::BIGINT AS n_open
    FROM days
    UNION ALL
    SELECT r.screen_name, r.run_date, min(d.run_date), min(d.n_engaged), min(d.n_rows - r.n_closed)
    FROM runs r JOIN days d ON d.screen_name = r.screen_name
    WHERE d.n_rows - r.n_closed >= 23 AND d.n_engaged > r.n_closed
    GROUP BY 1, 2)
SELECT screen_name, run_date, log_seq, status_id, ratio, n_open,
       count(*) OVER (PARTITION BY screen_name, run_date) AS n_candidates
FROM runs JOIN dated USING (screen_name) WHERE engaged AND opened > after_date AND opened <= run_date
QUALIFY row_number() OVER (PARTITION BY screen_name, run_date ORDER BY ratio DESC, created_at DESC, log_seq) = 1"""

RECORD_VERDICTS = f"""
WITH {LOG_CTE}
SELECT r.log_seq, r.screen_name, r.ratio, count(h.log_seq) AS n_past, max(h.ratio) AS past_high,
       min(h.ratio) AS past_low, first(h.ratio ORDER BY h.timestamp_post DESC NULLS LAST, h.log_seq) AS previous_ratio,
       max(h.timestamp_post) AS previous_at,
       CASE WHEN n_past = 0 THEN 'FIRST' WHEN r.ratio < 0.25 THEN 'PRAISE' WHEN r.ratio < past_low THEN 'LOW'
            WHEN r.ratio > past_high THEN 'HIGH' WHEN r.ratio < previous_ratio THEN 'LOWER' ELSE 'HIGHER' END AS verdict
FROM {_HISTORY_JOIN} WHERE r.considered = 0 AND r.posted = 0 GROUP BY 1, 2, 3"""

PLAN_ACTIONS = """
WITH texts AS (
    SELECT *, text_post || if(setting = 'all', ' https://social.example/' || screen_name || '/status/' || status_id, '')
              AS full_text
    FROM (SELECT *, unnest(['default', 'all', 'off']) AS setting FROM score_log WHERE posted = 1 AND text_post <> '')),
plans AS (
    SELECT *, CASE WHEN length(full_text) > 280 OR setting = 'off' THEN ['none']
                   WHEN setting = 'all' THEN ['favorite', 'retweet', 'quote'] ELSE ['favorite', 'reply'] END AS steps
    FROM texts)
SELECT log_seq, setting, step_no::INTEGER AS step_no, action, screen_name, status_id,
       if(action IN ('favorite', 'none'), NULL, full_text) AS message, if(action = 'none', '-42', '') AS status_id_post,
       if(length(full_text) > 280, 'too_long', NULL) AS error
FROM (SELECT *, unnest(steps) AS action, generate_subscripts(steps, 1) AS step_no FROM plans)"""

RESEND_MISSING_ACTIONS = """
WITH recorded AS (
    SELECT * FROM score_log WHERE posted = 1
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY log_seq DESC) = 1),
sought AS (
    SELECT status_id, 'favorite' AS action, log_seq, screen_name, NULL AS text_post,
           (status_id IN (SELECT status_id FROM own_favorites))::BIGINT AS n_found, NULL::BIGINT AS sent_status_id
    FROM recorded
    UNION ALL
    SELECT r.status_id, 'reply', log_seq, r.screen_name, text_post, count(DISTINCT o.status_id), max(o.status_id)
    FROM recorded r
    LEFT JOIN own_posts o ON NOT o.is_retweet AND r.status_id IN (o.reply_to_status_id, o.quoted_status_id)
    GROUP BY ALL)
SELECT * EXCLUDE (text_post),
       CASE WHEN n_found > 1 THEN 'repeated' WHEN n_found = 1 THEN 'sent' WHEN action = 'favorite' THEN 'resend'
            WHEN length(text_post) > 280 THEN 'too_long' WHEN text_post <> '' THEN 'resend' ELSE 'no_text' END AS state,
       CASE WHEN state = 'resend' THEN text_post END AS message
FROM sought"""

ANNOUNCE_TOP_RATIO = f"""
WITH {LOG_CTE},
top AS (
    SELECT *, 'Congratulations @' || screen_name || ' on your ratio of ' || {format_decimal("ratio", 2)} || '!' AS greeting
    FROM log ORDER BY ratio DESC, log_seq LIMIT 1)
SELECT unnest([1, 2, 3]) AS step_no, unnest(['retweet', 'reply', 'favorite']) AS action,
       log_seq, screen_name, status_id, ratio, unnest([greeting, greeting, NULL]) AS message
FROM top"""

OWN_ACTIVITY_UNION = """
SELECT 'timeline' AS origin, * FROM own_posts UNION ALL BY NAME SELECT 'favorites' AS origin, * FROM own_favorites"""

OWN_RETWEET_CLEANUP = f"""
SELECT status_id, min(created_at) AS created_at, count(*) AS n_rows
FROM ({OWN_ACTIVITY_UNION}) WHERE is_retweet GROUP BY 1"""

LATEST_FAVORITES = """
WITH favorites AS (
    SELECT * REPLACE (max(retweet_count) OVER (PARTITION BY favorited_by, status_id) AS retweet_count)
    FROM own_favorites f QUALIFY row_number() OVER (
        PARTITION BY favorited_by, status_id
        ORDER BY favorite_count DESC, f.retweet_count DESC, user_id DESC, screen_name DESC, created_at DESC, text DESC,
                 is_retweet DESC) = 1)
SELECT favorited_by, row_number() OVER (PARTITION BY favorited_by ORDER BY status_id DESC)::INTEGER AS place,
       * EXCLUDE (favorited_by)
FROM favorites QUALIFY place <= 100"""
