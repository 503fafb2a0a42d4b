"""DuckDB SQL fragments shared by the `*_sql` modules. All fragments assume the default query settings."""

RUN_TIME = "TIMESTAMPTZ '2024-03-01 05:01:00+00'"
SCRAPE_TIMESTAMP = "TIMESTAMPTZ '2024-03-01 04:59:00+00'"
IS_ORIGINAL = "NOT is_retweet AND reply_to_status_id IS NULL"
IS_MATURE = f"created_at <= {RUN_TIME} - INTERVAL 12 HOUR"
RATIO = "reply_count::DOUBLE / (favorite_count::BIGINT + retweet_count)"
ENGAGEMENT_RATE = "(favorite_count::DOUBLE + retweet_count) / followers_count"
MEETS_ENGAGEMENT_THRESHOLD = (
    f"(CASE WHEN NOT isnan({ENGAGEMENT_RATE}) THEN {ENGAGEMENT_RATE} >= 0.0001 END)"
)

_QUALIFY_LATEST_FETCH = (
    "QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) = 1"
)

POSTS_CTE = f"posts AS (SELECT * FROM timeline_posts {_QUALIFY_LATEST_FETCH})"
SEARCH_POSTS_CTE = f"found AS (SELECT * FROM search_posts {_QUALIFY_LATEST_FETCH})"
TRACKED_ACCOUNTS_CTE = "tracked AS (SELECT DISTINCT screen_name FROM accounts WHERE toscrape = 1 AND screen_name IS NOT NULL)"
LISTED_ACCOUNTS_CTE = """listed AS (
    SELECT * FROM accounts WHERE screen_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY line_no) = 1)"""
LOG_CTE = """log AS (
    SELECT * REPLACE (
        coalesce(favorite_count, 0) AS favorite_count,
        coalesce(retweet_count, 0) AS retweet_count,
        coalesce(reply_count, 0) AS reply_count,
        CASE WHEN NOT isnan(ratio) THEN ratio ELSE 0 END AS ratio,
        coalesce(status_id_post, '') AS status_id_post,
        coalesce(text_post, '') AS text_post)
    FROM score_log)"""
LAST_LOGGED_CTE = """last_logged AS (
    SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY log_seq DESC) = 1)"""

# Parses well-formed HTML only. Malformed pages are tested with handwritten markup.
FETCHES_CTE = r"""fetches AS (
    SELECT *, try_cast(digits AS INTEGER) AS reply_count FROM (
        SELECT *, regexp_replace(nullif(regexp_extract(
            regexp_replace(
                replace(html, 'profile-tweet-action-reply-count-aria-' || status_id, '@COUNTER'),
                '<!--.*?-->|<script.*?</script>', '', 'gsi'),
            '<\w[^>]*\s(?i:id)=["'']?@COUNTER(?:["''\s][^>]*)?>(?:[^<]|<\w[^>]*>[^<]*</\w+>)*'), ''),
            '<[^>]*>|&#?\w+;|[^0-9]', '', 'g') AS digits
        FROM (SELECT DISTINCT * FROM post_pages)))"""
COUNTERS_CTE = f"{FETCHES_CTE}, counters AS (SELECT status_id, reply_count FROM fetches {_QUALIFY_LATEST_FETCH})"

MOOD_CASE_TEMPLATE = """CASE WHEN {0} IN ('debate', 'mockery', 'negative') THEN 'negative'
               WHEN {0} IN ('fun', 'sarcastic', 'supportive', 'positive') THEN 'positive'
               WHEN {0} IN ('neutral', 'unknown') THEN 'neutral' END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def format_decimal(value: str, decimals: int) -> str:
    return f"replace(printf('%.{decimals}f', {value}), 'inf', 'Inf')"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def build_merge_outcomes_sql(update_filter: str, agg_expr: str) -> str:
    """Build SQL that merges updates matching `update_filter` into the log, with `agg_expr` over each row's updates."""
    outcome_exprs = ", ".join(
        f"coalesce(first(u.{name} ORDER BY update_seq DESC) FILTER (u.{name} IS NOT NULL), first(l.{name})) AS {name}"
        for name in (
            "considered",
            "posted",
            "status_id_post",
            "text_post",
            "timestamp_post",
        )
    )
    return f"""
SELECT l.log_seq, l.screen_name, l.status_id, {outcome_exprs}, {agg_expr}
FROM score_log l LEFT JOIN (SELECT DISTINCT * FROM outcome_updates WHERE {update_filter}) u
  ON u.screen_name = l.screen_name AND u.status_id = l.status_id
 AND u.timestamp_scrape IS NOT DISTINCT FROM l.timestamp_scrape
GROUP BY 1, 2, 3"""
