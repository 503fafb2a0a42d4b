"""Reference DuckDB SQL for the queries in `files`. CSV record parsing is checked against Python's reader instead."""

from pileon.queries.shared_sql import to_utc


def _format_iso_timestamp(column: str) -> str:
    return f"strftime({to_utc(column)}, '%Y-%m-%dT%H:%M:%SZ') AS {column}"


def _null_if_empty(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


EXPORT_LOG_CSV = f"""
SELECT * REPLACE (
    'x' || user_id AS user_id, 'x' || status_id AS status_id,
    {_format_iso_timestamp("created_at")}, {_format_iso_timestamp("timestamp_scrape")}, {_format_iso_timestamp("timestamp_post")},
    {_null_if_empty("screen_name", "text", "status_id_post", "text_post")})
FROM score_log"""

LOAD_ACCOUNT_LIST = f"""
WITH lines AS (
    SELECT * REPLACE ({_null_if_empty("screen_name", "employer", "category1", "category2", "user_tone", "audience_tone")})
    FROM accounts)
SELECT *,
       coalesce(screen_name IS NOT NULL AND line_no = min(line_no) FILTER (toscrape = 1) OVER same_name, false)
           AS in_scrape_list,
       coalesce(line_no = min(line_no) OVER same_name AND topost = 1
                AND screen_name IN (SELECT screen_name FROM score_log), false) AS in_post_list
FROM lines WINDOW same_name AS (PARTITION BY screen_name)"""

FILE_HEADER_CHECK = r"""
WITH headers AS (
    SELECT file_path, regexp_extract(csv_text, '^[^\r\n]*') AS line,
           if(line = '', [], [regexp_replace(n, '^"(.*)"$', '\1') FOR n IN string_split(line, ',')]) AS headings,
           ['user_id', 'user', 'created_at', 'status_id', 'favorite_count', 'retweet_count', 'text', 'reply_count',
            'ratio', 'timestamp_scrape', 'considered', 'posted', 'status_id_post', 'text_post', 'timestamp_post']
               AS required
    FROM log_files)
SELECT file_path, len(headings)::INTEGER AS n_columns,
       coalesce(array_to_string([n FOR n IN required IF NOT list_contains(headings, n)], ','), '') AS missing_columns,
       coalesce(array_to_string(list_filter(
           headings, lambda n, i: NOT list_contains(required, n) AND list_position(headings, n) = i), ','), '')
           AS extra_columns,
       missing_columns = '' AS is_valid, headings[1:15] = required AS in_order
FROM headers"""

PRUNE_BACKUPS = r"""
SELECT file_path, file_path[:-25] || '.csv' AS live_path, file_path[-23:-5] AS stamp,
       row_number() OVER (PARTITION BY live_path ORDER BY stamp DESC)::INTEGER AS age_rank,
       age_rank <= 1 AS keep_daily, age_rank <= 10 AS keep_repair
FROM log_files WHERE regexp_matches(file_path, '-\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv$')"""
