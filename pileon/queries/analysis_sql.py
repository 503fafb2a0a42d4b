"""Reference DuckDB SQL for the queries in `analysis`."""

from pileon.queries.shared_sql import (
    MEETS_ENGAGEMENT_THRESHOLD,
    LAST_LOGGED_CTE,
    LISTED_ACCOUNTS_CTE,
    LOG_CTE,
    MOOD_CASE_TEMPLATE,
    ENGAGEMENT_RATE,
    to_utc,
)


def _round_half_even(numerator: str, denominator: str, decimals: int) -> str:
    dividend = f"abs({numerator})::HUGEINT * {10**decimals}"
    divisor = f"abs({denominator})::HUGEINT"
    half_up = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    tie_correction = f"((2 * {dividend}) % (4 * {divisor}) = {divisor})::INTEGER"
    return f"""CASE WHEN {denominator} = 0 THEN ({numerator})::DOUBLE / 0
               ELSE sign({numerator}) * sign({denominator}) * ({half_up} - {tie_correction}) / {10**decimals} END"""


_ACCOUNT_CTES = f"""{LOG_CTE},
totals AS (
    SELECT screen_name, count(*) AS n, sum(favorite_count) AS favorites, sum(retweet_count) AS retweets,
           sum(reply_count) AS replies, favorites + retweets AS approvals,
           if(count(created_at) = n, epoch_us(max(created_at)) - epoch_us(min(created_at)), NULL) AS span
    FROM log GROUP BY 1),
rated AS (FROM totals LEFT JOIN profiles USING (screen_name) WHERE replies <> 0 OR approvals <> 0),
rounded AS (
    SELECT screen_name, {_round_half_even("span", "n * 3600000000", 1)} AS hour_between,
           {_round_half_even("replies", "approvals", 5)} AS ratio,
           ({_round_half_even("favorites", "n", 0)})::BIGINT AS favorite_count,
           ({_round_half_even("retweets", "n", 0)})::BIGINT AS retweet_count,
           ({_round_half_even("replies", "n", 0)})::BIGINT AS reply_count, followers_count, statuses_count
    FROM rated)"""

ANALYZE_ACCOUNTS = f"""
WITH {_ACCOUNT_CTES} SELECT *, row_number() OVER (ORDER BY ratio DESC, screen_name) AS ratio_rank FROM rounded"""

POSTS_PER_ACCOUNT = """
SELECT screen_name, count(*) AS n_rows, count(DISTINCT status_id) AS n_posts, n_rows / sum(n_rows) OVER () AS row_share,
       if(count(created_at) = n_rows, min(created_at), NULL) AS first_created_at,
       if(count(created_at) = n_rows, max(created_at), NULL) AS last_created_at,
       (epoch_us(last_created_at) - epoch_us(first_created_at)) / 3.6e9 / n_rows AS hour_between,
       row_number() OVER (ORDER BY n_rows DESC, screen_name) AS volume_rank
FROM score_log GROUP BY 1"""

RATIOED_ACCOUNTS = f"""
WITH {LOG_CTE}
SELECT screen_name, total_replies::DOUBLE / total_approvals AS ratio, * EXCLUDE (screen_name) FROM (
    SELECT screen_name, sum(reply_count)::BIGINT AS total_replies,
           (sum(favorite_count) + sum(retweet_count))::BIGINT AS total_approvals, count(*) AS n_rows,
           count(*) FILTER (reply_count > favorite_count::BIGINT + retweet_count) AS n_ratioed,
           max(reply_count) AS max_replies
    FROM log GROUP BY 1)
WHERE (total_replies::HUGEINT * 1000000 - total_approvals::HUGEINT * 1000005) * if(total_approvals < 0, -1, 1) > 0"""

ACCOUNT_METRICS_LONG = f"""
WITH {_ACCOUNT_CTES}
SELECT screen_name,
       unnest(['favorite_count', 'retweet_count', 'reply_count', 'followers_count', 'statuses_count']) AS metric,
       unnest([favorites / n, retweets / n, replies / n, followers_count, statuses_count]) AS metric_value,
       replies::DOUBLE / approvals AS ratio, span / 3.6e9 / n AS hour_between
FROM rated"""

METRIC_LOG_HISTOGRAMS = f"""
WITH logs AS (
    SELECT metric, log10(metric_value) AS x, min(x) OVER () AS low, max(x) OVER () - low AS size
    FROM ({ACCOUNT_METRICS_LONG}) WHERE metric_value > 0),
binned AS (
    SELECT *, if(size = 0, 1, least(floor(round(10 * (x - low) / size, 10)) + 1, 10))::INTEGER AS bin_no FROM logs)
SELECT metric, bin_no, pow(10, low + size * (bin_no - 1) / 10) AS bin_low,
       pow(10, low + size * bin_no / 10) AS bin_high, count(*) AS n_accounts
FROM binned GROUP BY ALL"""

LARGE_BUSY_ACCOUNTS = f"""
WITH {_ACCOUNT_CTES}
SELECT hour_between AS x, ratio AS y
FROM rounded WHERE isfinite(y) AND y < 1 AND x < 24 AND followers_count > 1000000"""

CADENCE_RATIO_LINE = f"""
SELECT count(*) AS n_accounts, if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT y) > 1, slope * covar_pop(y, x) / var_pop(y), NULL) AS r_squared
FROM ({LARGE_BUSY_ACCOUNTS})"""

FOLLOWER_SCALED_ENGAGEMENT = f"""
WITH {LOG_CTE}
SELECT log_seq, screen_name, followers_count, favorite_count::BIGINT + retweet_count AS ratio_den,
       reply_count AS ratio_num, {ENGAGEMENT_RATE} AS ratio_den_frac,
       reply_count::DOUBLE / followers_count AS ratio_num_frac,
       {MEETS_ENGAGEMENT_THRESHOLD}::INTEGER AS ratio_den_exc,
       if(isnan(ratio_num_frac), NULL, ratio_num_frac >= 0.0001)::INTEGER AS ratio_num_exc
FROM log LEFT JOIN profiles USING (screen_name)"""

THRESHOLD_SHARES = f"""
WITH fractions AS (
    SELECT unnest(['den', 'num']) AS metric, unnest([ratio_den_frac, ratio_num_frac]) AS fraction
    FROM ({FOLLOWER_SCALED_ENGAGEMENT}))
SELECT metric, threshold_bp, (fraction >= threshold_bp / 10000)::INTEGER AS reached, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY metric, threshold_bp) AS row_share
FROM (SELECT *, unnest([1, 5, 10]) AS threshold_bp FROM fractions WHERE NOT isnan(fraction)) GROUP BY 1, 2, 3"""

ACCOUNT_THRESHOLD_SHARES = f"""
WITH {LOG_CTE}, {LISTED_ACCOUNTS_CTE},
sides AS (
    SELECT screen_name, count(*) FILTER (NOT {MEETS_ENGAGEMENT_THRESHOLD}) AS n_below, count(*) FILTER ({MEETS_ENGAGEMENT_THRESHOLD}) AS n_reached,
           count(*) AS n
    FROM log JOIN profiles USING (screen_name) WHERE {MEETS_ENGAGEMENT_THRESHOLD} IS NOT NULL GROUP BY 1)
SELECT screen_name, n_below, n_reached, n_below / n AS share_below, n_reached / n AS share_reached,
       n_below / sum(n) OVER () AS overall_below, n_reached / sum(n) OVER () AS overall_reached,
       if(category1 <> 'politics', 'non-politics', category1) AS category, user_tone, audience_tone
FROM sides LEFT JOIN listed USING (screen_name)"""

THRESHOLD_SHARE_HISTOGRAMS = f"""
SELECT facet, facet_value, bin_no, count(*) AS n_accounts FROM (
    SELECT unnest(['category', 'user_tone', 'audience_tone']) AS facet,
           unnest([category, user_tone, audience_tone]) AS facet_value,
           [k FOR k IN range(11) IF 20 * n_reached <= (2 * k + 1) * (n_below + n_reached)][1]::INTEGER AS bin_no
    FROM ({ACCOUNT_THRESHOLD_SHARES}))
GROUP BY ALL"""

SCRAPE_RUN_VOLUMES = f"""
SELECT year(t)::INTEGER AS year_scrape, month(t)::INTEGER AS month_scrape, day(t)::INTEGER AS day_scrape,
       hour(t)::INTEGER AS hour_scrape, minute(t)::INTEGER AS minute_scrape, count(*) AS n_rows,
       count(DISTINCT status_id) AS n_posts, count(DISTINCT screen_name) AS n_accounts,
       avg(epoch_us(timestamp_scrape) - epoch_us(created_at)) / 3.6e9 AS mean_age_hours
FROM (SELECT *, {to_utc("timestamp_scrape")} AS t FROM score_log) GROUP BY 1, 2, 3, 4, 5"""

MOOD_RATIO_SUMMARY = f"""
WITH {LOG_CTE}, {LAST_LOGGED_CTE}, {LISTED_ACCOUNTS_CTE}
SELECT category1, {MOOD_CASE_TEMPLATE.format("audience_tone")} AS audience_mood, count(DISTINCT screen_name) AS n_accounts,
       count(*) AS n_posts, sum(reply_count) / nullif(sum(favorite_count) + sum(retweet_count), 0) AS pooled_ratio,
       list(ratio ORDER BY ratio)[ceil(n_posts / 2)::BIGINT] AS median_ratio, avg((ratio > 1)::INTEGER) AS share_ratioed
FROM last_logged JOIN listed USING (screen_name) GROUP BY 1, 2"""

DAILY_RATIO_LEADERS = f"""
WITH {LOG_CTE}, {LAST_LOGGED_CTE},
worst AS (
    SELECT *, {to_utc("created_at")}::DATE AS post_date FROM last_logged JOIN profiles USING (screen_name)
    WHERE created_at IS NOT NULL AND {MEETS_ENGAGEMENT_THRESHOLD}
    QUALIFY row_number() OVER (PARTITION BY post_date, screen_name ORDER BY ratio DESC, log_seq) = 1)
SELECT post_date, row_number() OVER (PARTITION BY post_date ORDER BY ratio DESC, log_seq)::INTEGER AS place,
       screen_name, status_id, reply_count, ratio
FROM worst QUALIFY place <= 10"""
