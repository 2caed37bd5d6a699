"""DuckDB reference queries for the expected output of each streaming job after all input is loaded."""

from starloom.plans.duckdb_sql import (
    OHLCV_AGGREGATES,
    VALID_PLAYS,
    PLAYS,
    CLEAN_BARS,
    USER_EVENTS,
    qualify_latest_hit,
)

STREAM_SONGPLAYS_LOAD = f"""
SELECT session_id, epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, location, user_agent
FROM {VALID_PLAYS} p LEFT JOIN song_catalog c ON song = title AND artist = artist_name AND length = duration
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, ts ORDER BY p.source_file, line_no, c.source_file) = 1
"""

STREAM_USERS_UPSERT = f"""
SELECT user_id, first(first_name ORDER BY ts, source_file, line_no) AS first_name,
    first(last_name ORDER BY ts, source_file, line_no) AS last_name,
    first(gender ORDER BY ts, source_file, line_no) AS gender, last(level ORDER BY ts, source_file, line_no) AS level,
    epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen
FROM {VALID_PLAYS} GROUP BY user_id
"""

STREAM_HOURLY_PLAYS = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS plays,
    coalesce(sum(length) FILTER (isfinite(length)), 0) AS seconds
FROM (SELECT DISTINCT * FROM {PLAYS}) WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_LISTENING_SPELLS = f"""
WITH plays AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_pause
    FROM (SELECT DISTINCT user_id, ts, moment FROM {USER_EVENTS} WHERE page = 'NextSong')
)
SELECT user_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS plays
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS spell FROM plays)
GROUP BY user_id, spell
"""

STREAM_PRICE_CANDLES = f"""
SELECT currency_name, time_bucket(INTERVAL 15 MINUTE, price_timestamp) AS window_start, {OHLCV_AGGREGATES}, count(*) AS bars
FROM {CLEAN_BARS} GROUP BY 1, 2
"""

STREAM_TWEET_LATEST = f"""
SELECT id_str AS tweet_id, search_term, text, favorite_count AS likes, retweet_count AS retweets,
    author.id AS author_id, count(*) OVER tweet AS hits, min(run_date) OVER tweet AS first_run,
    max(run_date) OVER tweet AS last_run
FROM tweet_hits WINDOW tweet AS (PARTITION BY id_str) {qualify_latest_hit("id_str")}
"""
