"""DuckDB reference queries for the star schema jobs. Surrogate keys are omitted because their order is unspecified."""

from starloom.plans.duckdb_sql import (
    ARTIST_COLUMNS,
    VALID_PLAYS,
    NUMERIC_USER,
    PLAYS,
    USER_EVENTS,
)
from starloom.plans.staging.duckdb_sql import STAGE_LOG_JSON

ARTISTS_INSERT_FIRST_WINS = f"""
SELECT {ARTIST_COLUMNS} FROM song_catalog WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY source_file) = 1
"""

USERS_UPSERT_LATEST_LEVEL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file, line_no) AS from_start,
        row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, line_no DESC) AS from_end
    FROM {VALID_PLAYS}
)
SELECT user_id, f.first_name, f.last_name, f.gender, l.level
FROM placed f JOIN placed l USING (user_id) WHERE f.from_start = 1 AND l.from_end = 1
"""

_SONGS_WITH_ARTISTS = f"""(
    WITH songs AS (
        SELECT * FROM song_catalog WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file) = 1
    )
    SELECT song_id, artist_id, title, duration, name FROM songs JOIN ({ARTISTS_INSERT_FIRST_WINS}) USING (artist_id)
)"""

SONG_ID_LOOKUP = f"""
SELECT song_id, artist_id, name AS artist_name, duration FROM {_SONGS_WITH_ARTISTS} WHERE title = 'Lanterns Over Velmora Bay'
"""

STAR_UPSERT_LOAD = f"""
SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM {VALID_PLAYS} LEFT JOIN {_SONGS_WITH_ARTISTS} ON song = title AND artist = name AND length = duration
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY song_id) = 1
"""

STAR_UPSERT_RESUME = f"""
WITH lines AS (SELECT DISTINCT *, source_file < 'log_data/2019' AS early FROM {VALID_PLAYS})
SELECT 'songplays' AS table_name, count(*) FILTER (early) AS rows_at_stop, count(*) AS rows_final,
    count(*) FILTER (level = 'paid') AS paid_final
FROM lines
UNION ALL SELECT 'users', count(DISTINCT user_id) FILTER (early), count(DISTINCT user_id),
    (SELECT count(*) FROM ({USERS_UPSERT_LATEST_LEVEL}) WHERE level = 'paid') FROM lines
UNION ALL SELECT 'time', count(DISTINCT ts) FILTER (early), count(DISTINCT ts), NULL FROM lines
UNION ALL SELECT 'songs', count(DISTINCT song_id), count(DISTINCT song_id), NULL
    FROM song_catalog WHERE artist_id IS NOT NULL
UNION ALL SELECT 'artists', count(DISTINCT artist_id), count(DISTINCT artist_id), NULL FROM song_catalog
"""

STAR_WAREHOUSE_LOAD = f"""
SELECT DISTINCT epoch_ms(ts) AS start_time, user_id, level, left(song_id, 256) AS song_id,
    left(artist_id, 256) AS artist_id, session_id, location, user_agent
FROM {VALID_PLAYS} JOIN song_catalog ON song = left(title, 256) AND artist = left(artist_name, 256)
"""

WAREHOUSE_SESSION_PLAYS = f"""
SELECT user_id, song_id, artist_id, location FROM ({STAR_WAREHOUSE_LOAD}) WHERE session_id = 987
"""

WAREHOUSE_REBUILD = """
SELECT table_name, column_count, staged AS rows_kept, 0::BIGINT AS rows_after_reset, staged AS rows_after_reload
FROM (
    SELECT 'staging_events' AS table_name, 18 AS column_count, count(*) AS staged FROM listen_log
    UNION ALL SELECT 'staging_songs', 10, count(*) FROM song_catalog
    UNION ALL VALUES ('songplay', 9, 0), ('users', 5, 0), ('songs', 5, 0), ('artists', 5, 0), ('time', 7, 0)
)
"""

LAKE_CATALOG_LOAD = """
SELECT DISTINCT song_id, title, nullif(artist_id, '') AS artist_id, year, duration FROM song_catalog
"""

STAR_LAKE_LOAD = f"""
SELECT floor(ts / 1000)::BIGINT AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
    year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month
FROM {PLAYS} JOIN ({LAKE_CATALOG_LOAD}) ON song = title
"""

LAKE_MONTH_RELOAD = f"""
SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, day(epoch_ms(ts))::INT AS day,
    count(*) AS plays, count(DISTINCT session_id) AS sessions
FROM {PLAYS}
WHERE ts IS NOT NULL AND (source_file < 'log_data/2018/12/2018-12-03' OR strftime(epoch_ms(ts), '%Y-%m') = '2018-12')
GROUP BY ALL
"""

STAR_GATED_LOAD = f"""
SELECT md5(session_id || strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S')) AS playid,
    date_trunc('second', epoch_ms(ts)) AS start_time, user_id AS userid, level, song_id AS songid,
    artist_id AS artistid, session_id AS sessionid, location, user_agent
FROM {VALID_PLAYS} LEFT JOIN song_catalog ON song = title AND artist = artist_name AND length = duration
WHERE session_id IS NOT NULL
"""

STAR_HOURLY_BACKFILL = f"""
WITH runs AS (
    SELECT date_trunc('hour', epoch_ms(ts)) AS run_hour, count(*) AS staged_rows,
        count(*) FILTER (page = 'NextSong' AND (session_id IS NOT NULL AND {NUMERIC_USER}) IS NOT TRUE) AS rejected_rows
    FROM listen_log WHERE ts IS NOT NULL GROUP BY ALL
), facts AS (
    SELECT date_trunc('hour', start_time) AS run_hour, count(*) AS stored FROM ({STAR_GATED_LOAD}) GROUP BY ALL
)
SELECT runs.*, coalesce(stored, 0) AS fact_rows,
    (sum(coalesce(stored, 0)) OVER (ORDER BY run_hour))::BIGINT AS fact_rows_so_far
FROM runs LEFT JOIN facts USING (run_hour)
"""

TIME_DIM_FROM_FACT = f"""
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
    month(start_time)::VARCHAR AS month, year(start_time)::INT AS year, dayofweek(start_time)::VARCHAR AS weekday
FROM ({STAR_GATED_LOAD})
"""

TIME_DIM = """
SELECT start_time, floor(ts / 1000)::BIGINT AS start_second, hour(start_time)::INT AS hour,
    day(start_time)::INT AS day, week(start_time)::INT AS week, month(start_time)::INT AS month,
    year(start_time)::INT AS year, isodow(start_time)::INT - 1 AS weekday_mon0,
    dayofweek(start_time)::INT AS weekday_sun0, strftime(start_time, '%a') AS weekday_name
FROM (SELECT DISTINCT ts, epoch_ms(ts) AS start_time FROM listen_log WHERE ts IS NOT NULL)
"""

STAGE_RUN_MONTH = """
SELECT source_file, line_no, ts, user_id, session_id, item_in_session, page, level, artist, song
FROM listen_log WHERE starts_with(source_file, 'log_data/2018/12/')
"""

USERS_DISTINCT_DIM = f"""
SELECT DISTINCT scope, TRY_CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level
FROM (SELECT 'all_pages' AS scope, * FROM listen_log UNION ALL SELECT 'plays', * FROM {PLAYS}) WHERE {NUMERIC_USER}
"""

WAREHOUSE_USER_PROFILES = f"""
SELECT user_id, first_name, last_name, gender FROM ({USERS_DISTINCT_DIM}) WHERE scope = 'all_pages' AND user_id = 53
"""

_DISTINCT_ARTISTS = (
    f"(SELECT DISTINCT {ARTIST_COLUMNS} FROM song_catalog WHERE artist_id IS NOT NULL)"
)

ARTISTS_RELOAD_MODES = f"""
SELECT unnest(['truncate', 'append', 'append']) AS load_mode, * FROM {_DISTINCT_ARTISTS}
"""

SONGS_ARTISTS_COLOCATED = f"""
SELECT song_id, title, year, duration, artists.*
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL)
JOIN {_DISTINCT_ARTISTS} artists USING (artist_id)
"""

USER_LEVEL_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {USER_EVENTS} WHERE level IS NOT NULL
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, source_file, line_no)
)
SELECT user_id, (row_number() OVER history)::INT AS version, level, moment AS valid_from,
    lead(moment) OVER history AS valid_to, lead(moment) OVER history IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY ts, source_file, line_no)
"""

SONGPLAYS_WHOLE_SECOND_MATCH = f"""
SELECT p.source_file, line_no, whole_length, song_id, artist_id
FROM (SELECT *, TRY_CAST(trunc(length) AS DECIMAL(18, 0)) AS whole_length FROM {PLAYS}) p
LEFT JOIN song_catalog
    ON song = title AND artist = artist_name AND whole_length = TRY_CAST(trunc(duration) AS DECIMAL(18, 0))
"""

_MATCH_CONDITIONS = {
    "title": "song = title",
    "title_artist": "song = title AND artist = artist_name",
    "title_artist_second": (
        "song = title AND artist = artist_name AND isfinite(length) AND trunc(length) = trunc(duration)"
    ),
    "title_artist_length": "song = title AND artist = artist_name AND isfinite(length) AND length = duration",
}

CATALOG_MATCH_RATES = " UNION ALL ".join(f"""
    SELECT '{rule}' AS match_rule, count(*) AS plays, count(*) FILTER (n > 0) AS matched_plays,
        count(*) FILTER (n > 1) AS ambiguous_plays, coalesce(sum(n), 0)::BIGINT AS joined_rows
    FROM (SELECT (SELECT count(*) FROM song_catalog WHERE {condition}) AS n FROM {PLAYS})
    """ for rule, condition in _MATCH_CONDITIONS.items())

_EARLY_SONGS = _SONGS_WITH_ARTISTS.replace(
    "song_catalog", "(FROM song_catalog WHERE source_file < 'song_data/E')"
)

SONGPLAYS_LATE_CATALOG_REPAIR = f"""
WITH known AS (SELECT *, 'load' AS phase FROM {_EARLY_SONGS} UNION ALL SELECT *, 'repair' FROM {_SONGS_WITH_ARTISTS})
SELECT source_file, line_no, ts AS start_time, user_id, song_id, artist_id, coalesce(phase, 'none') AS matched_by
FROM {VALID_PLAYS} LEFT JOIN known ON song = title AND artist = name AND length = duration
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY phase, song_id) = 1
"""

WAREHOUSE_LAKE_RECONCILE = f"""
SELECT *, CASE WHEN lake_rows = 0 THEN 'only_warehouse' WHEN warehouse_rows = 0 THEN 'only_lake'
    ELSE 'count_differs' END AS difference
FROM (
    SELECT start_second, session_id, song_id, artist_id, count(*) FILTER (NOT in_lake) AS warehouse_rows,
        count(*) FILTER (in_lake) AS lake_rows
    FROM (
        SELECT floor(epoch_ms(start_time) / 1000)::BIGINT AS start_second, session_id, song_id, artist_id,
            false AS in_lake
        FROM ({STAR_WAREHOUSE_LOAD})
        UNION ALL SELECT start_time, session_id, song_id, artist_id, true FROM ({STAR_LAKE_LOAD})
    )
    GROUP BY ALL
)
WHERE warehouse_rows <> lake_rows
"""

# Expected per-file stats of the backlog load. The commit number is omitted because it is unspecified.
LOG_FILE_ACCOUNTS = f"""
WITH lines AS (
    SELECT source_file, user_id, CASE WHEN parsed IS NULL THEN 'malformed' WHEN page IS DISTINCT FROM 'NextSong'
        THEN 'skipped' WHEN ts IS NULL OR user_id IS NULL THEN 'unusable' ELSE 'loaded' END AS outcome
    FROM log_json_lines LEFT JOIN (SELECT *, true AS parsed FROM ({STAGE_LOG_JSON})) USING (source_file, line_no)
), first_files AS (SELECT min(source_file) AS first_file FROM lines WHERE outcome = 'loaded' GROUP BY user_id)
SELECT source_file, count(*) AS lines_read, count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'unusable') AS unusable,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    (SELECT count(*) FROM first_files WHERE first_file = source_file) AS new_users
FROM lines GROUP BY source_file
"""
