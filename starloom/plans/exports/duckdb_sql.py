"""DuckDB reference queries that define the expected output of the CSV export jobs."""

from starloom.plans.duckdb_sql import parse_decimal_sql, parse_digits_sql

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

_EXPORTED_PLAYS = f"""(
    SELECT * FROM (
        SELECT source_file, line_no, [
            CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line || ',', '({_FIELD}),', 1)
        ] AS f
        FROM event_csv_lines WHERE line_no <> 1 AND regexp_full_match(line, '{_FIELD}(?:,{_FIELD}){{16}}')
    ) WHERE f[1] <> ''
)"""

EVENT_CSV_CONSOLIDATE = f"""
SELECT f[1] AS artist, f[3] AS first_name, f[4] AS gender, f[5] AS item_in_session, f[6] AS last_name, f[7] AS length,
    f[8] AS level, f[9] AS location, f[13] AS session_id, f[14] AS song, f[17] AS user_id
FROM {_EXPORTED_PLAYS}
"""

EVENT_QUERY_TABLES_LOAD = f"""
WITH plays AS (
    SELECT row_number() OVER (ORDER BY source_file, line_no) AS arrival, {parse_digits_sql("f[13]")} AS session_id,
        {parse_digits_sql("f[5]")} AS item_in_session, {parse_digits_sql("f[17]")} AS user_id, f[14] AS song_title, f[1] AS artist_name,
        {parse_decimal_sql("f[7]", "FLOAT")} AS song_length, f[3] AS first_name, f[6] AS last_name
    FROM {_EXPORTED_PLAYS}
)
SELECT 'song_details' AS table_name, session_id, item_in_session, NULL::BIGINT AS user_id, song_title, artist_name,
    song_length, NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name
FROM plays WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY session_id, item_in_session)
UNION ALL
SELECT 'user_details', session_id, item_in_session, user_id, song_title, artist_name, NULL, first_name, last_name
FROM plays WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY user_id, session_id, item_in_session)
UNION ALL
SELECT 'event_details', NULL, NULL, user_id, song_title, NULL, NULL, first_name, last_name
FROM plays WHERE song_title <> '' AND user_id IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY song_title, user_id)
"""

LOOKUP_SESSION_ITEM = f"""
SELECT artist_name, song_title, song_length FROM ({EVENT_QUERY_TABLES_LOAD})
WHERE table_name = 'song_details' AND session_id = 338 AND item_in_session = 4
"""

LOOKUP_USER_SESSION = f"""
SELECT item_in_session, artist_name, song_title, first_name, last_name FROM ({EVENT_QUERY_TABLES_LOAD})
WHERE table_name = 'user_details' AND user_id = 10 AND session_id = 182 ORDER BY item_in_session
"""

LOOKUP_SONG_LISTENERS = f"""
SELECT user_id, first_name, last_name FROM ({EVENT_QUERY_TABLES_LOAD})
WHERE table_name = 'event_details' AND song_title = 'Lanterns Over Velmora Bay'
"""
