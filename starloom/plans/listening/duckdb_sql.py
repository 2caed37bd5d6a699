"""DuckDB reference queries that define the expected results of the listening reports."""

from starloom.plans.duckdb_sql import PLAYS, USER_EVENTS

_LISTENER_COUNT = "count(DISTINCT nullif(user_id, '')) AS listeners"
_NAMED_PLAYS = f"(SELECT * FROM {PLAYS} WHERE artist IS NOT NULL AND song IS NOT NULL)"

TOP_SONGS_WEEKLY = f"""
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song))::INT AS chart_position,
    artist, song, plays, listeners
FROM (
    SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start, artist, song, count(*) AS plays, {_LISTENER_COUNT}
    FROM {_NAMED_PLAYS} WHERE ts IS NOT NULL GROUP BY ALL
) QUALIFY chart_position <= 10
"""

PLAYS_TIME_CUBE = f"""
SELECT grouping(level, weekday, hour)::INT AS rolled_up, level, weekday, hour, count(*) AS plays, {_LISTENER_COUNT},
    coalesce(sum(length) FILTER (isfinite(length)), 0) AS seconds
FROM (SELECT *, dayofweek(epoch_ms(ts))::INT AS weekday, hour(epoch_ms(ts))::INT AS hour FROM {PLAYS})
WHERE ts IS NOT NULL GROUP BY CUBE (level, weekday, hour) HAVING count(*) > 0
"""

ARTIST_MONTHLY_PLAYS = f"""
WITH credited AS (
    SELECT *, (SELECT min(artist_id) FROM song_catalog WHERE title = song AND artist_name = artist) AS artist_id
    FROM {PLAYS} WHERE ts IS NOT NULL
), monthly AS (
    SELECT artist_id, date_trunc('month', epoch_ms(ts))::DATE AS month_start, count(*) AS plays, {_LISTENER_COUNT}
    FROM credited WHERE artist_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.plays / sum(m.plays) OVER (PARTITION BY m.month_start) AS share,
    m.plays - coalesce(b.plays, 0) AS plays_change
FROM monthly m LEFT JOIN monthly b ON b.artist_id = m.artist_id AND b.month_start = m.month_start - INTERVAL 1 MONTH
"""

SESSION_SUMMARY = """
WITH events AS (
    SELECT * FROM listen_log WHERE session_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, ts, item_in_session ORDER BY source_file, line_no) = 1
)
SELECT session_id, first(user_id ORDER BY ts, item_in_session NULLS FIRST) FILTER (user_id <> '') AS user_id,
    epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at, count(*) AS event_count,
    count(*) FILTER (page = 'NextSong') AS plays,
    coalesce(sum(length) FILTER (page = 'NextSong' AND isfinite(length)), 0) AS seconds_played,
    first(page ORDER BY ts, item_in_session NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, item_in_session NULLS FIRST) AS exit_page
FROM events GROUP BY session_id
"""

UPGRADE_FUNNEL = f"""
WITH events AS {USER_EVENTS}, one AS (
    SELECT user_id, min(ts) AS t1 FROM events WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL
), two AS (
    SELECT *, (SELECT min(ts) FROM events WHERE user_id = one.user_id AND page = 'Upgrade' AND ts >= t1) AS t2 FROM one
), three AS (
    SELECT *, (SELECT min(ts) FROM events WHERE user_id = two.user_id AND page = 'Submit Upgrade' AND ts >= t2) AS t3
    FROM two
)
SELECT date_trunc('week', epoch_ms(t1))::DATE AS week_start, count(*) AS free_listeners, count(t2) AS saw_upgrade,
    count(t3) AS upgraded, median((t3 - t1) / 3600000) AS median_hours
FROM three GROUP BY ALL
"""

WEEKLY_RETENTION = f"""
WITH plays AS (
    SELECT user_id, date_trunc('week', moment)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {USER_EVENTS} WHERE page = 'NextSong'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM plays GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS active_users,
    cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM plays JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_size
"""

ACTIVE_USERS_ROLLING = f"""
WITH active AS (SELECT DISTINCT user_id, moment::DATE AS day FROM {USER_EVENTS})
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

SONG_TRANSITIONS = f"""
SELECT artist, song, lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song
FROM (SELECT DISTINCT session_id, ts, artist, song FROM {_NAMED_PLAYS} WHERE session_id IS NOT NULL AND ts IS NOT NULL)
WINDOW session AS (PARTITION BY session_id ORDER BY ts, artist, song)
"""

NEXT_SONG_TRANSITIONS = f"""
SELECT artist, song,
    (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INT
        AS follower_rank,
    next_artist, next_song, transitions, transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM (SELECT *, count(*) AS transitions FROM ({SONG_TRANSITIONS}) WHERE next_song IS NOT NULL GROUP BY ALL)
QUALIFY follower_rank <= 3
"""

SIMILAR_ARTISTS = f"""
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT session_id, artist FROM {PLAYS} WHERE session_id IS NOT NULL AND artist IS NOT NULL)
), pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_sessions,
        count(*) / (max(a.sessions + b.sessions) - count(*)) AS jaccard
    FROM heard a JOIN heard b USING (session_id) WHERE a.artist <> b.artist GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, other_artist))::INT AS similarity_rank,
    other_artist, shared_sessions, jaccard
FROM pairs QUALIFY similarity_rank <= 5
"""


def _normalise_text_sql(expr: str) -> str:
    return rf"trim(regexp_replace(lower({expr}), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


CATALOG_NEAR_MATCHES = f"""
WITH missing AS (
    SELECT artist, song, count(*) AS plays, {_normalise_text_sql("artist")} AS name, {_normalise_text_sql("song")} AS sought
    FROM {_NAMED_PLAYS} ANTI JOIN song_catalog ON artist = artist_name AND song = title GROUP BY artist, song
), pairs AS (
    SELECT artist, song, song_id, string_split(sought, '') AS a, string_split({_normalise_text_sql("title")}, '') AS b,
        list_distinct(a || b) AS alphabet
    FROM missing JOIN song_catalog ON name = {_normalise_text_sql("artist_name")} WHERE song_id IS NOT NULL
), measured AS (
    -- DuckDB's levenshtein counts bytes, so each character of a pair is first given a one-byte stand-in.
    SELECT artist, song, song_id, levenshtein(
        array_to_string([if(x = '', '', chr(list_position(alphabet, x))) FOR x IN a], ''),
        array_to_string([if(x = '', '', chr(list_position(alphabet, x))) FOR x IN b], '')
    )::INT AS distance
    FROM pairs
)
SELECT artist, song, plays, song_id, distance
FROM missing LEFT JOIN (SELECT * FROM measured WHERE distance <= 2) USING (artist, song)
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id) = 1
"""

ARTIST_IDENTITY_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name FROM song_catalog WHERE artist_id <> ''
), reach AS (
    SELECT artist_id, artist_id AS other FROM names
    UNION
    SELECT reach.artist_id, b.artist_id FROM reach JOIN names a ON a.artist_id = reach.other JOIN names b USING (name)
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
"""
