"""DuckDB reference queries that define the expected output of the data quality reports."""

from starloom.plans.duckdb_sql import (
    ARTIST_COLUMNS,
    BAR_COLUMNS,
    LATEST_COINS,
    VALID_PLAYS,
    NUMERIC_USER,
    PLAYS,
    TWEET_AUTHORS,
    parse_digits_sql,
)

_USERS = f"(SELECT DISTINCT {parse_digits_sql('user_id')} AS user_id, first_name, last_name, gender, level FROM listen_log)"
_SONGS = "(SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)"
_ARTISTS = f"(SELECT DISTINCT {ARTIST_COLUMNS} FROM song_catalog)"

DQ_NULL_GATE = f"""
SELECT *, 0::BIGINT AS expected, actual = 0 AS passed,
    check_no IS NOT DISTINCT FROM min(check_no) FILTER (actual <> 0) OVER () AS stops_run
FROM (
    SELECT 1 AS check_no, 'users.userid' AS check_name, 0::BIGINT AS actual
    UNION ALL SELECT 2, 'songs.songid', count(*) FROM {_SONGS} WHERE song_id IS NULL
    UNION ALL SELECT 3, 'artists.artistid', count(*) FROM {_ARTISTS} WHERE artist_id IS NULL
    UNION ALL SELECT 4, 'time.start_time', count(*) FROM {PLAYS} WHERE ts IS NULL
    UNION ALL SELECT 5, 'songplays.userid', count(*) FROM {PLAYS} WHERE {NUMERIC_USER} IS NOT TRUE
)
"""

DQ_NOT_NULL_QUARANTINE = f"""
SELECT * FROM (
    SELECT 'listen_log' AS source_table, source_file, line_no,
        concat_ws(',', if(session_id IS NULL, 'session_id', NULL), if(ts IS NULL, 'ts', NULL),
            if({NUMERIC_USER}, NULL, 'user_id')) AS missing_columns
    FROM {PLAYS}
    UNION ALL
    SELECT 'song_catalog', source_file, NULL,
        concat_ws(',', if(artist_id IS NULL, 'artist_id', NULL), if(song_id IS NULL, 'song_id', NULL))
    FROM song_catalog
) WHERE missing_columns <> ''
"""

DQ_PRIMARY_KEYS = f"""
SELECT table_name, key_value, count(*) AS row_count FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM {_USERS}
    UNION ALL SELECT 'songs', song_id FROM {_SONGS}
    UNION ALL SELECT 'artists', artist_id FROM {_ARTISTS}
    UNION ALL SELECT 'bitcoin_historical_price', epoch_us(price_timestamp)::VARCHAR
        FROM (SELECT DISTINCT {BAR_COLUMNS} FROM price_bars WHERE currency_name = 'btcusd')
    UNION ALL SELECT 'crypto_tweet_users', tweet_user_id FROM {TWEET_AUTHORS}
) WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

DQ_FOREIGN_KEYS = f"""
SELECT 'songplays.user_id' AS reference_name, user_id AS missing_id, count(*) AS orphan_rows FROM {VALID_PLAYS}
GROUP BY ALL HAVING NOT bool_or(starts_with(source_file, 'log_data/2019/01/'))
UNION ALL SELECT 'crypto_latest_info.crypto_id', crypto_id, 1 FROM {LATEST_COINS} WHERE (cmc_rank <= 100) IS NOT TRUE
"""

DQ_COLUMN_WIDTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS width,
        count(*) FILTER (length({column}) > {width}) AS over_chars,
        count(*) FILTER (strlen({column}) > {width}) AS over_bytes, max(strlen({column})) AS max_bytes
    FROM {table}
    """
    for table, column, width in (
        ("listen_log", "first_name", 25),
        ("listen_log", "last_name", 25),
        ("listen_log", "gender", 1),
        ("listen_log", "level", 8),
        ("listen_log", "artist", 256),
        ("listen_log", "song", 256),
        ("listen_log", "user_agent", 256),
        ("song_catalog", "artist_id", 50),
        ("song_catalog", "artist_name", 256),
        ("song_catalog", "title", 256),
        ("price_bars", "currency_name", 15),
        ("tweet_hits", "text", 380),
    )
)

DQ_PRICE_BARS = """
WITH judged AS (
    SELECT *, (isfinite(price_open) AND isfinite(price_close) AND isfinite(price_high) AND isfinite(price_low)
        AND isfinite(volume)) IS TRUE AS complete
    FROM price_bars
), of_rows AS (
    SELECT currency_name, count(*) AS row_count, count(*) FILTER (price_timestamp IS NULL) AS null_times,
        count(*) FILTER (NOT complete) AS incomplete_rows,
        count(*) FILTER (complete AND (least(price_open, price_close, price_high, price_low) <= 0 OR volume < 0
            OR least(price_open, price_close) < price_low OR greatest(price_open, price_close) > price_high))
            AS impossible_rows
    FROM judged GROUP BY ALL
), times AS (
    SELECT currency_name, count(*) AS n,
        count(DISTINCT (price_open, price_close, price_high, price_low, volume)) AS versions,
        epoch_us(price_timestamp)
            - lag(epoch_us(price_timestamp)) OVER (PARTITION BY currency_name ORDER BY price_timestamp) AS gap
    FROM price_bars WHERE price_timestamp IS NOT NULL GROUP BY currency_name, price_timestamp
)
SELECT of_rows.*, count(*) FILTER (n > 1) AS repeated_times, count(*) FILTER (versions > 1) AS conflicting_times,
    max(gap) // 1000000 AS longest_gap_seconds
FROM of_rows LEFT JOIN times USING (currency_name) GROUP BY ALL
"""

DQ_LOG_DELIVERY = """
WITH lines AS (
    SELECT source_file, copies,
        TRY_CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS file_date,
        file_date - epoch_ms(ts)::DATE AS days_late,
        row_number() OVER (
            PARTITION BY artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method,
                page, registration, session_id, song, status, ts, user_agent, user_id
            ORDER BY source_file, line_no
        ) AS sending
    FROM (SELECT *, count(*) AS copies FROM listen_log GROUP BY ALL)
)
SELECT source_file, file_date, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS redelivered_rows,
    count(*) FILTER (sending > 1) AS resent_lines, count(*) FILTER (days_late > 0) AS late_lines,
    greatest(max(days_late), 0)::INT AS max_days_late
FROM lines GROUP BY ALL
"""
