"""DuckDB reference queries that define the expected output of the staging jobs."""

_JSON_NUMBER = "-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"


def _json_objects_sql(table: str, json_col: str) -> str:
    is_object = (
        f"CASE WHEN json_valid({json_col}) THEN json_type({json_col}) = 'OBJECT' END"
    )
    return f"(SELECT *, CASE WHEN {is_object} THEN {json_col} END AS doc FROM {table})"


def _json_double_sql(key: str) -> str:
    return f"CASE WHEN regexp_full_match(doc->>'{key}', '{_JSON_NUMBER}') THEN TRY_CAST(doc->>'{key}' AS DOUBLE) END"


def _json_integer_sql(key: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN {_json_double_sql(key)} % 1 = 0 THEN TRY_CAST(doc->>'{key}' AS {sql_type}) END"


def _first_invalid_field_sql(columns: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN (doc->>'{key}') <> '' AND {name} IS NULL THEN '{key}'"
        for key, name in columns.items()
    )
    return f"CASE {cases} END"


_EVENT_NUMERIC_FIELDS = {
    "itemInSession": "item_in_session",
    "length": "length",
    "registration": "registration",
    "sessionId": "session_id",
    "status": "status",
    "ts": "ts",
    "userId": "user_id",
}

_PARSED_LINES = f"""(
    SELECT *, {_first_invalid_field_sql(_EVENT_NUMERIC_FIELDS)} AS bad_field
    FROM (
        SELECT source_file, line_no, line, doc, doc->>'artist' AS artist, doc->>'auth' AS auth,
            doc->>'firstName' AS first_name, doc->>'gender' AS gender,
            {_json_integer_sql("itemInSession", "INT")} AS item_in_session, doc->>'lastName' AS last_name,
            {_json_double_sql("length")} AS length, doc->>'level' AS level, doc->>'location' AS location,
            doc->>'method' AS method, doc->>'page' AS page, {_json_integer_sql("registration")} AS registration,
            {_json_integer_sql("sessionId")} AS session_id, doc->>'song' AS song, {_json_integer_sql("status", "INT")} AS status,
            CASE WHEN {_json_integer_sql("ts")} BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms({_json_integer_sql("ts")}) END AS ts,
            doc->>'userAgent' AS user_agent, {_json_integer_sql("userId")} AS user_id
        FROM {_json_objects_sql("log_json_lines", "line")}
    )
)"""

STAGE_LOG_JSON = f"""
SELECT * EXCLUDE (line, doc, bad_field) FROM {_PARSED_LINES} WHERE doc IS NOT NULL AND bad_field IS NULL
"""

STAGE_LOG_REJECTS = rf"""
SELECT source_file, line_no, line,
    CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank' WHEN doc IS NULL THEN 'not_object' ELSE 'bad_value' END
        AS reason,
    bad_field
FROM {_PARSED_LINES} WHERE doc IS NULL OR bad_field IS NOT NULL
"""

_SONG_NUMERIC_FIELDS = {
    key: key
    for key in ("num_songs", "artist_latitude", "artist_longitude", "duration", "year")
}

STAGE_SONG_JSON = f"""
SELECT * EXCLUDE (doc) FROM (
    SELECT source_file, doc, {_json_integer_sql("num_songs", "INT")} AS num_songs, left(doc->>'artist_id', 256) AS artist_id,
        {_json_double_sql("artist_latitude")} AS artist_latitude, {_json_double_sql("artist_longitude")} AS artist_longitude,
        left(doc->>'artist_location', 256) AS artist_location, left(doc->>'artist_name', 256) AS artist_name,
        left(doc->>'song_id', 256) AS song_id, left(doc->>'title', 256) AS title, {_json_double_sql("duration")} AS duration,
        {_json_integer_sql("year", "INT")} AS year
    FROM {_json_objects_sql("song_json_docs", "body")} WHERE ends_with(source_file, '.json')
) WHERE doc IS NOT NULL AND {_first_invalid_field_sql(_SONG_NUMERIC_FIELDS)} IS NULL
"""

LANDING_FILE_INVENTORY = " UNION ALL ".join(
    f"""
    SELECT '{pattern}' AS pattern, count(DISTINCT source_file) AS file_count, count(*) AS record_count,
        coalesce(sum(strlen({text_col})), 0)::BIGINT AS byte_count
    FROM {table} WHERE regexp_full_match(source_file, '{regex}', 's')
    """
    for pattern, regex, table, text_col in (
        (
            "song_data/*/*/*/*.json",
            "song_data/[^/]*/[^/]*/[^/]*/[^/]*[.]json",
            "song_json_docs",
            "body",
        ),
        ("song_data/**.json", "song_data/.*[.]json", "song_json_docs", "body"),
        ("log_data/**.json", "log_data/.*[.]json", "log_json_lines", "line"),
        ("event_data/*", "event_data/[^/]*", "event_csv_lines", "line"),
        ("crypto_data/*.csv", "crypto_data/[^/]*[.]csv", "price_csv_lines", "line"),
    )
)

LOG_SCHEMA_DISCOVERY = f"""
SELECT entry.key AS field_name,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type) END AS json_type,
    count(*) AS line_count, count(DISTINCT source_file) AS file_count, min(source_file) AS first_file
FROM {_json_objects_sql("log_json_lines", "line")} lines, json_each(lines.doc) entry
GROUP BY ALL
"""

MUSIC_FEEDS_COMPACT = """
SELECT 'listen_log' AS feed, count(DISTINCT source_file) AS file_count, count(*) AS row_count FROM listen_log
UNION ALL SELECT 'song_catalog', count(DISTINCT source_file), count(*) FROM song_catalog
"""
