"""The music app's feeds: event logs, the song catalogue and daily CSV exports."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws

from starloom.functions.text import csv_quote
from starloom.sources.feed import Feed
from starloom.sources.json_fields import Field, fields_to_ddl, extract_fields
from starloom.sources.raw_files import RawFiles

# Sort key that orders lines by arrival.
ARRIVAL_ORDER = ("source_file", "line_no")
ARRIVAL_COLUMNS = "source_file string, line_no bigint"

# Event log fields, with types matching the source JSON.
EVENT_FIELDS = (
    Field("artist", "artist"),
    Field("auth", "auth"),
    Field("firstName", "first_name"),
    Field("gender", "gender"),
    Field("itemInSession", "item_in_session", "int"),
    Field("lastName", "last_name"),
    Field("length", "length", "double"),
    Field("level", "level"),
    Field("location", "location"),
    Field("method", "method"),
    Field("page", "page"),
    Field("registration", "registration", "double"),
    Field("sessionId", "session_id", "bigint"),
    Field("song", "song"),
    Field("status", "status", "int"),
    Field("ts", "ts", "bigint"),
    Field("userAgent", "user_agent"),
    Field("userId", "user_id"),
)

# CSV export columns, in order: the event log fields excluding the user agent.
EXPORT_FIELDS = tuple(
    field.column for field in EVENT_FIELDS if field.column != "user_agent"
)

# Fields of a song catalogue document.
SONG_FIELDS = (
    Field("num_songs", "num_songs", "int"),
    Field("artist_id", "artist_id"),
    Field("artist_latitude", "artist_latitude", "double"),
    Field("artist_longitude", "artist_longitude", "double"),
    Field("artist_location", "artist_location"),
    Field("artist_name", "artist_name"),
    Field("song_id", "song_id"),
    Field("title", "title"),
    Field("duration", "duration", "double"),
    Field("year", "year", "int"),
)

# Maximum lengths of the catalogue's string columns in staging.
SONG_TEXT_WIDTHS = {
    field.column: 256 for field in SONG_FIELDS if field.kind == "string"
}


def _json_files(folder: str, fields: Sequence[Field], **options: str) -> RawFiles:
    """Define a leniently parsed JSON source: invalid values become null and the rest of the document is kept."""

    def parse(df: DataFrame) -> DataFrame:
        return extract_fields(df, "document", fields, lenient=True)

    return RawFiles(
        folder, "*.json", "text", "document string", options, parse, text="document"
    )


def _as_export_lines(records: DataFrame) -> DataFrame:
    """Serialize each CSV record to one ``line``. Only the CSV reader can find the end of a multiline record."""
    csv_line = concat_ws(",", *map(csv_quote, EXPORT_FIELDS))
    return records.withColumn("line", coalesce("_malformed", csv_line)).drop(
        "_malformed", *EXPORT_FIELDS
    )


LOG_JSON_LINES = Feed(
    "log_json_lines",
    f"{ARRIVAL_COLUMNS}, line string",
    RawFiles("log_data", "*.json", "text", "line string", numbered=True),
)

LISTEN_LOG = Feed(
    "listen_log",
    f"{ARRIVAL_COLUMNS}, {fields_to_ddl(EVENT_FIELDS)}",
    replace(_json_files("log_data", EVENT_FIELDS), numbered=True),
)

# The same events without line numbers, so raw files are read in a single pass with no intermediate materialization.
UNNUMBERED_LISTEN_LOG = Feed(
    LISTEN_LOG.name,
    f"source_file string, {fields_to_ddl(EVENT_FIELDS)}",
    replace(LISTEN_LOG.raw, numbered=False),
)

SONG_JSON_DOCS = Feed(
    "song_json_docs",
    "source_file string, body string",
    RawFiles("song_data", "*", "text", "body string", {"wholetext": "true"}),
)

SONG_CATALOG = Feed(
    "song_catalog",
    f"source_file string, {fields_to_ddl(SONG_FIELDS)}",
    _json_files("song_data", SONG_FIELDS, wholetext="true"),
)

EVENT_CSV_LINES = Feed(
    "event_csv_lines",
    f"{ARRIVAL_COLUMNS}, line string",
    RawFiles(
        "event_data",
        "*",
        "csv",
        ", ".join(f"{name} string" for name in (*EXPORT_FIELDS, "_malformed")),
        {"multiLine": "true", "escape": '"', "columnNameOfCorruptRecord": "_malformed"},
        parse=_as_export_lines,
        numbered=True,
    ),
)
