"""Table definitions and transformations shared by the star schema variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starloom.functions.numbers import floor_to
from starloom.functions.times import (
    SECOND_MS,
    WeekdayFormat,
    calendar_parts,
    from_epoch_millis,
)
from starloom.plans.plays import numeric_user_id
from starloom.sources.json_fields import fields_to_ddl
from starloom.sources.music import EVENT_FIELDS, LISTEN_LOG, SONG_CATALOG, SONG_FIELDS
from starloom.storage.tables import Table

PROFILE_FIELDS = ("first_name", "last_name", "gender")
PROFILE_COLUMNS = "first_name string, last_name string, gender string, level string"
CALENDAR_COLUMNS = "hour int, day int, week int, month int, year int"
PLAY_DETAILS = ("ts", "user_id", "level", "session_id", "location", "user_agent")
PLAY_DETAIL_COLUMNS = "level string, song_id string, artist_id string, session_id bigint, location string, user_agent string"

STAGING_EVENTS = Table("staging_events", fields_to_ddl(EVENT_FIELDS))
STAGING_SONGS = Table("staging_songs", fields_to_ddl(SONG_FIELDS))

# Rejected rows keep all their columns. Rows rejected after staging no longer have their source file.
REJECTED_PLAYS = Table(
    "rejected_plays", f"{LISTEN_LOG.columns}, missing_columns string"
)
REJECTED_SONGS = Table(
    "rejected_songs", f"{SONG_CATALOG.columns}, missing_columns string"
)
REJECTED_STAGED_PLAYS = Table(
    "rejected_plays", f"{STAGING_EVENTS.columns}, missing_columns string"
)
REJECTED_STAGED_SONGS = Table(
    "rejected_songs", f"{STAGING_SONGS.columns}, missing_columns string"
)

USERS = Table("users", f"user_id bigint, {PROFILE_COLUMNS}")
SONGS = Table(
    "songs", "song_id string, title string, artist_id string, year int, duration double"
)
ARTISTS = Table(
    "artists",
    "artist_id string, name string, location string, latitude double, longitude double",
)
TIME = Table("time", f"start_time timestamp_ntz, {CALENDAR_COLUMNS}, weekday int")


def select_song_columns(catalog_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the song dimension columns and any extra columns from the catalog."""
    return catalog_df.select(
        "song_id", "title", "artist_id", "year", "duration", *extra_cols
    )


def select_artist_columns(catalog_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the catalog's artist columns, aliased to match the dimension schema, and any extra columns."""
    alias_exprs = (
        f"artist_{name} AS {name}"
        for name in ("name", "location", "latitude", "longitude")
    )
    return catalog_df.selectExpr("artist_id", *alias_exprs, *extra_cols)


def get_distinct_songs(catalog_df: DataFrame) -> DataFrame:
    """Return distinct song records with a non-null ID. A song may have multiple versions."""
    return select_song_columns(catalog_df).filter("song_id IS NOT NULL").distinct()


def get_distinct_artists(catalog_df: DataFrame) -> DataFrame:
    """Return distinct artist records with a non-null ID. An artist may have multiple versions."""
    return select_artist_columns(catalog_df).filter("artist_id IS NOT NULL").distinct()


def get_distinct_users(events_df: DataFrame) -> DataFrame:
    """Return distinct user profiles with a numeric ID. A user with both free and paid events has two rows."""
    return (
        events_df.select(numeric_user_id().alias("user_id"), *PROFILE_FIELDS, "level")
        .filter("user_id IS NOT NULL")
        .distinct()
    )


def get_distinct_times(events_df: DataFrame) -> DataFrame:
    """Return distinct non-null event timestamps as ``start_time``, with millisecond precision."""
    return (
        events_df.select("ts")
        .filter("ts IS NOT NULL")
        .distinct()
        .select(from_epoch_millis("ts").alias("start_time"))
    )


def with_start_second(events_df: DataFrame) -> DataFrame:
    """Add ``start_time``, the event timestamp truncated to the second."""
    return events_df.withColumn(
        "start_time", from_epoch_millis(floor_to("ts", SECOND_MS))
    )


def build_time_dim(
    times_df: DataFrame, weekday_format: WeekdayFormat, time_col: str = "start_time"
) -> DataFrame:
    """Build the time dimension from a timestamp column and its calendar attributes."""
    return times_df.select(
        time_col,
        *calendar_parts(time_col),
        weekday_format.of(time_col).alias("weekday"),
    )


def build_user_records(plays_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build one user record per play for ``fold_users``, using the ``order`` columns as the sort key."""
    sort_key = struct(*order)
    return plays_df.select(
        "user_id",
        *PROFILE_FIELDS,
        "level",
        sort_key.alias("first_place"),
        sort_key.alias("last_place"),
    )


def fold_users(sightings: DataFrame) -> DataFrame:
    """Aggregate to one row per user, keeping the earliest names and gender and the latest level.

    The output can be fed back in as input, so batches can be merged idempotently and in any order.
    """
    first_last_df = sightings.groupBy("user_id").agg(
        F.min(struct("first_place.*", *PROFILE_FIELDS)).alias("first"),
        F.max(struct("last_place.*", "level")).alias("last"),
    )
    return first_last_df.select(
        "user_id",
        *(f"first.{name}" for name in PROFILE_FIELDS),
        "last.level",
        col("first").dropFields(*PROFILE_FIELDS).alias("first_place"),
        col("last").dropFields("level").alias("last_place"),
    )
