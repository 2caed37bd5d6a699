"""Shared predicates and filters for song plays and users in the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from starloom.functions.numbers import parse_digits
from starloom.operators.constraints import ValidationSplit, split_required

# Values of the page column for a song play and for the two steps of a subscription upgrade.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"


def is_play() -> Column:
    """Return a predicate that matches song play events."""
    return col("page") == PLAY_PAGE


def has_song_and_artist() -> Column:
    """Return a predicate that matches events with a non-null song and artist."""
    return expr("artist IS NOT NULL AND song IS NOT NULL")


def has_user() -> Column:
    """Return a predicate that matches events from logged-in users. Reports compare user IDs as strings."""
    return col("user_id") != ""


def user_id_or_null() -> Column:
    """Return the user ID as a string, or null for logged-out events."""
    return when(has_user(), col("user_id"))


def numeric_user_id() -> Column:
    """Return the user ID as the star schema's numeric key, or null unless it is all digits."""
    return parse_digits("user_id")


def filter_timestamped_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-null timestamp."""
    return events.filter(is_play() & isnotnull("ts"))


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return events with a user ID and a timestamp, regardless of page."""
    return events.filter(has_user() & isnotnull("ts"))


def filter_user_plays(events: DataFrame) -> DataFrame:
    """Return plays with a user ID and a timestamp."""
    return filter_user_events(events).filter(is_play())


def split_plays(events: DataFrame, *extra_required_cols: str) -> ValidationSplit:
    """Split plays for a star schema load into valid rows, with a numeric ``user_id``, and unmodified invalid rows."""
    valid_df, invalid_df = split_required(
        events.filter(is_play()), "ts", *extra_required_cols, user_id=numeric_user_id()
    )
    return ValidationSplit(
        valid_df.withColumn("user_id", col("user_id").try_cast("bigint")), invalid_df
    )
