"""Data lake star schema: partitioned Parquet tables overwritten on each run, with plays matched on title only."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    lit,
    nullif,
    try_multiply,
    year,
)

from starloom.functions.numbers import floor_div
from starloom.functions.times import (
    SECOND_MS,
    WeekdayFormat,
    calendar_parts,
    from_epoch_millis,
    utc_date,
)
from starloom.moments import TimeLike, add_months, to_millis
from starloom.operators.numbering import with_unique_ids
from starloom.plans.plays import is_play, filter_timestamped_plays
from starloom.plans.star import model
from starloom.plans.star.matching import MatchRule, match_catalog
from starloom.plans.star.model import ARTISTS
from starloom.sources.music import (
    ARRIVAL_ORDER,
    LISTEN_LOG,
    SONG_CATALOG,
    UNNUMBERED_LISTEN_LOG,
)
from starloom.steps import run_concurrently
from starloom.storage.tables import Table, Warehouse

SONG_FILES = "song_data/*/*/*/*.json"

_MONTH_PARTITION_COLUMNS = ("year", "month")

# Partitioning by artist would create many small files. Sorting lets readers skip other artists' row groups instead.
SONGS = replace(model.SONGS, partition_by=("year",), sort_by=("artist_id",))
SONGS_IN_ARTIST_FOLDERS = replace(model.SONGS, partition_by=("year", "artist_id"))
USERS = Table("users", f"user_id string, {model.PROFILE_COLUMNS}")
TIME = Table(
    "time",
    f"start_time bigint, {model.CALENDAR_COLUMNS}, weekday string",
    _MONTH_PARTITION_COLUMNS,
)
SONGPLAYS = Table(
    "songplays",
    f"songplay_id bigint, start_time bigint, user_id string, {model.PLAY_DETAIL_COLUMNS}, year int, month int",
    _MONTH_PARTITION_COLUMNS,
)
PLAYS = Table(
    "plays",
    "ts bigint, user_id string, level string, session_id bigint, artist string, song string, length double, "
    "year int, month int",
    _MONTH_PARTITION_COLUMNS,
)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year": year(utc_date("ts")), "month": F.month(utc_date("ts"))}
    )


class Lake:
    """Manages the data lake tables. The fact table and time dimension join on ``start_time``, in epoch seconds."""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        artist_folders: bool = False,
    ):
        self.spark = spark
        self.tables = Warehouse(spark, target)
        self.songs = SONGS_IN_ARTIST_FOLDERS if artist_folders else SONGS

    def load_catalog(self, source: str) -> None:
        """Overwrite songs and artists. An empty artist id becomes null, as it would in a partition column."""
        catalog = SONG_CATALOG.into(self.tables).read(self.spark, source, SONG_FILES)
        catalog = catalog.withColumn("artist_id", nullif("artist_id", lit("")))
        songs = model.select_song_columns(catalog)
        artists = model.select_artist_columns(catalog)
        self.tables.overwrite_all(
            {self.songs: songs.distinct(), ARTISTS: artists.distinct()}
        )

    def load_users_and_time(self, plays: DataFrame) -> None:
        """Overwrite the users and time dimensions, which are derived from the log."""
        seconds = (
            plays.filter("ts IS NOT NULL")
            .select(floor_div("ts", SECOND_MS).alias("start_time"))
            .distinct()
        )
        times = seconds.withColumn(
            "moment", from_epoch_millis(try_multiply("start_time", lit(SECOND_MS)))
        )
        time_df = times.select(
            "start_time",
            *calendar_parts("moment"),
            WeekdayFormat.NAME.of("moment").alias("weekday"),
        )
        self.tables.overwrite_all(
            {USERS: USERS.by_name(plays).distinct(), TIME: time_df}
        )

    def load_songplays(self, plays: DataFrame) -> None:
        """Overwrite the fact table by joining plays to the stored songs. All rows of a play share one ``songplay_id``."""
        projected = plays.select(*ARRIVAL_ORDER, *model.PLAY_DETAILS, "song")
        # The join may shuffle, so sort the rows to ensure that a recomputed task assigns the same ids.
        with_ids = with_unique_ids(
            projected.sortWithinPartitions("line_no", "source_file"), "songplay_id"
        ).drop(*ARRIVAL_ORDER)
        matched = match_catalog(
            with_ids,
            self.tables.read(self.songs),
            MatchRule.TITLE,
            keep_unmatched=False,
        )
        self.tables.overwrite(
            SONGPLAYS,
            _with_month(matched).withColumn("start_time", floor_div("ts", SECOND_MS)),
        )

    def load_plays(self, log: DataFrame) -> None:
        """Overwrite the plays table with all timestamped plays, whether or not they match a song."""
        self.tables.overwrite(PLAYS, _with_month(filter_timestamped_plays(log)))

    def reload_month(self, log: DataFrame, month: TimeLike) -> None:
        """Overwrite only the partition for ``month`` with that month's plays from ``log``."""
        start = add_months(month, 0)
        end = add_months(month, 1)
        plays = filter_timestamped_plays(log).filter(
            col("ts").between(to_millis(start), to_millis(end) - 1)
        )
        self.tables.overwrite_partition(
            PLAYS, plays.hint("rebalance"), year=start.year, month=start.month
        )

    def daily_plays(self) -> DataFrame:
        """Count the stored plays and distinct sessions per day."""
        by_day = self.tables.read(PLAYS).groupBy(
            "year", "month", dayofmonth(utc_date("ts")).alias("day")
        )
        return by_day.agg(
            count("*").alias("plays"), count_distinct("session_id").alias("sessions")
        )


def lake_catalog_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    artist_folders: bool = False,
) -> DataFrame:
    """Load the song catalog into the lake's songs and artists tables, and return the stored songs."""
    lake = Lake(spark, target, artist_folders)
    lake.load_catalog(source)
    return lake.tables.read(lake.songs)


def star_lake_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    artist_folders: bool = False,
) -> DataFrame:
    """Overwrite all five star schema tables and return the fact table, one row per play and song matched on title."""
    lake = Lake(spark, target, artist_folders)
    plays = LISTEN_LOG.into(lake.tables).read(spark, source).filter(is_play())

    def load_songs_then_plays() -> None:
        lake.load_catalog(source)
        lake.load_songplays(plays)

    run_concurrently(
        spark, load_songs_then_plays, lambda: lake.load_users_and_time(plays)
    )
    return lake.tables.read(SONGPLAYS)


def lake_plays_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    month: TimeLike | None = None,
) -> DataFrame:
    """Overwrite the lake's table of timestamped plays, or only its ``month`` partition, and return daily counts."""
    lake = Lake(spark, target)
    log = UNNUMBERED_LISTEN_LOG.into(lake.tables).read(spark, source)
    if month:
        lake.reload_month(log, month)
    else:
        lake.load_plays(log)
    return lake.daily_plays()
