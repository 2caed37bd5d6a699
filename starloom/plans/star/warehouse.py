"""Warehouse star schema: rebuilt from two staging tables, deduplicated on whole rows, and queried with SQL."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, count

from starloom.functions.times import WeekdayFormat, from_epoch_millis
from starloom.operators.checks import row_counts
from starloom.operators.constraints import truncate_to_widths
from starloom.operators.numbering import next_id, with_dense_ids
from starloom.operators.ranking import preview_tables
from starloom.plans.plays import split_plays
from starloom.plans.star import model
from starloom.plans.star.matching import PLAY_KEY, MatchRule, match_catalog
from starloom.plans.star.model import (
    ARTISTS,
    REJECTED_STAGED_PLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from starloom.sources.music import SONG_CATALOG, SONG_TEXT_WIDTHS, UNNUMBERED_LISTEN_LOG
from starloom.steps import run_concurrently
from starloom.storage.catalog import Catalog
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.tables import LoadMode, Table, Warehouse

SONGPLAY = Table(
    "songplay",
    f"songplay_id bigint, start_time timestamp_ntz, user_id bigint, {model.PLAY_DETAIL_COLUMNS}",
)
STAR_TABLES = (SONGPLAY, USERS, SONGS, ARTISTS, TIME)
TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)
# The bucketing column of each dimension.
DISTRIBUTION_KEYS = {
    USERS: "user_id",
    SONGS: "artist_id",
    ARTISTS: "artist_id",
    TIME: "start_time",
}

SESSION_PLAYS_QUERY = "SELECT songplay_id, user_id, song_id, artist_id, location FROM songplay WHERE session_id = :session"
USER_PROFILES_QUERY = (
    "SELECT user_id, first_name, last_name, gender FROM users WHERE user_id = :user"
)


def build_songplay_fact(
    events: DataFrame, catalog: DataFrame, first_id: int = 0
) -> DataFrame:
    """Return the distinct plays that match the catalog on title and artist, with consecutive surrogate keys."""
    plays = split_plays(events).passing.select(*model.PLAY_DETAILS, *PLAY_KEY)
    # Deduplicate the catalog first so the join doesn't fan out into rows that would be dropped anyway.
    songs = catalog.select("title", "artist_name", "song_id", "artist_id").distinct()
    distinct_plays = (
        match_catalog(plays, songs, MatchRule.TITLE_ARTIST, keep_unmatched=False)
        .drop(*PLAY_KEY)
        .distinct()
    )
    return with_dense_ids(distinct_plays, "songplay_id", first_id).withColumn(
        "start_time", from_epoch_millis("ts")
    )


class StarWarehouse:
    """The seven warehouse tables, also registered in the Spark catalog under ``schema``."""

    def __init__(
        self, spark: SparkSession, target: str | None = None, schema: str | None = None
    ):
        self.spark = spark
        self.tables = Warehouse(spark, target)
        self.catalog = Catalog(self.tables, schema)

    def create(self) -> None:
        """Create any missing tables, preserving the data in existing ones."""
        self.catalog.create(TABLES)

    def reset(self) -> None:
        """Drop all tables and recreate them empty."""
        self.catalog.drop(TABLES)
        self.create()

    def read_log(self, source: str) -> DataFrame:
        """Read the event log from ``source``, quarantining malformed records."""
        return UNNUMBERED_LISTEN_LOG.into(self.tables).read(self.spark, source)

    def read_catalog(self, source: str) -> DataFrame:
        """Read the song catalog, quarantining malformed records and truncating strings to the staging column widths."""
        return truncate_to_widths(
            SONG_CATALOG.into(self.tables).read(self.spark, source), SONG_TEXT_WIDTHS
        )

    def stage(self, source: str) -> None:
        """Overwrite both staging tables from ``source``."""
        self.tables.overwrite_all(
            {
                STAGING_EVENTS: self.read_log(source),
                STAGING_SONGS: self.read_catalog(source),
            }
        )

    def fill(self, events: DataFrame, catalog: DataFrame) -> None:
        """Rebuild the star schema. The users and time dimensions are built from all events, not just plays."""
        event_stats = events.agg(count("*"), approx_count_distinct("user_id"))
        (event_count, user_count), song_count = run_concurrently(
            self.spark, event_stats.first, catalog.count
        )
        run_concurrently(
            self.spark,
            partial(self.fill_songplay, events, catalog),
            partial(
                self.fill_dimension, USERS, model.get_distinct_users(events), user_count
            ),
            partial(
                self.fill_dimension,
                SONGS,
                model.get_distinct_songs(catalog),
                song_count,
            ),
            partial(
                self.fill_dimension,
                ARTISTS,
                model.get_distinct_artists(catalog),
                song_count,
            ),
            partial(
                self.fill_dimension,
                TIME,
                model.build_time_dim(
                    model.get_distinct_times(events), WeekdayFormat.SUNDAY_ZERO
                ),
                event_count,
            ),
            partial(
                self.tables.overwrite,
                REJECTED_STAGED_PLAYS,
                split_plays(events).offending,
            ),
        )

    def fill_dimension(
        self, table: Table, rows: DataFrame, expected_row_count: int
    ) -> None:
        """Overwrite one dimension table, bucketed by its distribution key."""
        self.catalog.overwrite_distributed(
            table, rows, DISTRIBUTION_KEYS[table], expected_row_count
        )

    def fill_songplay(
        self, events: DataFrame, catalog: DataFrame, mode: LoadMode = LoadMode.TRUNCATE
    ) -> None:
        """Rebuild only the fact table, or append to it and continue its ID sequence."""
        first_id = (
            next_id([self.tables.read_or_empty(SONGPLAY)], "songplay_id")
            if mode is LoadMode.APPEND
            else 0
        )
        with short_lived_scratch(self.spark):
            self.tables.load(
                SONGPLAY, build_songplay_fact(events, catalog, first_id), mode
            )

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run SQL over the stored tables, with ``:name`` markers bound to ``parameters``."""
        return self.tables.sql(filter(self.tables.exists, TABLES), query, **parameters)


def _rebuild_warehouse(
    spark: SparkSession, source: str, target: str | None
) -> StarWarehouse:
    warehouse = StarWarehouse(spark, target)
    warehouse.reset()
    warehouse.stage(source)
    warehouse.fill(
        warehouse.tables.read(STAGING_EVENTS), warehouse.tables.read(STAGING_SONGS)
    )
    return warehouse


def star_warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the log and catalog, rebuild the star schema, and return its plays. Unmatched plays are dropped."""
    return _rebuild_warehouse(spark, source, target).tables.read(SONGPLAY)


def warehouse_reset(spark: SparkSession, target: str) -> DataFrame:
    """Drop the seven warehouse tables and their data, recreate them empty, and return their row counts."""
    warehouse = StarWarehouse(spark, target)
    warehouse.reset()
    return row_counts({table.name: warehouse.tables.read(table) for table in TABLES})


def star_table_previews(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    rows: int = 5,
) -> DataFrame:
    """Preview the first rows of each star schema table to spot-check a load.

    If ``source`` is given, the star schema is rebuilt first.
    """
    tables = (
        _rebuild_warehouse(spark, source, target).tables
        if source
        else Warehouse(spark, target)
    )
    return preview_tables(
        {table.name: tables.read(table) for table in STAR_TABLES}, rows
    )


def warehouse_query(spark: SparkSession, target: str, query: str) -> DataFrame:
    """Run a SQL query against the staging and star schema tables that exist in ``target``."""
    return StarWarehouse(spark, target).sql(query)


def warehouse_session_plays(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    *,
    session_id: int,
) -> DataFrame:
    """Query the warehouse for the plays of one session.

    If ``source`` is given, the ``songplay`` table is rebuilt first.
    """
    warehouse = StarWarehouse(spark, target)
    if source:
        warehouse.fill_songplay(
            warehouse.read_log(source), warehouse.read_catalog(source)
        )
    return warehouse.sql(SESSION_PLAYS_QUERY, session=session_id)


def warehouse_user_profiles(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    *,
    user_id: int,
) -> DataFrame:
    """Query the warehouse for one user, returning one row per stored profile.

    If ``source`` is given, the ``users`` table is rebuilt first.
    """
    warehouse = StarWarehouse(spark, target)
    if source:
        users = materialize(model.get_distinct_users(warehouse.read_log(source)))
        warehouse.fill_dimension(USERS, users, users.count())
    return warehouse.sql(USER_PROFILES_QUERY, user=user_id)
