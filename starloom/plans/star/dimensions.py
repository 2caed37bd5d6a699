"""Standalone dimension loads for the star schema, each with its own strategy for duplicate keys."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, isnull, lit

from starloom.functions.numbers import floor_div
from starloom.functions.times import (
    SECOND_MS,
    WeekdayFormat,
    calendar_parts,
    from_epoch_millis,
)
from starloom.operators.constraints import split_required
from starloom.operators.joins import colocated_join
from starloom.operators.survivors import new_rows_to_insert
from starloom.operators.timeline import Timeline
from starloom.plans.plays import (
    is_play,
    split_plays,
    filter_user_events,
    numeric_user_id,
)
from starloom.plans.star import model
from starloom.plans.star.model import ARTISTS, REJECTED_SONGS, SONGS, USERS
from starloom.plans.star.upsert import USERS_WITH_LINEAGE
from starloom.sources.music import (
    ARRIVAL_ORDER,
    LISTEN_LOG,
    SONG_CATALOG,
    UNNUMBERED_LISTEN_LOG,
)
from starloom.steps import run_concurrently
from starloom.storage.catalog import Catalog
from starloom.storage.keyed import KeyedTable
from starloom.storage.tables import LoadMode, Table, Warehouse

SCOPED_USERS = Table("users_by_scope", f"scope string, {USERS.columns}")
EVENT_TIMES = Table(
    "event_times",
    f"start_time timestamp_ntz, start_second bigint, {model.CALENDAR_COLUMNS}, "
    "weekday_mon0 int, weekday_sun0 int, weekday_name string",
)
LEVEL_HISTORY = Table(
    "user_level_history",
    "user_id string, version int, level string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
)


def _file_batches(df: DataFrame, batch_starts: Sequence[str]) -> Iterator[DataFrame]:
    """Yield batches in ``source_file`` order, starting a new batch at each file name in ``batch_starts``."""
    for start, end in pairwise(["", *sorted(batch_starts), None]):
        batch = df.filter(col("source_file") >= start)
        yield batch if end is None else batch.filter(col("source_file") < end)


def users_upsert_latest_level(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_starts: Sequence[str] = (),
) -> DataFrame:
    """Upsert users from each batch of plays: insert new users and update only ``level`` for existing ones.

    A user's first and last records are determined by arrival order, not event time.
    """
    warehouse = Warehouse(spark, target)
    users = KeyedTable(warehouse, USERS_WITH_LINEAGE, ("user_id",), model.fold_users)
    for plays in _file_batches(
        split_plays(LISTEN_LOG.into(warehouse).read(spark, source)).passing,
        batch_starts,
    ):
        users.merge(model.build_user_records(plays, ARRIVAL_ORDER))
    return USERS.by_name(users.read())


def artists_insert_first_wins(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_starts: Sequence[str] = (),
) -> DataFrame:
    """Insert new artists in batches, keeping the first row for each ``artist_id`` and never updating it."""
    warehouse = Warehouse(spark, target)
    valid_songs, rejected_songs = split_required(
        SONG_CATALOG.into(warehouse).read(spark, source), "artist_id"
    )

    def insert_if_absent(table: Table, df: DataFrame, key: str) -> None:
        warehouse.append(
            table,
            new_rows_to_insert(
                df, warehouse.read_or_empty(table), [key], ["source_file"]
            ),
        )

    def insert_artists() -> None:
        for batch in _file_batches(valid_songs, batch_starts):
            insert_if_absent(
                ARTISTS, model.select_artist_columns(batch, "source_file"), "artist_id"
            )

    run_concurrently(
        spark,
        insert_artists,
        lambda: insert_if_absent(REJECTED_SONGS, rejected_songs, "source_file"),
    )
    return warehouse.read(ARTISTS)


def artists_distinct_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mode: str = LoadMode.APPEND,
) -> DataFrame:
    """Load all distinct artist rows, adding to the existing rows (``append``) or replacing them (``truncate``)."""
    warehouse = Warehouse(spark, target)
    warehouse.load(
        ARTISTS,
        model.get_distinct_artists(SONG_CATALOG.into(warehouse).read(spark, source)),
        mode,
    )
    return warehouse.read(ARTISTS)


def users_distinct_dim(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each distinct user profile with scope ``all_pages``, and also with scope ``plays`` if it has a play."""
    warehouse = Warehouse(spark, target)
    profiles = (
        UNNUMBERED_LISTEN_LOG.into(warehouse)
        .read(spark, source)
        .groupBy(numeric_user_id().alias("user_id"), *model.PROFILE_FIELDS, "level")
        .agg(bool_or(is_play()).alias("has_played"))
        .filter("user_id IS NOT NULL")
    )
    scopes = expr(
        "explode(if(has_played, array('all_pages', 'plays'), array('all_pages')))"
    )
    return warehouse.refresh(SCOPED_USERS, profiles.withColumn("scope", scopes))


def time_dim(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the time dimension from distinct event timestamps, with all three weekday formats the star schemas use."""
    warehouse = Warehouse(spark, target)
    times = (
        UNNUMBERED_LISTEN_LOG.into(warehouse)
        .read(spark, source)
        .select("ts")
        .filter("ts IS NOT NULL")
        .distinct()
    )
    time_df = times.withColumn("start_time", from_epoch_millis("ts")).select(
        "start_time",
        floor_div("ts", SECOND_MS).alias("start_second"),
        *calendar_parts("start_time"),
        *(
            weekday.of("start_time").alias(f"weekday_{weekday.value}")
            for weekday in WeekdayFormat
        ),
    )
    return warehouse.refresh(EVENT_TIMES, time_df)


def songs_artists_colocated(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write songs and artists identically bucketed by ``artist_id``, and return the songs joined to their artists."""
    table_catalog = Catalog(Warehouse(spark, target))
    song_catalog = SONG_CATALOG.into(table_catalog.warehouse).read(spark, source)
    song_count = song_catalog.count()
    run_concurrently(
        spark,
        lambda: table_catalog.overwrite_distributed(
            SONGS, model.get_distinct_songs(song_catalog), "artist_id", song_count
        ),
        lambda: table_catalog.overwrite_distributed(
            ARTISTS, model.get_distinct_artists(song_catalog), "artist_id", song_count
        ),
    )
    joined = colocated_join(
        table_catalog.read(SONGS), table_catalog.read(ARTISTS), ["artist_id"]
    )
    return joined.select("song_id", "title", "year", "duration", *ARTISTS.schema.names)


def user_level_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of subscription levels by event time. The users table keeps only the latest level."""
    warehouse = Warehouse(spark, target)
    order_by = ["ts", *ARRIVAL_ORDER]
    log = LISTEN_LOG.into(warehouse).read(spark, source)
    events = (
        filter_user_events(log)
        .filter("level IS NOT NULL")
        .select("user_id", "level", *order_by)
    )
    periods = (
        Timeline.linked(events, ["user_id"], order_by)
        .changes_of("level")
        .with_running_sum("version", lit(1))
        .with_next("after", "ts")
        .frame()
    )
    validity_columns = {
        "valid_from": from_epoch_millis("ts"),
        "valid_to": from_epoch_millis("after.ts"),
        "is_current": isnull("after"),
    }
    return warehouse.refresh(LEVEL_HISTORY, periods.withColumns(validity_columns))
