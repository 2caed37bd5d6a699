"""Streaming jobs that load the star schema's songplays fact table and users dimension from the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from starloom.functions.times import from_epoch_millis, utc_date
from starloom.operators.survivors import first_per_key
from starloom.plans.plays import split_plays
from starloom.plans.star import model
from starloom.plans.star.matching import CATALOG_KEY, PLAY_KEY, look_up_songs
from starloom.sources.music import (
    ARRIVAL_ORDER,
    ARRIVAL_COLUMNS,
    LISTEN_LOG,
    SONG_CATALOG,
)
from starloom.steps import run_concurrently
from starloom.storage.keyed import KeyedTable
from starloom.storage.merging import MergeTable
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Warehouse
from starloom.streaming.history import HistoryStore, history_table
from starloom.streaming.runner import run_file_stream

SONGPLAYS = history_table(
    "songplays",
    "session_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, artist_id string, "
    f"location string, user_agent string, {ARRIVAL_COLUMNS}",
)
REJECTED_PLAYS = Table(
    "rejected_plays", f"{model.REJECTED_PLAYS.columns}, batch_id bigint", ("batch_id",)
)

_EVENT_KEY = ["start_time", "session_id"]
_EVENT_POSITION_TYPE = f"struct<ts bigint, {ARRIVAL_COLUMNS}>"
USERS = Table(
    "users",
    f"{model.USERS.columns}, first_place {_EVENT_POSITION_TYPE}, last_place {_EVENT_POSITION_TYPE}",
)


def song_lookup(catalog: DataFrame) -> DataFrame:
    """Return the first catalog row for each title, artist and duration."""
    entries = catalog.select(*CATALOG_KEY, "source_file", "song_id", "artist_id")
    return first_per_key(entries, CATALOG_KEY, ["source_file"]).drop("source_file")


def _append_deduplicated_events(
    warehouse: Warehouse, events: DataFrame, batch_id: int
) -> None:
    """Append new events, rewriting existing partitions only if files arrive out of order.

    In that case the event's earliest log line is appended and the duplicate it supersedes is deleted.
    """
    fact_table = MergeTable(warehouse, SONGPLAYS)
    fact_table.recover()
    history = HistoryStore(warehouse, SONGPLAYS, batch_id)
    previous_events = history.earlier(events)
    previous_positions = previous_events.select(
        *_EVENT_KEY, struct(*ARRIVAL_ORDER).alias("stored_line")
    )
    joined_df = first_per_key(events, _EVENT_KEY, ARRIVAL_ORDER).join(
        previous_positions, _EVENT_KEY, "left"
    )
    inserted_df = history.record(
        joined_df.filter(
            isnull("stored_line") | (struct(*ARRIVAL_ORDER) < col("stored_line"))
        )
    )
    fact_table.change(
        lambda: fact_table.folders_of(
            previous_events.join(inserted_df, _EVENT_KEY, "left_semi")
        ),
        lambda existing_df: existing_df.join(inserted_df, _EVENT_KEY, "left_anti"),
        batch_id,
    )


def load_songplays(
    warehouse: Warehouse, log: DataFrame, batch_id: int, songs: DataFrame
) -> None:
    """Load a batch's plays into the fact table, keeping the first log line per session and timestamp."""
    valid_plays, rejected_plays = split_plays(log, "session_id")
    projected_plays = valid_plays.select(*ARRIVAL_ORDER, *model.PLAY_DETAILS, *PLAY_KEY)
    enriched_plays = look_up_songs(projected_plays, songs)
    events = enriched_plays.withColumns(
        {"start_time": from_epoch_millis("ts"), "day": utc_date("ts")}
    ).drop("ts", *PLAY_KEY)
    run_concurrently(
        warehouse.spark,
        lambda: _append_deduplicated_events(warehouse, events, batch_id),
        lambda: warehouse.overwrite_partition(
            REJECTED_PLAYS, rejected_plays, batch_id=batch_id
        ),
    )


def stream_songplays_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream deduplicated plays into the fact table, looking up songs in a catalog snapshot taken at startup."""
    warehouse = Warehouse(spark, target)
    load_batch = partial(
        load_songplays, songs=materialize(song_lookup(SONG_CATALOG.read(spark, source)))
    )
    run_file_stream(
        LISTEN_LOG,
        source,
        ["*"],
        warehouse,
        SONGPLAYS.name,
        load_batch,
        files_per_batch,
        interval,
    )
    return warehouse.read_or_empty(SONGPLAYS).drop(
        *ARRIVAL_ORDER, "day", *SONGPLAYS.partition_by
    )


def _users_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, USERS, ("user_id",), model.fold_users)


def load_users(warehouse: Warehouse, log: DataFrame, batch_id: int) -> None:
    """Upsert users from a batch's plays, tracking when each user was first and last seen."""
    user_records = model.build_user_records(
        split_plays(log).passing, ["ts", *ARRIVAL_ORDER]
    )
    _users_table(warehouse).merge(user_records, batch_id)


def stream_users_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert one row per user by event time, so a late play never overwrites a newer subscription level."""
    warehouse = Warehouse(spark, target)
    columns = [*ARRIVAL_ORDER, "ts", "page", *model.USERS.schema.names]
    run_file_stream(
        LISTEN_LOG,
        source,
        columns,
        warehouse,
        USERS.name,
        load_users,
        files_per_batch,
        interval,
    )
    seen_at_columns = (
        from_epoch_millis(f"{prefix}_place.ts").alias(f"{prefix}_seen")
        for prefix in ("first", "last")
    )
    return (
        _users_table(warehouse)
        .read()
        .select(*model.USERS.schema.names, *seen_at_columns)
    )
