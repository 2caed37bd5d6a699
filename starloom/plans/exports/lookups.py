"""Three lookup tables built from the exported plays, each modelled for a single query pattern.

A lookup job first loads its table from ``source``. If no source is given, it queries the existing table in ``target``.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from starloom.frames import union_all
from starloom.functions.numbers import parse_decimal, parse_digits
from starloom.operators.constraints import split_required
from starloom.operators.survivors import last_per_key
from starloom.plans.exports.consolidate import exported_plays
from starloom.sources.music import ARRIVAL_ORDER, ARRIVAL_COLUMNS
from starloom.steps import run_concurrently
from starloom.storage.keyed import KeyedTable
from starloom.storage.tables import Table, Warehouse

_COLUMN_TYPES = {
    "session_id": "bigint",
    "item_in_session": "bigint",
    "user_id": "bigint",
    "song_title": "string",
    "artist_name": "string",
    "song_length": "float",
    "first_name": "string",
    "last_name": "string",
}


@dataclass(frozen=True)
class LookupTable:
    """A table queried by ``lookup_key`` and sorted by ``order_key`` within each key."""

    name: str
    lookup_key: tuple[str, ...]
    order_key: str
    values: tuple[str, ...]

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.lookup_key, self.order_key)

    @property
    def table(self) -> Table:
        """The table definition. Rows record their source file and line so an older file can't overwrite them."""
        columns = ", ".join(
            f"{name} {_COLUMN_TYPES[name]}"
            for name in (*self.primary_key, *self.values)
        )
        return Table(
            self.name, f"{columns}, {ARRIVAL_COLUMNS}", sort_by=self.primary_key
        )

    @property
    def rejects(self) -> Table:
        """The quarantine table for plays with a missing or invalid primary key."""
        return Table(
            f"{self.name}_rejects", f"{self.table.columns}, missing_columns string"
        )


_SONG_COLUMNS = ("artist_name", "song_title")
_LISTENER_COLUMNS = ("first_name", "last_name")

BY_SESSION = LookupTable(
    "song_details", ("session_id",), "item_in_session", (*_SONG_COLUMNS, "song_length")
)
BY_USER_SESSION = LookupTable(
    "user_details",
    ("user_id", "session_id"),
    "item_in_session",
    (*_SONG_COLUMNS, *_LISTENER_COLUMNS),
)
BY_TITLE = LookupTable("event_details", ("song_title",), "user_id", _LISTENER_COLUMNS)
LOOKUP_TABLES = (BY_SESSION, BY_USER_SESSION, BY_TITLE)


def _cast_play_columns(plays: DataFrame) -> DataFrame:
    return plays.select(
        *ARRIVAL_ORDER,
        *(
            parse_digits(name).alias(name)
            for name in ("session_id", "item_in_session", "user_id")
        ),
        col("song").alias("song_title"),
        col("artist").alias("artist_name"),
        parse_decimal("length", "float").alias("song_length"),
        *_LISTENER_COLUMNS,
    )


class PlayLookups:
    """Loads and queries the lookup tables in a target folder, reading one bucket per lookup."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.warehouse = Warehouse(spark, target)

    def load(self, source: str, *tables: LookupTable) -> None:
        """Upsert the exports into ``tables``, creating them if needed and keeping the latest row per primary key."""
        with exported_plays(self.warehouse, source) as plays:
            typed_plays = _cast_play_columns(plays)
            run_concurrently(
                self.spark,
                *(partial(self._upsert, table, typed_plays) for table in tables),
            )

    def read(self, table: LookupTable) -> DataFrame:
        """Return all rows of a table."""
        return self._stored(table).read().drop(*ARRIVAL_ORDER)

    def song_at(self, session_id: int, item_in_session: int) -> DataFrame:
        """Return the artist, title and length of the song played at a given position in a session."""
        session_plays = self._stored(BY_SESSION).lookup(session_id)
        return session_plays.filter(col("item_in_session") == item_in_session).select(
            *BY_SESSION.values
        )

    def session_playlist(self, user_id: int, session_id: int) -> DataFrame:
        """Return the songs a user played in a session, in play order."""
        playlist = self._stored(BY_USER_SESSION).lookup(user_id, session_id)
        return playlist.select("item_in_session", *BY_USER_SESSION.values).orderBy(
            "item_in_session"
        )

    def listeners(self, title: str) -> DataFrame:
        """Return the distinct users who played a title."""
        return self._stored(BY_TITLE).lookup(title).select("user_id", *BY_TITLE.values)

    def _upsert(self, table: LookupTable, plays: DataFrame) -> None:
        keys = {
            name: nullif(name, lit("")) if _COLUMN_TYPES[name] == "string" else name
            for name in table.primary_key
        }
        valid_plays, rejected_plays = split_required(plays, **keys)
        run_concurrently(
            self.spark,
            lambda: self._stored(table).merge(valid_plays),
            lambda: self.warehouse.append_absent(table.rejects, rejected_plays),
        )

    def _stored(self, table: LookupTable) -> KeyedTable:
        deduplicate = partial(last_per_key, keys=table.primary_key, order=ARRIVAL_ORDER)
        return KeyedTable(self.warehouse, table.table, table.lookup_key, deduplicate)


def _load_lookups(
    spark: SparkSession, source: str | None, target: str | None, *tables: LookupTable
) -> PlayLookups:
    lookups = PlayLookups(spark, target)
    if source:
        lookups.load(source, *tables)
    return lookups


def event_query_tables_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the exports into all three lookup tables and return their rows, tagged by ``table_name``."""
    lookups = _load_lookups(spark, source, target, *LOOKUP_TABLES)
    tagged = (
        lookups.read(table).withColumn("table_name", lit(table.name))
        for table in LOOKUP_TABLES
    )
    return union_all(tagged).select("table_name", *_COLUMN_TYPES)


def lookup_session_item(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    *,
    session_id: int,
    item_in_session: int,
) -> DataFrame:
    """Look up the song at a given position in a session, using the table keyed by session."""
    return _load_lookups(spark, source, target, BY_SESSION).song_at(
        session_id, item_in_session
    )


def lookup_user_session(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    *,
    user_id: int,
    session_id: int,
) -> DataFrame:
    """Look up a session's songs in play order, using the table keyed by user and session."""
    return _load_lookups(spark, source, target, BY_USER_SESSION).session_playlist(
        user_id, session_id
    )


def lookup_song_listeners(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    *,
    title: str,
) -> DataFrame:
    """Look up all users who played a title, using the table keyed by title."""
    return _load_lookups(spark, source, target, BY_TITLE).listeners(title)
