"""Upsert star schema: one row per key, loaded incrementally from new files, and safe to interrupt at any point."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from starloom.frames import run_sql
from starloom.functions.times import WeekdayFormat, from_epoch_millis
from starloom.operators.constraints import split_required
from starloom.operators.numbering import next_id, with_unique_ids
from starloom.operators.survivors import new_rows_to_insert, first_per_key
from starloom.plans.plays import is_play, split_plays
from starloom.plans.star import model
from starloom.plans.star.matching import CATALOG_KEY, PLAY_KEY, look_up_songs
from starloom.plans.star.model import (
    ARTISTS,
    REJECTED_PLAYS,
    REJECTED_SONGS,
    SONGS,
    TIME,
    USERS,
)
from starloom.sources.music import (
    ARRIVAL_ORDER,
    ARRIVAL_COLUMNS,
    LISTEN_LOG,
    SONG_CATALOG,
)
from starloom.storage.ledger import Ledger
from starloom.storage.scratch import cached, materialize, short_lived_scratch
from starloom.storage.tables import Table, Warehouse

SONGPLAYS = Table(
    "songplays",
    f"songplay_id bigint, start_time bigint, user_id bigint, {model.PLAY_DETAIL_COLUMNS}",
)
# Stored plays also record their source line and, if no catalog song matched, their lookup key.
PLAYS_WITH_LINEAGE = Table(
    SONGPLAYS.name,
    f"{SONGPLAYS.columns}, {ARRIVAL_COLUMNS}, wanted struct<song string, artist string, length double>",
)
PLAY_REPAIRS = Table(
    "songplay_repairs", "songplay_id bigint, song_id string, artist_id string"
)
USERS_WITH_LINEAGE = Table(
    USERS.name,
    f"{USERS.columns}, first_place struct<{ARRIVAL_COLUMNS}>, last_place struct<{ARRIVAL_COLUMNS}>",
)
LOADED_SONG_FILES = Table("loaded_song_files", "source_file string")
LOADED_LOG_FILES = Table("loaded_log_files", "source_file string")
STAR_TABLES = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)


class UpsertStar:
    """A star schema whose loads atomically commit their rows together with the names of their source files."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.ledger = Ledger(Warehouse(spark, target))
        self._song_lookup: DataFrame | None = None

    def read(self, table: Table) -> DataFrame:
        """Return a table's committed rows. Each load stores only its own user records, which are merged on read."""
        if table == USERS:
            return USERS.by_name(model.fold_users(self.ledger.read(USERS_WITH_LINEAGE)))
        return (
            SONGPLAYS.by_name(self.traced_plays())
            if table == SONGPLAYS
            else self.ledger.read(table)
        )

    def traced_plays(self) -> DataFrame:
        """Return the plays with lineage and any repairs applied. ``matched_by`` is ``load``, ``repair`` or ``none``."""
        plays = self.ledger.read(PLAYS_WITH_LINEAGE)
        if self.ledger.warehouse.has_data(PLAY_REPAIRS):
            repairs = self.ledger.read(PLAY_REPAIRS).selectExpr(
                "songplay_id", "struct(song_id, artist_id) AS repair"
            )
            repaired_ids = {
                name: coalesce(name, f"repair.{name}")
                for name in ("song_id", "artist_id")
            }
            plays = (
                plays.join(repairs, "songplay_id", "left")
                .withColumns(repaired_ids)
                .drop("repair")
            )
        matched_by = "CASE WHEN song_id IS NULL THEN 'none' WHEN wanted IS NULL THEN 'load' ELSE 'repair' END"
        return plays.withColumn("matched_by", expr(matched_by))

    def with_artist_names(self, songs: DataFrame) -> DataFrame:
        """Join songs to the artists dimension to add ``artist_name``."""
        return songs.drop("year").join(
            self.read(ARTISTS).selectExpr("artist_id", "name AS artist_name"),
            "artist_id",
        )

    def song_lookup(self) -> DataFrame:
        """Return the stored songs, deduplicated on title, artist and duration to prevent join fan-out."""
        if self._song_lookup is None:
            songs = self.with_artist_names(self.read(SONGS))
            self._song_lookup = materialize(
                first_per_key(songs, CATALOG_KEY, ["song_id"])
            )
        return self._song_lookup

    def commit(self, inserts: Mapping[Table, DataFrame]) -> None:
        """Append rows to several tables atomically."""
        self.ledger.commit(self.ledger.write(inserts))

    def load_catalog(self, source: str, before: str | None = None) -> None:
        """Insert the songs and artists from new catalog files. The first row for each ID is kept and never updated."""
        feed = SONG_CATALOG.into(self.ledger.warehouse)
        for batch in feed.backlog(
            self.spark, source, self.read(LOADED_SONG_FILES), before
        ):
            with short_lived_scratch(self.spark), cached(
                feed.read_files(self.spark, source, batch)
            ) as catalog:
                valid_songs, rejected_songs = split_required(
                    catalog, "song_id", "artist_id"
                )
                songs = model.select_song_columns(valid_songs, "source_file")
                artists = model.select_artist_columns(
                    catalog.filter("artist_id IS NOT NULL"), "source_file"
                )
                inserts = {
                    SONGS: new_rows_to_insert(
                        songs, self.read(SONGS), ["song_id"], ["source_file"]
                    ),
                    ARTISTS: new_rows_to_insert(
                        artists, self.read(ARTISTS), ["artist_id"], ["source_file"]
                    ),
                }
                self.commit(
                    inserts
                    | {REJECTED_SONGS: rejected_songs, LOADED_SONG_FILES: batch.names}
                )
            self._song_lookup = None

    def load_log(
        self, source: str, before: str | None = None, least_commits: int = 1
    ) -> None:
        """Load plays, users and times from new log files, optionally only those that sort ``before`` a given name.

        Files are committed in batches, and each batch is read once.
        """
        feed = LISTEN_LOG.into(self.ledger.warehouse)
        for batch in feed.backlog(
            self.spark, source, self.read(LOADED_LOG_FILES), before, least_commits
        ):
            songs = self.song_lookup()
            with short_lived_scratch(self.spark):
                events = feed.read_files(self.spark, source, batch).filter(is_play())
                # Only a table source can contain the same source line twice, so raw files need no deduplication.
                with cached(
                    events.distinct() if feed.is_table(self.spark, source) else events
                ) as staged:
                    valid_plays, rejected_plays = split_plays(staged)
                    audit_inserts = {
                        REJECTED_PLAYS: rejected_plays,
                        LOADED_LOG_FILES: batch.names,
                    }
                    self.commit(self.play_additions(valid_plays, songs) | audit_inserts)

    def play_additions(
        self, plays: DataFrame, songs: DataFrame
    ) -> dict[Table, DataFrame]:
        """Build the rows to append to the fact, users and time tables from a batch of valid plays."""
        matched = look_up_songs(
            plays.select(*ARRIVAL_ORDER, *model.PLAY_DETAILS, *PLAY_KEY), songs
        )
        unmatched_key = when(isnull("song_id"), struct(*PLAY_KEY))
        facts = matched.withColumns({"start_time": col("ts"), "wanted": unmatched_key})
        first_id = next_id(self.ledger.newest_first(PLAYS_WITH_LINEAGE), "songplay_id")
        return {
            PLAYS_WITH_LINEAGE: with_unique_ids(facts, "songplay_id", first_id),
            USERS_WITH_LINEAGE: model.fold_users(
                model.build_user_records(plays, ARRIVAL_ORDER)
            ),
            TIME: model.build_time_dim(
                self._absent_times(plays), WeekdayFormat.MONDAY_ZERO
            ),
        }

    def repair_plays(self) -> None:
        """Backfill the IDs of unmatched plays from the current catalog, without rewriting any stored play."""
        unmatched = (
            self.ledger.read(PLAYS_WITH_LINEAGE)
            .filter("song_id IS NULL")
            .select("songplay_id", "wanted.*")
        )
        pending = unmatched.join(
            self.ledger.read(PLAY_REPAIRS), "songplay_id", "left_anti"
        )
        self.commit(
            {
                PLAY_REPAIRS: look_up_songs(pending, self.song_lookup()).filter(
                    "song_id IS NOT NULL"
                )
            }
        )

    def _absent_times(self, plays: DataFrame) -> DataFrame:
        """Return the play timestamps not yet stored. The anti join only uses stored rows in the same time range."""
        times = model.get_distinct_times(plays)
        if not self.ledger.warehouse.has_data(TIME):
            return times
        bounds = (
            from_epoch_millis(lit(ts or 0))
            for ts in plays.agg(F.min("ts"), F.max("ts")).first()
        )
        return times.join(
            self.read(TIME).filter(col("start_time").between(*bounds)),
            "start_time",
            "left_anti",
        )


def star_upsert_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    before: str | None = None,
    least_commits: int = 1,
) -> DataFrame:
    """Load new catalog and log files into the upsert star schema and return its plays.

    Plays are matched to songs on title, artist and length; unmatched plays get null IDs. Files committed by an earlier
    run are skipped, so the job is safe to rerun or restart. A backlog is committed in at least ``least_commits``
    batches of up to 20,000 files, or in quarters if a table source holds more than four such batches.
    ``before`` is the log file or directory to stop at.
    """
    star = UpsertStar(spark, target)
    star.load_catalog(source)
    star.load_log(source, before, least_commits)
    return star.read(SONGPLAYS)


def songplays_repair(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load new catalog files, backfill the IDs of unmatched plays, and return all plays with their lineage."""
    star = UpsertStar(spark, target)
    star.load_catalog(source)
    star.repair_plays()
    return star.traced_plays().select(
        *ARRIVAL_ORDER, "start_time", "user_id", "song_id", "artist_id", "matched_by"
    )


def song_id_lookup(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    *,
    title: str,
    artist: str | None = None,
    length: float | None = None,
) -> DataFrame:
    """Look up a song's IDs in the upsert star schema by title and, optionally, artist and length.

    If ``source`` is given, its new catalog files are loaded first. Otherwise ``target`` is queried as is.
    """
    star = UpsertStar(spark, target)
    if source:
        star.load_catalog(source)
    matches = star.with_artist_names(star.read(SONGS).filter(col("title") == title))
    if artist is not None:
        matches = matches.filter(col("artist_name") == artist)
    if length is not None:
        matches = matches.filter(col("duration") == length)
    return matches.select("song_id", "artist_id", "artist_name", "duration")


def keyed_star_query(spark: SparkSession, target: str, query: str) -> DataFrame:
    """Run a SQL query against the committed rows of the upsert star schema in ``target``."""
    star = UpsertStar(spark, target)
    return run_sql(
        spark, {table.name: star.read(table) for table in STAR_TABLES}, query
    )
