"""Scheduled star schema load: refresh staging, append plays, reload the dimensions and enforce data quality checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.times import WeekdayFormat
from starloom.moments import TimeLike, current_hour, fill_template, to_millis
from starloom.operators.checks import Check, enforce_checks, run_checks
from starloom.operators.constraints import split_required
from starloom.plans.plays import is_play, split_plays
from starloom.plans.star import model
from starloom.plans.star.matching import PLAY_KEY, MatchRule, match_catalog
from starloom.plans.star.model import (
    REJECTED_STAGED_SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from starloom.sources.music import SONG_CATALOG, UNNUMBERED_LISTEN_LOG
from starloom.steps import Step, run_concurrently, with_retry
from starloom.storage.tables import LoadMode, Table, Warehouse

FACT_COLUMNS = (
    "playid string, start_time timestamp_ntz, userid bigint, level string, songid string, artistid string, "
    "sessionid bigint, location string, user_agent string"
)

# Each run overwrites the partition keyed by its run time in epoch milliseconds, so reruns are idempotent.
SONGPLAYS = Table("songplays", f"{FACT_COLUMNS}, run bigint", ("run",))
REJECTED_PLAYS = Table(
    "rejected_plays", f"{model.REJECTED_STAGED_PLAYS.columns}, run bigint", ("run",)
)
USERS = Table("users", f"userid bigint, {model.PROFILE_COLUMNS}")
SONGS = Table(
    "songs", "songid string, title string, artistid string, year int, duration double"
)
ARTISTS = Table(
    "artists",
    "artistid string, name string, location string, latitude double, longitude double",
)
TIME = Table(
    "time",
    "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string",
)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

NULL_KEY_CHECKS = (
    Check.no_nulls("users", "userid"),
    Check.no_nulls("songs", "songid"),
    Check.no_nulls("artists", "artistid"),
    Check.no_nulls("time", "start_time"),
    Check.no_nulls("songplays", "userid"),
)


def fact_rows(
    events: DataFrame,
    catalog: DataFrame,
    rule: MatchRule = MatchRule.TITLE_ARTIST_LENGTH,
) -> DataFrame:
    """Left join valid plays to the catalog to build fact rows, keyed by a hash of session ID and start second."""
    valid_plays = split_plays(events, "session_id").passing
    projected = valid_plays.select(*model.PLAY_DETAILS, *PLAY_KEY)
    matched = model.with_start_second(
        match_catalog(projected, catalog, rule, keep_unmatched=True)
    )
    facts = matched.withColumn(
        "playid", expr("md5(string(session_id) || string(start_time))")
    )
    renames = {
        "user_id": "userid",
        "song_id": "songid",
        "artist_id": "artistid",
        "session_id": "sessionid",
    }
    return facts.withColumnsRenamed(renames)


def _resolve_run_time(run_time: TimeLike | None, target: str | None) -> TimeLike:
    """Return ``run_time`` or the current hour. A target requires it, or a retry in a later hour would duplicate plays."""
    if target and not run_time:
        raise ValueError("A run that adds to a target needs its run_time")
    return run_time or current_hour()


def _build_time_dim_from_fact(warehouse: Warehouse) -> DataFrame:
    return model.build_time_dim(warehouse.read(SONGPLAYS), WeekdayFormat.SUNDAY_ZERO)


def star_gated_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: TimeLike | None = None,
    log_template: str | None = None,
    match_rule: str = MatchRule.TITLE_ARTIST_LENGTH,
    retry_delay_seconds: float = 30.0,
    checks: Sequence[Check] = NULL_KEY_CHECKS,
) -> DataFrame:
    """Run one scheduled load and return all stored plays, or raise ``QualityError`` if a quality check fails.

    ``run_time`` identifies the run and is required with a ``target``. Plays from all log files are appended, unless a
    ``log_template`` such as ``log_data/{year}/{month}/{date}`` restricts the run to its own prefix. Every step is
    idempotent, so a failed step is retried once and the whole load can be rerun with the same ``run_time``.
    """
    warehouse = Warehouse(spark, target)
    run_time = _resolve_run_time(run_time, target)
    write_run_partition = partial(
        warehouse.overwrite_partition, run=to_millis(run_time)
    )

    def run_steps(*steps: Step) -> None:
        run_concurrently(
            spark, *(with_retry(step, retry_delay_seconds) for step in steps)
        )

    prefix = fill_template(log_template, run_time) if log_template else None
    run_steps(
        lambda: warehouse.overwrite(
            STAGING_EVENTS,
            UNNUMBERED_LISTEN_LOG.into(warehouse).read_under(spark, source, prefix),
        ),
        lambda: warehouse.overwrite(
            STAGING_SONGS, SONG_CATALOG.into(warehouse).read(spark, source)
        ),
    )
    events = warehouse.read(STAGING_EVENTS)
    catalog = warehouse.read(STAGING_SONGS)
    run_steps(
        partial(
            write_run_partition,
            SONGPLAYS,
            fact_rows(events, catalog, MatchRule(match_rule)),
        ),
        partial(
            write_run_partition,
            REJECTED_PLAYS,
            split_plays(events, "session_id").offending,
        ),
        partial(
            warehouse.overwrite,
            REJECTED_STAGED_SONGS,
            split_required(catalog, "song_id", "artist_id").offending,
        ),
    )
    dimensions = {
        USERS: model.get_distinct_users(events.filter(is_play())),
        SONGS: model.get_distinct_songs(catalog),
        ARTISTS: model.get_distinct_artists(catalog),
        TIME: _build_time_dim_from_fact(warehouse),
    }
    truncate_and_load = partial(warehouse.load, mode=LoadMode.TRUNCATE)
    run_steps(
        *(
            partial(truncate_and_load, table, table.by_position(df))
            for table, df in dimensions.items()
        )
    )
    report = run_checks(
        spark, {table.name: warehouse.read(table) for table in STAR_TABLES}, checks
    )
    enforce_checks(with_retry(report.collect, retry_delay_seconds)())
    return warehouse.read(SONGPLAYS).drop("run")


def time_dim_from_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: TimeLike | None = None,
) -> DataFrame:
    """Write a run's plays, then rebuild the time dimension from the stored fact table, with one row per fact row.

    Columns are mapped by position and cast to the table's types, so month and weekday become strings.
    """
    warehouse = Warehouse(spark, target)
    run_millis = to_millis(_resolve_run_time(run_time, target))
    facts = fact_rows(
        *(
            feed.into(warehouse).read(spark, source)
            for feed in (UNNUMBERED_LISTEN_LOG, SONG_CATALOG)
        )
    )
    warehouse.overwrite_partition(SONGPLAYS, facts, run=run_millis)
    return warehouse.refresh(
        TIME, TIME.by_position(_build_time_dim_from_fact(warehouse))
    )
