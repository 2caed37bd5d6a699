"""Streaming jobs that build hourly play totals and listening sessions from the event log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from starloom.functions.numbers import finite_or_null, floor_div, floor_to, sum_or_zero
from starloom.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    from_epoch_millis,
    utc_date,
    week_start,
)
from starloom.plans.plays import filter_timestamped_plays, filter_user_plays
from starloom.sources.music import ARRIVAL_ORDER, ARRIVAL_COLUMNS, LISTEN_LOG
from starloom.storage.merging import MergeTable
from starloom.storage.tables import Table, Warehouse
from starloom.streaming.history import HistoryStore, history_table
from starloom.streaming.runner import run_file_stream

# Maximum inactivity gap within a session.
SESSION_GAP_MS = 30 * MINUTE_MS

HOURLY_PLAYS = Table(
    "hourly_plays",
    "hour_start timestamp_ntz, level string, plays bigint, seconds double, month date",
    ("month",),
)
PROCESSED_LINES = history_table(
    "counted_lines", f"{ARRIVAL_COLUMNS}, hour_ms bigint, level string, length double"
)
LISTENING_SESSIONS = Table(
    "listening_spells",
    "user_id string, first_ts bigint, last_ts bigint, plays bigint, last_week date",
    ("last_week",),
)
PROCESSED_PLAYS = history_table("counted_plays", "user_id string, ts bigint")


def _aggregate_hourly_plays(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("hour_start", "level", "month")
    return grouped.agg(
        F.sum("plays").alias("plays"), sum_or_zero("seconds").alias("seconds")
    )


def load_hourly_plays(warehouse: Warehouse, log: DataFrame, batch_id: int) -> None:
    """Add a batch's plays to the hourly totals, skipping log lines processed by earlier batches."""
    time_columns = (
        floor_to("ts", HOUR_MS).alias("hour_ms"),
        utc_date("ts").alias("day"),
    )
    plays = filter_timestamped_plays(log).select(
        *ARRIVAL_ORDER, "level", "length", *time_columns
    )
    new_plays = HistoryStore(warehouse, PROCESSED_LINES, batch_id).record_unseen(
        plays, list(ARRIVAL_ORDER)
    )
    increments = new_plays.select(
        from_epoch_millis("hour_ms").alias("hour_start"),
        "level",
        lit(1).alias("plays"),
        finite_or_null("length").alias("seconds"),
        trunc("day", "month").alias("month"),
    )
    MergeTable(warehouse, HOURLY_PLAYS).merge(
        increments, _aggregate_hourly_plays, batch_id
    )


def stream_hourly_plays(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain play counts and listening time by hour and level. Redelivered log lines are counted once."""
    warehouse = Warehouse(spark, target)
    columns = [*ARRIVAL_ORDER, "ts", "page", "level", "length"]
    run_file_stream(
        LISTEN_LOG,
        source,
        columns,
        warehouse,
        HOURLY_PLAYS.name,
        load_hourly_plays,
        files_per_batch,
        interval,
    )
    return warehouse.read_or_empty(HOURLY_PLAYS).drop("month")


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are within the session gap. Input is at most a few per user-hour."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "starts_anew", col("first_ts") - previous_max_ts > SESSION_GAP_MS
        )
        .withColumn("spell_no", count_if("starts_anew").over(user_window))
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
        )
        .withColumn("last_week", week_start(utc_date("last_ts")))
    )


def _build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Pre-aggregate plays into gap-sized time buckets to limit skew. A user's plays in one bucket share a session."""
    by_bucket = plays.groupBy(
        "user_id",
        floor_div("ts", SESSION_GAP_MS).alias("slot"),
        col("week").alias("last_week"),
    )
    partial_sessions = by_bucket.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("plays"),
    )
    return partial_sessions.drop("slot")


def _find_candidate_sessions(sessions: DataFrame, plays: DataFrame) -> DataFrame:
    """Find existing sessions that may be extended: those within a day of a new play by the same user."""
    min_ts = plays.agg(F.min("ts")).first()[0] or 0
    recent_sessions = sessions.filter(
        col("last_week") >= week_start(utc_date(lit(min_ts - SESSION_GAP_MS)))
    )
    user_sessions = recent_sessions.join(
        plays.select("user_id", "day").distinct(), "user_id"
    )
    return user_sessions.filter(
        col("day").between(utc_date("first_ts") - 1, utc_date("last_ts") + 1)
    )


def load_spells(warehouse: Warehouse, log: DataFrame, batch_id: int) -> None:
    """Create, extend or merge listening sessions using plays not seen in earlier batches."""
    batch_plays = filter_user_plays(log).select(
        "user_id", "ts", utc_date("ts").alias("day")
    )
    new_plays = HistoryStore(warehouse, PROCESSED_PLAYS, batch_id).record_unseen(
        batch_plays, ["user_id", "ts"]
    )
    table = MergeTable(warehouse, LISTENING_SESSIONS)

    def find_partitions() -> set[str]:
        return table.folders_of(
            _find_candidate_sessions(table.read(), new_plays)
            .select("last_week")
            .union(new_plays.select("week"))
        )

    table.change(
        find_partitions,
        lambda existing_df: _merge_sessions(
            existing_df.unionByName(_build_partial_sessions(new_plays))
        ),
        batch_id,
    )


def stream_listening_spells(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each user's plays, splitting on gaps over 30 minutes and ignoring the logged session IDs."""
    warehouse = Warehouse(spark, target)
    columns = ["user_id", "ts", "page"]
    run_file_stream(
        LISTEN_LOG,
        source,
        columns,
        warehouse,
        LISTENING_SESSIONS.name,
        load_spells,
        files_per_batch,
        interval,
    )
    return warehouse.read_or_empty(LISTENING_SESSIONS).select(
        "user_id",
        from_epoch_millis("first_ts").alias("started_at"),
        from_epoch_millis("last_ts").alias("ended_at"),
        "plays",
    )
