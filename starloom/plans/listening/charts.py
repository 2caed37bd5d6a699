"""Play counts by song, artist and time. Duplicate log rows count as separate plays."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lag,
    struct,
    trunc,
)

from starloom.functions.numbers import finite_or_null, sum_or_zero
from starloom.functions.times import WeekdayFormat, utc_date, utc_hour, week_start
from starloom.operators.joins import skew_join
from starloom.operators.ranking import top_per_group
from starloom.operators.sketches import sketch_per_key
from starloom.plans.plays import (
    is_play,
    has_song_and_artist,
    filter_timestamped_plays,
    user_id_or_null,
)
from starloom.sources.music import SONG_CATALOG, UNNUMBERED_LISTEN_LOG
from starloom.storage.scratch import materialize

_MAX_SKETCH_ITEMS = 1_000_000


def _play_and_listener_counts() -> list[Column]:
    return [
        count("*").alias("plays"),
        count_distinct(user_id_or_null()).alias("listeners"),
    ]


def top_songs_weekly(spark: SparkSession, source: str, places: int = 10) -> DataFrame:
    """Rank the most played songs of each week, with their listener counts."""
    plays = filter_timestamped_plays(UNNUMBERED_LISTEN_LOG.read(spark, source)).filter(
        has_song_and_artist()
    )
    songs = plays.groupBy(
        week_start(utc_date("ts")).alias("week_start"), "artist", "song"
    ).agg(*_play_and_listener_counts())
    chart = top_per_group(
        songs,
        ["week_start"],
        [desc("plays"), "artist", "song"],
        places,
        "chart_position",
    )
    return chart.select(
        "week_start", "chart_position", "artist", "song", "plays", "listeners"
    )


def plays_time_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate plays, listeners and seconds by level, weekday (Sunday is 0) and hour, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for level, 2 for weekday and 1 for hour.
    """
    plays = filter_timestamped_plays(
        UNNUMBERED_LISTEN_LOG.read(spark, source)
    ).withColumns(
        {
            "weekday": WeekdayFormat.SUNDAY_ZERO.of(utc_date("ts")),
            "hour": utc_hour("ts"),
            "user_id": user_id_or_null(),
        }
    )
    # The cube replicates each row eight times, so pre-aggregate to one row per user and cell.
    per_user = plays.groupBy("level", "weekday", "hour", "user_id").agg(
        count("*").alias("plays"), F.sum(finite_or_null("length")).alias("seconds")
    )
    cells = per_user.cube("level", "weekday", "hour").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        sum_or_zero("seconds").alias("seconds"),
    )
    return cells.select(
        "rolled_up", "level", "weekday", "hour", "plays", "listeners", "seconds"
    )


def artist_monthly_plays(spark: SparkSession, source: str) -> DataFrame:
    """Compute each catalogue artist's monthly plays, listeners, share of plays and month-over-month change.

    Each play is attributed once, to the smallest artist id matching its title and artist name.
    """
    artist_lookup = (
        SONG_CATALOG.read(spark, source)
        .filter("artist_id IS NOT NULL")
        .groupBy(col("title").alias("song"), col("artist_name").alias("artist"))
        .agg(F.min("artist_id").alias("artist_id"))
    )
    plays = filter_timestamped_plays(UNNUMBERED_LISTEN_LOG.read(spark, source)).select(
        "song", "artist", "user_id", "ts"
    )
    monthly = materialize(
        skew_join(plays, artist_lookup, ["song", "artist"])
        .groupBy("artist_id", trunc(utc_date("ts"), "month").alias("month_start"))
        .agg(*_play_and_listener_counts())
    )
    totals = monthly.groupBy("month_start").agg(F.sum("plays").alias("total"))
    previous = lag(struct("month_start", "plays")).over(
        Window.partitionBy("artist_id").orderBy("month_start")
    )
    # Broadcast the totals (one row per month); shuffling by month would put all of a month's artists in one task.
    enriched = monthly.withColumn("before", previous).join(
        broadcast(totals), "month_start"
    )
    return enriched.selectExpr(
        "artist_id",
        "month_start",
        "plays",
        "listeners",
        "plays / total AS share",
        "plays - if(before.month_start = add_months(month_start, -1), before.plays, 0) AS plays_change",
    )


def approx_heavy_songs(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find songs with at least ``min_share`` of all plays (heavy hitters) in one pass, without counting every song.

    The mergeable frequent-items sketch has an error below ``0.1 * min_share``, so every qualifying song is
    reported and no song with a share below ``0.8 * min_share`` is.
    """
    share_threshold = 0.9 * min_share
    max_results = math.ceil(1 / (0.8 * min_share))
    sketch_size = math.ceil(50 / min_share)
    if sketch_size > _MAX_SKETCH_ITEMS:
        raise ValueError(
            f"A share of {min_share} is too small for a sketch; count the songs exactly"
        )
    plays = UNNUMBERED_LISTEN_LOG.read(spark, source).filter(
        is_play() & has_song_and_artist()
    )
    # The sketch takes a single string. Prefix it with the artist's length so it can be split regardless of content.
    song_key = "concat(lpad(length(artist), 10, '0'), artist, song)"
    build_expr = f"approx_top_k_accumulate({song_key}, {sketch_size})"
    merge_expr = f"approx_top_k_combine(sketch, {sketch_size})"
    heavy_hitters = (
        sketch_per_key(plays, [], build_expr, merge_expr)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))",
            "row_count AS total_plays",
        )
        .filter(col("count") >= col("total_plays") * share_threshold)
    )
    return heavy_hitters.withColumn("cut", expr("int(left(item, 10))")).selectExpr(
        "substr(item, 11, cut) AS artist",
        "substr(item, 11 + cut) AS song",
        "count AS estimated_plays",
        "total_plays",
    )
