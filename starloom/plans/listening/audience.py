"""Audience metrics: active users, retention and free-to-paid conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from starloom.frames import tagged_union
from starloom.functions.times import HOUR_MS, utc_date, week_start
from starloom.operators.joins import skew_join
from starloom.operators.ranking import exact_median
from starloom.operators.sketches import sketch_per_key
from starloom.plans.plays import (
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    filter_user_events,
    filter_user_plays,
)
from starloom.sources.music import UNNUMBERED_LISTEN_LOG
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Warehouse

DAILY_SKETCHES = Table(
    "daily_listener_sketches", "day date, plays bigint, sketch binary"
)

# 2**14 registers: at most 16 kB a day, and a standard error of 0.8 %.
_SKETCH_PRECISION = 14
_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def upgrade_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the conversion funnel from first free play to upgrade page to subscription, by starting week."""
    events = filter_user_events(UNNUMBERED_LISTEN_LOG.read(spark, source))
    is_free_play = is_play() & (col("level") == "free")
    # Extract each user's first free play and every visit to the two upgrade pages in a single pass.
    funnel_events = materialize(
        events.filter(
            is_free_play | col("page").isin(UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE)
        )
        .groupBy("user_id", "page", when(~is_play(), col("ts")).alias("visit"))
        .agg(F.min("ts").alias("ts"))
        .drop("visit")
    )

    def build_next_stage(prev_stage: DataFrame, page: str) -> DataFrame:
        visits = skew_join(
            funnel_events.filter(col("page") == page), prev_stage, ["user_id"]
        ).filter("ts >= reached_at")
        return materialize(
            visits.groupBy("user_id", "week_start", "started_at").agg(
                F.min("ts").alias("reached_at")
            )
        )

    free_listeners = funnel_events.filter(is_play()).select(
        "user_id",
        week_start(utc_date("ts")).alias("week_start"),
        col("ts").alias("started_at"),
        col("ts").alias("reached_at"),
    )
    saw_upgrade = build_next_stage(free_listeners, UPGRADE_PAGE)
    upgraded = build_next_stage(saw_upgrade, SUBMIT_UPGRADE_PAGE)

    stages = {
        "free_listeners": free_listeners,
        "saw_upgrade": saw_upgrade,
        "upgraded": upgraded,
    }
    users_per_stage = (count_if(col("stage") == name).alias(name) for name in stages)
    counts = tagged_union("stage", stages).groupBy("week_start").agg(*users_per_stage)
    hours_to_upgrade = upgraded.select(
        "week_start", ((col("reached_at") - col("started_at")) / HOUR_MS).alias("hours")
    )
    medians = exact_median(hours_to_upgrade, ["week_start"], "hours").withColumnRenamed(
        "median", "median_hours"
    )
    return counts.join(medians, "week_start", "left")


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention for listener cohorts, grouped by the week of their first play."""
    user_weeks = filter_user_plays(UNNUMBERED_LISTEN_LOG.read(spark, source)).select(
        "user_id", week_start(utc_date("ts")).alias("week")
    )
    # Deduplicate to one row per user and week, so heavy users don't skew the window.
    cohorts = user_weeks.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    return (
        cohorts.groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def active_users_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users for every day with activity.

    On each date, a user is counted via their most recent active day. Active days are first aggregated by how long
    they remain the most recent, so only the counts are exploded over the following dates, not individual users.
    """
    max_window_days = max(_ACTIVE_WINDOW_DAYS)
    user_days = (
        filter_user_events(UNNUMBERED_LISTEN_LOG.read(spark, source))
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
    )
    days_until_next = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    intervals = user_days.withColumn(
        "stays_latest", least(days_until_next, lit(max_window_days))
    )
    interval_counts = intervals.groupBy("day", "stays_latest").count()
    return (
        interval_counts.withColumn(
            "age", expr("explode(sequence(0, stays_latest - 1))")
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                expr(f"sum(if(age < {span}, count, 0)) AS users_{span}d")
                for span in _ACTIVE_WINDOW_DAYS
            )
        )
        .filter("users_1d > 0")
        .withColumn("stickiness", col("users_1d") / col(f"users_{max_window_days}d"))
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up plays and estimated listeners by day, week and month using only the daily sketches."""
    starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_sketches.select(inline(array(*periods)), "plays", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
        )
    )


def approx_listeners(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store one HyperLogLog sketch per day and use them to estimate daily, weekly and monthly distinct listeners."""
    plays = filter_user_plays(UNNUMBERED_LISTEN_LOG.read(spark, source)).withColumn(
        "day", utc_date("ts")
    )
    daily = sketch_per_key(
        plays,
        ["day"],
        f"hll_sketch_agg(user_id, {_SKETCH_PRECISION})",
        "hll_union_agg(sketch)",
    )
    sketches = daily.withColumnRenamed("row_count", "plays")
    return estimate_listeners_by_period(
        Warehouse(spark, target).refresh(DAILY_SKETCHES, sketches)
    )
