"""Delivery audits for the event log and price feeds: duplicate, late, corrected and missing records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    least,
    lit,
    regexp_substr,
    when,
)

from starloom.functions import all_of
from starloom.functions.numbers import is_finite
from starloom.functions.times import epoch_micros, utc_date
from starloom.sources.crypto import BAR_VALUE_FIELDS, PRICE_BARS, PRICE_FIELDS
from starloom.sources.music import ARRIVAL_ORDER, EVENT_FIELDS, LISTEN_LOG

_BAR_COUNTS = (
    "row_count",
    "null_times",
    "incomplete_rows",
    "impossible_rows",
    "repeated_times",
    "conflicting_times",
)


def dq_price_bars(spark: SparkSession, source: str) -> DataFrame:
    """Audit each pair's bars for missing values, invalid prices, duplicates, conflicts and the longest time gap."""
    is_complete = all_of(is_finite(name) for name in BAR_VALUE_FIELDS).eqNullSafe(True)
    is_in_range = (
        (least(*PRICE_FIELDS) > 0)
        & (col("volume") >= 0)
        & all_of(
            col(name).between(col("price_low"), col("price_high"))
            for name in ("price_open", "price_close")
        )
    )
    # Aggregate individual columns rather than a struct so that Spark can use a hash aggregation.
    values_match = all_of(
        expr(f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))")
        for name in BAR_VALUE_FIELDS
    )
    minute_stats = (
        PRICE_BARS.read(spark, source)
        .groupBy("currency_name", "price_timestamp")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_complete).alias("incomplete_rows"),
            count_if(is_complete & ~is_in_range).alias("impossible_rows"),
            values_match.alias("agree"),
        )
        .withColumns(
            {
                "null_times": expr("if(price_timestamp IS NULL, row_count, 0)"),
                "repeated_times": expr(
                    "int(price_timestamp IS NOT NULL AND row_count > 1)"
                ),
                "conflicting_times": expr(
                    "int(price_timestamp IS NOT NULL AND NOT agree)"
                ),
                "micros": epoch_micros("price_timestamp"),
                "day": col("price_timestamp").cast("date"),
            }
        )
    )
    # Compute gaps within each day, then across days, so that no single task sorts a pair's full history.
    count_aggs = [F.sum(name).alias(name) for name in _BAR_COUNTS]
    intraday_window = Window.partitionBy("currency_name", "day").orderBy("micros")
    daily_stats = (
        minute_stats.withColumn(
            "gap", col("micros") - lag("micros").over(intraday_window)
        )
        .groupBy("currency_name", "day")
        .agg(
            *count_aggs,
            F.max("gap").alias("gap"),
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
        )
    )
    cross_day_gap = col("first") - lag("last").over(
        Window.partitionBy("currency_name").orderBy("day")
    )
    return (
        daily_stats.withColumn("gap", greatest("gap", cross_day_gap))
        .groupBy("currency_name")
        .agg(*count_aggs, expr("max(gap) DIV 1000000 AS longest_gap_seconds"))
    )


def dq_log_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Count redelivered rows, resent events and events that arrived at least a day late, per log file."""
    events = LISTEN_LOG.read(spark, source)
    file_date = regexp_substr(
        "source_file", lit("[0-9]{4}-[0-9]{2}-[0-9]{2}")
    ).try_cast("date")
    days_late = greatest(datediff("file_date", "event_date"), lit(0))
    file_stats = (
        events.groupBy(*ARRIVAL_ORDER, utc_date("ts").alias("event_date"))
        .agg(count("*").alias("copies"))
        .groupBy("source_file", "event_date")
        .agg(F.sum("copies").alias("rows"), count("*").alias("lines"))
        .withColumn("file_date", file_date)
        .groupBy("source_file", "file_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("lines").alias("distinct_lines"),
            F.sum(when(days_late > 0, col("lines")).otherwise(0)).alias("late_lines"),
            F.max(days_late).alias("max_days_late"),
        )
    )
    # Attribute each distinct event to the first file that contains it. All other occurrences count as resent.
    distinct_events = events.groupBy(*(field.column for field in EVENT_FIELDS)).agg(
        F.min("source_file").alias("source_file")
    )
    first_seen_counts = distinct_events.groupBy("source_file").agg(
        count("*").alias("originals")
    )
    return file_stats.join(first_seen_counts, "source_file", "left").selectExpr(
        "source_file",
        "file_date",
        "row_count",
        "row_count - distinct_lines AS redelivered_rows",
        "distinct_lines - coalesce(originals, 0) AS resent_lines",
        "late_lines",
        "max_days_late",
    )
