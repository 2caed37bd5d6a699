"""Price series for charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    try_divide,
)

from starloom.functions.numbers import floor_div, non_negative
from starloom.functions.times import DAY_MS, HOUR_MS, epoch_micros, from_epoch_millis
from starloom.operators.timeline import with_rolling_stats
from starloom.plans.markets.bars import ohlcv_aggregates, last_close, read_bars

_HOUR_US = HOUR_MS * 1000
_DAY_US = DAY_MS * 1000
_HOURS_PER_CHUNK = 1024


def price_daily_candles(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate minute bars into daily OHLCV candles, with the volume-weighted average close (VWAP)."""
    volume = non_negative("volume")
    vwap = try_divide(F.sum(col("price_close") * volume), F.sum(volume))
    by_day = read_bars(spark, source).groupBy("currency_name", "price_date")
    return by_day.agg(*ohlcv_aggregates(), vwap.alias("vwap"), count("*").alias("bars"))


def price_moving_average(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pair's trailing 1-hour and 24-hour average close at every bar. Missing minutes are not filled."""
    bar_columns = ["currency_name", "price_timestamp", "price_close"]
    closes = read_bars(spark, source).select(
        *bar_columns, epoch_micros("price_timestamp").alias("clock")
    )
    for name, window_us in (("hour", _HOUR_US), ("day", _DAY_US)):
        closes = with_rolling_stats(
            closes, ["currency_name"], "clock", window_us, "price_close", name
        )
    return closes.selectExpr(
        *bar_columns,
        "hour.mean AS mean_1h",
        "day.mean AS mean_24h",
        "day.count AS bars_24h",
    )


def price_hourly_filled(spark: SparkSession, source: str) -> DataFrame:
    """Resample each pair to hourly closes, forward-filling gaps and reporting each close's age in ``hours_stale``."""
    hourly_closes = (
        read_bars(spark, source)
        .groupBy(
            "currency_name",
            floor_div(epoch_micros("price_timestamp"), _HOUR_US).alias("hour"),
        )
        .agg(last_close(), count("*").alias("bars"))
    )
    hours_to_next = lead("hour").over(
        Window.partitionBy("currency_name").orderBy("hour")
    ) - col("hour")
    # Fill gaps in chunks to keep the arrays small even if an outlier timestamp creates a gap of centuries.
    filled = (
        hourly_closes.withColumn("idle", coalesce(hours_to_next - 1, lit(0)))
        .withColumn("stretch", expr(f"explode(sequence(0, idle, {_HOURS_PER_CHUNK}))"))
        .withColumn(
            "stretch_end", least(col("stretch") + (_HOURS_PER_CHUNK - 1), "idle")
        )
        .withColumn("hours_stale", explode(sequence("stretch", "stretch_end")))
    )
    return filled.select(
        "currency_name",
        from_epoch_millis((col("hour") + col("hours_stale")) * HOUR_MS).alias(
            "hour_start"
        ),
        "price_close",
        expr("if(hours_stale = 0, bars, 0) AS bars"),
        "hours_stale",
    )
