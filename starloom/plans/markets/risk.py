"""Risk metrics: volatility, maximum drawdown, return correlation and volume quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lag,
    log,
    min_by,
    struct,
    when,
)

from starloom.functions.numbers import non_negative
from starloom.functions.times import epoch_micros, from_epoch_micros
from starloom.operators.correlation import correlate_series
from starloom.operators.joins import skew_join
from starloom.operators.sketches import sketch_per_key
from starloom.operators.timeline import Timeline
from starloom.plans.markets.bars import (
    compute_daily_closes,
    daily_pair_window,
    last_close,
    read_bars,
)
from starloom.sources.crypto import PRICE_BARS
from starloom.storage.scratch import materialize

_PERCENTILES = (50, 90, 99)
# A KLL sketch of this size takes about 100 kB and has a normalised rank error below 0.07% at 99% confidence.
_SKETCH_SIZE = 4096


def compute_daily_return_stats(bars: DataFrame) -> DataFrame:
    """Compute the first, last, minimum and maximum close and intraday log return statistics per pair and date."""
    intraday_window = Window.partitionBy("currency_name", "price_date").orderBy(
        "price_timestamp"
    )
    returns = bars.withColumn(
        "move",
        F.abs(log(col("price_close") / lag("price_close").over(intraday_window))),
    )
    return returns.groupBy("currency_name", "price_date").agg(
        min_by("price_close", "price_timestamp").alias("first_close"),
        last_close(),
        F.min("price_close").alias("least_close"),
        F.max("price_close").alias("greatest_close"),
        count("move").alias("moves"),
        F.sum(col("move") * col("move")).alias("squares"),
        F.max("move").alias("largest"),
    )


def price_daily_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pair's daily realised volatility and largest move from the log returns between consecutive bars."""
    overnight_move = F.abs(
        log(col("first_close") / lag("price_close").over(daily_pair_window()))
    )
    daily_stats = compute_daily_return_stats(read_bars(spark, source)).withColumn(
        "overnight", overnight_move
    )
    return daily_stats.selectExpr(
        "currency_name",
        "price_date",
        "moves + int(overnight IS NOT NULL) AS return_count",
        "sqrt(coalesce(squares, 0) + coalesce(overnight * overnight, 0)) AS volatility",
        "greatest(largest, overnight) AS largest_move",
    ).filter("return_count > 0")


def price_max_drawdown(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pair's maximum drawdown, with its peak, trough and recovery timestamps."""
    pair_key = ["currency_name"]
    timestamp_us = epoch_micros("price_timestamp").alias("clock")
    closes = materialize(
        read_bars(spark, source).select(
            *pair_key, "price_date", timestamp_us, "price_close"
        )
    )
    # Negate the timestamp so that ties between peaks or drawdowns resolve to the earliest bar.
    tiebreaker = (-col("clock")).alias("earliness")
    timeline = Timeline.by_period(closes, pair_key, ["clock"], col("price_date"))
    peaks = timeline.with_running_max("peak", struct("price_close", tiebreaker)).frame()
    drawdown = struct(
        (1 - col("price_close") / col("peak.price_close")).alias("depth"),
        tiebreaker,
        "peak",
    )
    max_drawdowns = materialize(
        peaks.groupBy(*pair_key).agg(F.max(drawdown).alias("fall"))
    )
    is_recovered = expr(
        "clock > -fall.earliness AND price_close >= fall.peak.price_close"
    )
    return (
        skew_join(closes, max_drawdowns, pair_key)
        .groupBy(*pair_key)
        .agg(
            F.max("fall.depth").alias("max_drawdown"),
            from_epoch_micros(-F.max("fall.peak.earliness")).alias("peak_at"),
            from_epoch_micros(-F.max("fall.earliness")).alias("trough_at"),
            from_epoch_micros(F.min(when(is_recovered, col("clock")))).alias(
                "recovered_at"
            ),
        )
    )


def pair_return_correlation(
    spark: SparkSession, source: str, min_common_days: int = 10
) -> DataFrame:
    """Correlate the daily log returns of every two pairs with at least ``min_common_days`` days in common."""
    returns = compute_daily_closes(read_bars(spark, source)).filter(
        "growth IS NOT NULL"
    )
    log_returns = returns.selectExpr(
        "currency_name AS series", "unix_date(price_date) AS day", "ln(growth) AS value"
    )
    return correlate_series(log_returns, min_common_days).toDF(
        "currency_a", "currency_b", "common_days", "correlation"
    )


def approx_volume_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each pair's median, 90th and 99th percentile volume over all raw bars with a mergeable KLL sketch."""
    bars = PRICE_BARS.read(spark, source).filter(isnotnull(non_negative("volume")))
    build_sql = f"kll_sketch_agg_double(volume, {_SKETCH_SIZE})"
    merge_sql = f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})"
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}"
        for percentile in _PERCENTILES
    )
    return sketch_per_key(bars, ["currency_name"], build_sql, merge_sql).selectExpr(
        "currency_name", "row_count", *quantiles
    )
