"""Read, deduplicate and validate price bars, and aggregate them into candles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lead, max_by, min_by, struct, when

from starloom.functions import all_of
from starloom.functions.numbers import is_finite, non_negative, sum_or_zero
from starloom.sources.crypto import (
    BAR_VALUE_FIELDS,
    BARS_WITH_SOURCE_FILE,
    PRICE_BARS,
    PRICE_FIELDS,
)


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the latest bar per pair and minute if all its prices are finite and positive, and add ``price_date``."""
    has_valid_prices = all_of(
        is_finite(name) & (col(name) > 0) for name in PRICE_FIELDS
    )
    # Flag invalid bars with a null close, so reports that only need the close don't shuffle the other prices.
    flagged = raw_bars.withColumn(
        "price_close", when(has_valid_prices, col("price_close"))
    )
    by_minute = flagged.filter("price_timestamp IS NOT NULL").groupBy(
        "currency_name", "price_timestamp"
    )
    # Rows that tie on arrival order are exact duplicates, so a per-column max_by yields a consistent row.
    arrival_order = (
        struct("source_file", "line_no")
        if "source_file" in raw_bars.columns
        else col("line_no")
    )
    latest = by_minute.agg(
        *(max_by(name, arrival_order).alias(name) for name in BAR_VALUE_FIELDS)
    )
    return latest.filter("price_close IS NOT NULL").withColumn(
        "price_date", col("price_timestamp").cast("date")
    )


def delivered_bars(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw bars with their arrival order columns.

    In a table source, ``line_no`` alone orders each pair's bars, which allows a faster aggregation.
    """
    return (
        PRICE_BARS if PRICE_BARS.is_table(spark, source) else BARS_WITH_SOURCE_FILE
    ).read(spark, source)


def read_bars(spark: SparkSession, source: str) -> DataFrame:
    """Read the deduplicated, valid bars from a source."""
    return clean_bars(delivered_bars(spark, source))


def last_close() -> Column:
    """Return an aggregate expression for the ``price_close`` of a group's latest bar."""
    return max_by("price_close", "price_timestamp").alias("price_close")


def ohlcv_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's open, close, high, low and total valid volume."""
    return [
        min_by("price_open", "price_timestamp").alias("price_open"),
        last_close(),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        sum_or_zero(non_negative("volume")).alias("volume"),
    ]


def daily_pair_window() -> WindowSpec:
    """Return a window over daily rows, partitioned by pair and ordered by date."""
    return Window.partitionBy("currency_name").orderBy("price_date")


def value_at_day_offset(column: str, day_offset: int) -> Column:
    """Return ``column`` on the previous (-1) or next (1) calendar day, or null if the pair has no row for that day."""
    offset_row = lead(struct("price_date", column), day_offset).over(
        daily_pair_window()
    )
    return when(
        datediff(offset_row["price_date"], "price_date") == day_offset,
        offset_row[column],
    )


def compute_daily_closes(bars: DataFrame) -> DataFrame:
    """Compute each pair's daily ``price_close`` and its ``growth`` factor over the previous calendar day."""
    closes = bars.groupBy("currency_name", "price_date").agg(last_close())
    return closes.withColumn(
        "growth", col("price_close") / value_at_day_offset("price_close", -1)
    )
