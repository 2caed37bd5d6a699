"""Price history for the mart: parse downloaded files and load the price fact table and its two dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, isnotnull, split, url_encode

from starloom.functions.numbers import parse_decimal, parse_digits
from starloom.functions.text import file_stem
from starloom.functions.times import WeekdayFormat, calendar_parts, from_epoch_millis
from starloom.moments import TimeLike, time_literal
from starloom.operators.joins import skew_join
from starloom.operators.numbering import next_id, with_dense_ids
from starloom.sources.crypto import (
    BAR_COLUMNS,
    BAR_VALUE_FIELDS,
    PRICE_BARS,
    PRICE_CSV_LINES,
)
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.tables import CSV, Table, Warehouse

BITCOIN_PAIR = "btcusd"

# Maps each bar column to its header name in the source CSV files.
SOURCE_COLUMN_MAPPING = {
    "price_timestamp": "time",
    "price_open": "open",
    "price_close": "close",
    "price_high": "high",
    "price_low": "low",
    "volume": "volume",
}

# Written to the folder that PRICE_BARS reads, so the prepare job's target can be used as a source for the mart.
PREPARED_PRICES = Table(
    PRICE_BARS.raw.folder,
    f"{BAR_COLUMNS}, pair string",
    ("pair",),
    file_format=CSV,
    keeps_order=True,
)
PRICE_FACT = Table(
    "crypto_historical_info_fact_table", f"crypto_id bigint, {BAR_COLUMNS}"
)
BITCOIN_PRICES = Table(
    "bitcoin_historical_price", BAR_COLUMNS, sort_by=("price_timestamp",)
)
PRICE_TIMES = Table(
    "crypto_price_timestamp",
    "price_timestamp timestamp_ntz, hours int, day int, week int, month int, year int, weekday int",
)


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into price bars using each file's own header. Unparseable fields become null.

    Rows are sorted by ``pair`` (the URL-encoded currency name), then source order, as later bars correct earlier ones.
    """
    lines = lines.filter(col("source_file").endswith(".csv"))
    positions = (
        array_position(split("line", ","), name).cast("int").alias(name)
        for name in SOURCE_COLUMN_MAPPING.values()
    )
    headers = materialize(
        lines.filter("line_no = 1").select(
            "source_file", col("line").alias("header"), *positions
        )
    )
    records = (
        skew_join(
            lines.filter("line_no <> 1 AND line <> ''"),
            headers,
            ["source_file"],
            "left",
        )
        .filter("NOT line <=> header")
        .withColumn("pair", url_encode(file_stem("source_file")))
        .orderBy("pair", "source_file", "line_no")
        .withColumn("fields", split("line", ","))
    )
    raw_values = {
        column: get("fields", col(name) - 1)
        for column, name in SOURCE_COLUMN_MAPPING.items()
    }
    return records.select(
        from_epoch_millis(
            parse_digits(raw_values["price_timestamp"], max_digits=14)
        ).alias("price_timestamp"),
        *(parse_decimal(raw_values[name]).alias(name) for name in BAR_VALUE_FIELDS),
        file_stem("source_file").alias("currency_name"),
        "pair",
    )


def append_price_fact(warehouse: Warehouse, bars: DataFrame) -> None:
    """Append all timestamped bars, including duplicates and corrections, continuing the gapless ID sequence."""
    first_id = (
        next_id([warehouse.read(PRICE_FACT)], "crypto_id")
        if warehouse.has_data(PRICE_FACT)
        else 0
    )
    valid_bars = bars.filter("price_timestamp IS NOT NULL").drop("line_no")
    with short_lived_scratch(warehouse.spark):
        warehouse.append(PRICE_FACT, with_dense_ids(valid_bars, "crypto_id", first_id))


def _filter_pair_bars(bars: DataFrame, pair: str) -> DataFrame:
    return bars.filter((col("currency_name") == pair) & isnotnull("price_timestamp"))


def get_distinct_pair_bars(bars: DataFrame, pair: str = BITCOIN_PAIR) -> DataFrame:
    """Return the distinct bars for a currency pair, excluding null timestamps."""
    return BITCOIN_PRICES.by_name(_filter_pair_bars(bars, pair)).distinct()


def build_price_time_dim(bars: DataFrame) -> DataFrame:
    """Build the time dimension, with calendar attributes for each distinct bar timestamp."""
    ts_col = "price_timestamp"
    timestamps = bars.select(ts_col).filter(isnotnull(ts_col)).distinct()
    return PRICE_TIMES.by_position(
        timestamps.select(
            ts_col, *calendar_parts(ts_col), WeekdayFormat.SUNDAY_ZERO.of(ts_col)
        )
    )


def build_price_dimensions(bars: DataFrame) -> dict[Table, DataFrame]:
    """Build the bitcoin price and time dimensions from ``bars``, keyed by target table."""
    return {
        BITCOIN_PRICES: get_distinct_pair_bars(bars),
        PRICE_TIMES: build_price_time_dim(bars),
    }


def price_history_prepare(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Normalize the downloaded price files to CSV partitioned by pair, and read back the result."""
    bars = parse_price_lines(PRICE_CSV_LINES.read(spark, source))
    return (
        Warehouse(spark, target)
        .refresh(PREPARED_PRICES, bars)
        .drop("pair")
        .fillna("", "currency_name")
    )


def price_fact_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append all timestamped bars to the price fact table, continuing its ID sequence, and return the full table."""
    warehouse = Warehouse(spark, target)
    append_price_fact(warehouse, PRICE_BARS.read(spark, source))
    return warehouse.read(PRICE_FACT)


def bitcoin_price_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    after: TimeLike | None = None,
) -> DataFrame:
    """Write all distinct bitcoin bars and return them, filtering the result to bars later than ``after`` if given."""
    history = Warehouse(spark, target).refresh(
        BITCOIN_PRICES, get_distinct_pair_bars(PRICE_BARS.read(spark, source))
    )
    return (
        history.filter(col("price_timestamp") > time_literal(after))
        if after
        else history
    )


def price_time_dim(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the time dimension with every minute for which any pair has a bar."""
    return Warehouse(spark, target).refresh(
        PRICE_TIMES, build_price_time_dim(PRICE_BARS.read(spark, source))
    )


def price_history_preview(
    spark: SparkSession, source: str, pair: str = "ethusd", rows: int = 100
) -> DataFrame:
    """Preview the earliest raw bars for a currency pair, including duplicates and corrections."""
    bars = _filter_pair_bars(PRICE_BARS.read(spark, source), pair)
    earliest = bars.orderBy("price_timestamp", "line_no").limit(rows)
    value_cols = ("price_close", "price_high", "price_low", "price_open", "volume")
    return earliest.select("currency_name", "price_timestamp", *value_cols)
