"""Coin tables for the mart: flatten listing API responses and keep the latest record per coin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, posexplode, when

from starloom.functions.numbers import is_finite
from starloom.functions.times import parse_instant
from starloom.operators.survivors import last_per_key
from starloom.sources.crypto import COIN_LISTINGS
from starloom.storage.keyed import KeyedTable
from starloom.storage.tables import JSON, Table, Warehouse

TOP_RANK = 100
LISTING_ORDER = ("response_id", "position")

_COIN_COLUMNS = (
    "crypto_id bigint, cmc_rank int, name string, symbol string, date_added {date_type}, max_supply double, "
    "num_market_pairs bigint, curr_price double, curr_volume_24h double, total_supply double, circulating_supply double"
)
COIN_DOCUMENTS = Table(
    "coin_documents",
    f"{_COIN_COLUMNS.format(date_type='string')}, response_id bigint, position int",
    file_format=JSON,
)
STAGED_COINS = Table("staged_coins", _COIN_COLUMNS.format(date_type="timestamp"))
LATEST_INFO_FACT = Table("crypto_latest_info_fact_table", STAGED_COINS.columns)
TOP_COINS = Table(
    "cryptocurrency_top_100",
    "crypto_id bigint, cmc_rank int, name string, symbol string, curr_price double, curr_volume_24h double, "
    "total_supply double",
)


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Flatten listing responses to one row per entry, dropping entries with a null coin ID."""
    entries = listings.select(
        "response_id", "fetched_at", posexplode("coins").alias("position", "coin")
    )
    flattened = entries.filter("coin.id IS NOT NULL").selectExpr(
        *LISTING_ORDER,
        "fetched_at",
        "coin.*",
        "coin.quote.usd.price AS curr_price",
        "coin.quote.usd.volume_24h AS curr_volume_24h",
    )
    return flattened.withColumnRenamed("id", "crypto_id").drop("quote")


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each coin. Nulls are not filled from older entries."""
    return last_per_key(entries, ["crypto_id"], LISTING_ORDER)


def read_latest_coins(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the latest entry for each coin, selecting ``crypto_id`` followed by ``columns``."""
    entries = flatten_listings(COIN_LISTINGS.read(spark, source)).select(
        "crypto_id", *LISTING_ORDER, *columns
    )
    return latest_entries(entries).drop(*LISTING_ORDER)


def filter_top_ranked(coins: DataFrame) -> DataFrame:
    """Filter to coins whose stored rank is ``TOP_RANK`` or better. Delisted coins keep their last known rank."""
    return coins.filter(col("cmc_rank") <= TOP_RANK)


def stage_coins(
    warehouse: Warehouse, listings: DataFrame, forget_earlier: bool = False
) -> DataFrame:
    """Upsert each listed coin's JSON document, stage all documents by field name, and return the staging table."""
    documents = KeyedTable(warehouse, COIN_DOCUMENTS, ("crypto_id",), latest_entries)
    (documents.overwrite if forget_earlier else documents.merge)(
        flatten_listings(listings)
    )
    return warehouse.refresh(
        STAGED_COINS,
        documents.read().withColumn("date_added", parse_instant("date_added")),
    )


def coin_listing_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest document for each coin and load all documents into the latest-info fact table."""
    warehouse = Warehouse(spark, target)
    listings = COIN_LISTINGS.into(warehouse).read(spark, source)
    return warehouse.refresh(LATEST_INFO_FACT, stage_coins(warehouse, listings))


def top_ranked_coins_dim(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the dimension table of coins whose latest rank is 100 or better."""
    latest = read_latest_coins(spark, source, *TOP_COINS.schema.names[1:])
    return Warehouse(spark, target).refresh(TOP_COINS, filter_top_ranked(latest))


def coins_priced_100_up(
    spark: SparkSession, source: str, min_price: float = 100.0
) -> DataFrame:
    """Return the coins whose latest price is at least ``min_price`` dollars."""
    latest = read_latest_coins(
        spark, source, "name", "circulating_supply", "cmc_rank", "curr_price"
    )
    return latest.filter((col("curr_price") >= min_price) & ~isnan("curr_price"))


def top_ranked_price_range(spark: SparkSession, source: str) -> DataFrame:
    """Return the count of top-ranked coins with a finite price, and their min and max price in whole dollars."""
    priced = filter_top_ranked(
        read_latest_coins(spark, source, "cmc_rank", "curr_price")
    ).filter(is_finite("curr_price"))
    bounds = {"minimum": F.min("curr_price"), "maximum": F.max("curr_price")}
    # Guard against overflow: the cast alone would clamp 2**63 to the maximum bigint.
    int_bounds = (
        when(price < 2.0**63, price.try_cast("bigint")).alias(name)
        for name, price in bounds.items()
    )
    return priced.agg(count("*").alias("coins"), *int_bounds)
