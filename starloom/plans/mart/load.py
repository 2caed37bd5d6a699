"""Full load of the crypto data mart."""

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.checks import QualityError, row_counts
from starloom.operators.constraints import split_required
from starloom.plans.mart import listings, prices, tweets
from starloom.plans.staging.folders import STAGED_PRICES
from starloom.sources.crypto import (
    COIN_LISTINGS,
    PRICE_BARS,
    SENTIMENT_LEXICON,
    TWEET_HITS,
)
from starloom.steps import run_concurrently
from starloom.storage.catalog import Catalog
from starloom.storage.tables import Table, Warehouse

REJECTED_PRICES = Table(
    "rejected_prices", f"{STAGED_PRICES.columns}, missing_columns string"
)
REJECTED_TWEETS = Table(
    "rejected_tweets", f"{tweets.STAGED_TWEETS.columns}, missing_columns string"
)

STAGING_TABLES = (STAGED_PRICES, listings.STAGED_COINS, tweets.STAGED_TWEETS)
MART_TABLES = (
    prices.PRICE_FACT,
    prices.BITCOIN_PRICES,
    prices.PRICE_TIMES,
    listings.LATEST_INFO_FACT,
    listings.TOP_COINS,
    tweets.TWEET_FACT,
    tweets.TWEET_USERS,
    tweets.USER_SENTIMENT,
)


class MartInputs(NamedTuple):
    """Input DataFrames for a mart load."""

    bars: DataFrame
    listings: DataFrame
    hits: DataFrame
    lexicon: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse, source: str) -> Self:
        """Read the four feeds from ``source``, quarantining malformed records in ``warehouse``."""
        feeds = (PRICE_BARS, COIN_LISTINGS, TWEET_HITS, SENTIMENT_LEXICON)
        return cls(
            *(feed.into(warehouse).read(warehouse.spark, source) for feed in feeds)
        )


def build_tweet_tables(staged: DataFrame) -> dict[Table, DataFrame]:
    """Build the tweet fact table, its two dimensions, and a reject table of tweets missing a required value."""
    valid, rejected = split_required(staged, "tweet_id", "tweet_user_id")
    dimensions = {
        table: table.by_name(valid).distinct()
        for table in (tweets.TWEET_USERS, tweets.USER_SENTIMENT)
    }
    return {tweets.TWEET_FACT: valid, REJECTED_TWEETS: rejected, **dimensions}


def append_to_mart(
    warehouse: Warehouse, inputs: MartInputs, skip_tables: Collection[Table] = ()
) -> None:
    """Refresh the staging tables and append their rows to all mart tables not in ``skip_tables``."""

    def append_tables(dfs_by_table: Mapping[Table, DataFrame]) -> None:
        writers = {
            table: partial(warehouse.append, table)
            for table in dfs_by_table
            if table not in skip_tables
        }
        if prices.PRICE_FACT in writers:
            writers[prices.PRICE_FACT] = partial(prices.append_price_fact, warehouse)
        run_concurrently(
            warehouse.spark,
            *(partial(write, dfs_by_table[table]) for table, write in writers.items()),
        )

    def load_prices() -> None:
        valid, rejected = split_required(
            warehouse.refresh(STAGED_PRICES, inputs.bars), "price_timestamp"
        )
        append_tables(
            {
                prices.PRICE_FACT: valid,
                **prices.build_price_dimensions(valid),
                REJECTED_PRICES: rejected,
            }
        )

    def load_coins() -> None:
        staged = listings.stage_coins(warehouse, inputs.listings, forget_earlier=True)
        append_tables(
            {
                listings.LATEST_INFO_FACT: staged,
                listings.TOP_COINS: listings.filter_top_ranked(staged),
            }
        )

    def load_tweets() -> None:
        append_tables(
            build_tweet_tables(
                tweets.stage_tweets(warehouse, inputs.hits, inputs.lexicon)
            )
        )

    run_concurrently(warehouse.spark, load_prices, load_coins, load_tweets)


def rebuild_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> dict[str, DataFrame]:
    """Drop, recreate and load all staging and mart tables, and return the eight mart tables keyed by name."""
    warehouse = Warehouse(spark, target)
    catalog = Catalog(warehouse)
    catalog.drop([*STAGING_TABLES, *MART_TABLES, REJECTED_PRICES, REJECTED_TWEETS])
    catalog.create(STAGING_TABLES + MART_TABLES)
    append_to_mart(warehouse, MartInputs.read(warehouse, source))
    return {table.name: warehouse.read(table) for table in MART_TABLES}


def check_not_empty(tables: Mapping[str, DataFrame], gate: bool) -> DataFrame:
    """Report ``row_count`` and ``passed`` per table. Empty tables fail, raising ``QualityError`` if ``gate`` is set."""
    report = row_counts(tables).withColumn("passed", col("row_count") > 0)
    if gate and (
        empty_tables := [
            row.table_name for row in report.filter("NOT passed").collect()
        ]
    ):
        raise QualityError(
            f"These tables of the mart are empty: {', '.join(sorted(empty_tables))}"
        )
    return report


def crypto_mart_load(
    spark: SparkSession, source: str, target: str | None = None, gate: bool = False
) -> DataFrame:
    """Rebuild the mart and report each table's row count, with ``passed`` set to true for non-empty tables.

    If ``gate`` is set, an empty table raises ``QualityError`` instead.
    """
    return check_not_empty(rebuild_mart(spark, source, target), gate)
