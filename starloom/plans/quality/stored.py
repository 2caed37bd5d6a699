"""Audits of persisted warehouse and mart tables that can detect corrupt, duplicated or partial loads."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.audit import TableConstraints, audit, enforce_audit
from starloom.plans.mart import listings, prices, tweets
from starloom.plans.mart.stored import read_mart_tables
from starloom.plans.star.model import ARTISTS, SONGS, TIME, USERS
from starloom.plans.star.warehouse import SONGPLAY, STAR_TABLES
from starloom.storage.tables import Warehouse

WAREHOUSE_CONSTRAINTS = {
    SONGPLAY.name: TableConstraints(
        "songplay_id",
        required=("start_time", "user_id"),
        references={
            "user_id": USERS.name,
            "song_id": SONGS.name,
            "artist_id": ARTISTS.name,
        },
    ),
    USERS.name: TableConstraints("user_id"),
    SONGS.name: TableConstraints("song_id"),
    ARTISTS.name: TableConstraints("artist_id"),
    TIME.name: TableConstraints("start_time"),
}
MART_CONSTRAINTS = {
    prices.PRICE_FACT.name: TableConstraints("crypto_id"),
    prices.BITCOIN_PRICES.name: TableConstraints("price_timestamp"),
    prices.PRICE_TIMES.name: TableConstraints("price_timestamp"),
    listings.LATEST_INFO_FACT.name: TableConstraints(
        "crypto_id", references={"crypto_id": listings.TOP_COINS.name}
    ),
    listings.TOP_COINS.name: TableConstraints("crypto_id"),
    tweets.TWEET_FACT.name: TableConstraints(
        "tweet_id", references={"tweet_user_id": tweets.TWEET_USERS.name}
    ),
    tweets.TWEET_USERS.name: TableConstraints("tweet_user_id"),
    tweets.USER_SENTIMENT.name: TableConstraints("tweet_user_id"),
}


def warehouse_audit(spark: SparkSession, target: str, gate: bool = False) -> DataFrame:
    """Count nulls, duplicate keys and foreign key violations in the persisted warehouse tables.

    A missing table is treated as empty. If ``gate`` is set, the first failed check raises ``QualityError``.
    """
    warehouse = Warehouse(spark, target)
    report = audit(
        {table.name: warehouse.read_or_empty(table) for table in STAR_TABLES},
        WAREHOUSE_CONSTRAINTS,
    )
    return enforce_audit(report) if gate else report


def mart_audit(spark: SparkSession, target: str, gate: bool = False) -> DataFrame:
    """Count null keys, duplicate keys and foreign key violations in the persisted mart tables.

    Empty or missing tables are logged by name. If ``gate`` is set, the first failed check raises ``QualityError``.
    """
    report = audit(read_mart_tables(spark, target), MART_CONSTRAINTS)
    return enforce_audit(report) if gate else report
