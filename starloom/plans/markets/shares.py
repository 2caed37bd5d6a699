"""Daily market share by coin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, try_divide

from starloom.functions.numbers import non_negative
from starloom.operators.survivors import last_per_key
from starloom.plans.mart.listings import LISTING_ORDER, flatten_listings
from starloom.sources.crypto import COIN_LISTINGS
from starloom.storage.scratch import materialize


def coin_market_share_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute each coin's daily market cap, market share and rank gain from its last listing entry of the day."""
    entries = flatten_listings(COIN_LISTINGS.read(spark, source)).select(
        "crypto_id",
        col("fetched_at").cast("date").alias("listing_date"),
        "cmc_rank",
        (non_negative("curr_price") * non_negative("circulating_supply")).alias(
            "market_cap"
        ),
        *LISTING_ORDER,
    )
    daily_entries = materialize(
        last_per_key(entries, ["crypto_id", "listing_date"], LISTING_ORDER).drop(
            *LISTING_ORDER
        )
    )
    daily_totals = daily_entries.groupBy("listing_date").agg(
        F.sum("market_cap").alias("market")
    )
    previous_rank = lag("cmc_rank").over(
        Window.partitionBy("crypto_id").orderBy("listing_date")
    )
    with_rank_gain = daily_entries.withColumn(
        "rank_gain", previous_rank.cast("bigint") - col("cmc_rank")
    )
    # Broadcast the totals (only one row per date); shuffling by date would put all of a date's coins in one task.
    return with_rank_gain.join(broadcast(daily_totals), "listing_date").select(
        *daily_entries.columns,
        try_divide("market_cap", "market").alias("market_share"),
        "rank_gain",
    )
