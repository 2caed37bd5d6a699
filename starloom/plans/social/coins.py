"""Join tweets about a coin to its USD price. For example, the search term ``BTC`` maps to the pair ``btcusd``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, count, lit, lower

from starloom.operators.joins import skew_join
from starloom.operators.timeline import join_as_of
from starloom.plans.markets.bars import (
    compute_daily_closes,
    delivered_bars,
    value_at_day_offset,
    read_bars,
    clean_bars,
)
from starloom.plans.social.search import get_latest_hits
from starloom.plans.social.sentiment import sentiment_score, with_sentiment
from starloom.sources.crypto import SENTIMENT_LEXICON, TWEET_HITS
from starloom.storage.scratch import materialize


def _read_hits_with_pair(spark: SparkSession, source: str) -> DataFrame:
    return TWEET_HITS.read(spark, source).withColumn(
        "currency_name", concat(lower("search_term"), lit("usd"))
    )


def sentiment_vs_price(spark: SparkSession, source: str) -> DataFrame:
    """Join each coin's daily mean of tweet sentiment scores (1, 0 or -1) to its same-day and next-day returns."""
    join_keys = ["currency_name", "price_date"]
    tweets = get_latest_hits(
        _read_hits_with_pair(spark, source),
        "created_at",
        "lang",
        "text",
        per="currency_name",
    )
    daily_sentiment = (
        with_sentiment(tweets, SENTIMENT_LEXICON.read(spark, source))
        .groupBy("currency_name", col("created_at").cast("date").alias("price_date"))
        .agg(count("*").alias("tweets"), avg(sentiment_score()).alias("mean_score"))
    )
    daily_returns = compute_daily_closes(read_bars(spark, source)).select(
        *join_keys,
        (col("growth") - 1).alias("day_return"),
        (value_at_day_offset("growth", 1) - 1).alias("next_day_return")
    )
    return daily_sentiment.join(daily_returns, join_keys)


def tweet_price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each tweet about a traded coin to the latest price bar that had closed when it was posted."""
    join_keys = ["currency_name"]
    raw_bars = delivered_bars(spark, source)
    hits = _read_hits_with_pair(spark, source).select(
        *join_keys, "id_str", "hit_id", "created_at"
    )
    common_pairs = materialize(
        raw_bars.select(*join_keys)
        .distinct()
        .join(hits.select(*join_keys).distinct(), join_keys)
    )
    coin_hits = skew_join(hits, common_pairs, join_keys, "left_semi")
    tweets = get_latest_hits(coin_hits, "created_at", per="currency_name").drop(
        "hit_id"
    )
    quotes = clean_bars(
        skew_join(raw_bars, common_pairs, join_keys, "left_semi")
    ).selectExpr(
        *join_keys,
        "price_timestamp + INTERVAL 1 MINUTE AS created_at",
        "price_timestamp",
        "price_close"
    )
    return join_as_of(tweets, quotes, join_keys, "created_at", "tweet_id")
