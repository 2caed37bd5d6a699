"""Investor overview: current price, recent price trend and tweet sentiment for each coin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, lower, max_by, min_by

from starloom.operators.joins import skew_join
from starloom.operators.survivors import last_per_key
from starloom.plans.markets.bars import delivered_bars, clean_bars
from starloom.plans.mart.listings import read_latest_coins
from starloom.plans.social.search import get_latest_hits
from starloom.plans.social.sentiment import sentiment_score, with_sentiment
from starloom.sources.crypto import SENTIMENT_LEXICON, TWEET_HITS
from starloom.steps import run_concurrently
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Warehouse

OVERVIEW = Table(
    "coin_overview",
    "crypto_id bigint, symbol string, cmc_rank int, curr_price double, as_of timestamp_ntz, low_30d double, "
    "high_30d double, return_30d double, tweets_7d bigint, mood_7d double",
)
TREND_DAYS, MOOD_DAYS = 30, 7


def coin_overview_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the overview table with each coin's latest price, 30-day price trend and 7-day tweet sentiment.

    Both windows end at the coin's latest listing time (exclusive). Tweets join on search term = coin symbol or name.
    """
    latest = read_latest_coins(
        spark, source, "symbol", "name", "cmc_rank", "curr_price", "fetched_at"
    )
    coins = materialize(latest.withColumnRenamed("fetched_at", "as_of"))
    trends, sentiment = run_concurrently(
        spark,
        lambda: _compute_price_trends(coins, delivered_bars(spark, source)),
        lambda: _aggregate_sentiment(
            coins, TWEET_HITS.read(spark, source), SENTIMENT_LEXICON.read(spark, source)
        ),
    )
    overview = (
        coins.join(trends, "crypto_id", "left")
        .join(sentiment, "crypto_id", "left")
        .fillna(0, "tweets_7d")
    )
    return Warehouse(spark, target).refresh(OVERVIEW, overview)


def _is_in_lookback_window(timestamp_col: str, days: int) -> Column:
    return expr(
        f"{timestamp_col} >= as_of - INTERVAL {days} DAYS AND {timestamp_col} < as_of"
    )


def _compute_price_trends(coins: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each coin's min close, max close and return, pruning bars before the earliest window at scan time."""
    (earliest_start,) = coins.selectExpr(
        f"string(min(as_of) - INTERVAL {TREND_DAYS} DAYS)"
    ).first()
    recent_bars = clean_bars(
        bars.filter(col("price_timestamp") >= lit(earliest_start).cast("timestamp_ntz"))
    )
    closes = materialize(
        recent_bars.select("currency_name", "price_timestamp", "price_close")
    )
    pairs = coins.selectExpr(
        "crypto_id", "as_of", "lower(symbol) || 'usd' AS currency_name"
    )
    price_ratio = max_by("price_close", "price_timestamp") / min_by(
        "price_close", "price_timestamp"
    )
    metrics = {
        "low_30d": F.min("price_close"),
        "high_30d": F.max("price_close"),
        "return_30d": price_ratio - 1,
    }
    in_window = skew_join(closes, pairs, ["currency_name"]).filter(
        _is_in_lookback_window("price_timestamp", TREND_DAYS)
    )
    return in_window.groupBy("crypto_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def _aggregate_sentiment(
    coins: DataFrame, hits: DataFrame, lexicon: DataFrame
) -> DataFrame:
    latest_hits = get_latest_hits(
        hits.withColumn("term", lower("search_term")),
        "created_at",
        "lang",
        "text",
        per="term",
    )
    scored = with_sentiment(latest_hits, lexicon).withColumn("score", sentiment_score())
    terms = coins.selectExpr(
        "crypto_id", "as_of", "explode(array(lower(symbol), lower(name))) AS term"
    )
    matched = skew_join(
        materialize(scored.select("term", "tweet_id", "hit_id", "created_at", "score")),
        terms,
        ["term"],
    )
    in_window = last_per_key(matched, ["crypto_id", "tweet_id"], ["hit_id"]).filter(
        _is_in_lookback_window("created_at", MOOD_DAYS)
    )
    return in_window.groupBy("crypto_id").agg(
        count("*").alias("tweets_7d"), avg("score").alias("mood_7d")
    )
