"""Streaming jobs that build price candles from minute bars and upsert tweets from search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starloom.functions.times import MINUTE_MS, floor_time, week_start
from starloom.plans.markets.bars import ohlcv_aggregates, clean_bars
from starloom.sources.crypto import BAR_VALUE_COLUMNS, BARS_WITH_SOURCE_FILE, TWEET_HITS
from starloom.storage.keyed import KeyedTable
from starloom.storage.merging import MergeTable
from starloom.storage.tables import Table, Warehouse
from starloom.streaming.history import HistoryStore, history_table
from starloom.streaming.runner import run_file_stream

CANDLE_MS = 15 * MINUTE_MS

CANDLES = Table(
    "price_candles",
    f"currency_name string, window_start timestamp_ntz, {BAR_VALUE_COLUMNS}, bars bigint, week date",
    ("week",),
)
DELIVERED_BARS = history_table("delivered_bars", BARS_WITH_SOURCE_FILE.columns)

TWEETS = Table(
    "latest_tweets",
    "tweet_id string, search_term string, text string, likes bigint, retweets bigint, author_id bigint, "
    "hits bigint, first_run date, last_run date, hit_id bigint",
    sort_by=("tweet_id",),
)

_CANDLE_KEY = ["currency_name", "window_start", "week"]


def _with_window(bars: DataFrame) -> DataFrame:
    return bars.withColumn("window_start", floor_time("price_timestamp", CANDLE_MS))


def load_candles(warehouse: Warehouse, delivered: DataFrame, batch_id: int) -> None:
    """Recompute the candles affected by a batch from all their bars. A correction may also delete a candle."""
    history = HistoryStore(warehouse, DELIVERED_BARS, batch_id)
    timestamped_bars = delivered.filter("price_timestamp IS NOT NULL").withColumn(
        "day", col("price_timestamp").cast("date")
    )
    previous_bars = _with_window(history.earlier(timestamped_bars))
    new_bars = _with_window(history.record(timestamped_bars))
    affected_keys = new_bars.select(*_CANDLE_KEY).distinct()
    bars = clean_bars(
        previous_bars.join(affected_keys, _CANDLE_KEY, "left_semi").unionByName(
            new_bars
        )
    )
    by_candle = (
        _with_window(bars)
        .withColumn("week", week_start("price_date"))
        .groupBy(*_CANDLE_KEY)
    )
    candles = by_candle.agg(*ohlcv_aggregates(), count("*").alias("bars"))

    def replace_candles(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(affected_keys, _CANDLE_KEY, "left_anti").unionByName(
            candles
        )

    table = MergeTable(warehouse, CANDLES)
    table.change(lambda: table.folders_of(new_bars), replace_candles, batch_id)


def stream_price_candles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate minute bars into 15-minute candles, accepting arbitrarily late bars and corrections."""
    warehouse = Warehouse(spark, target)
    run_file_stream(
        BARS_WITH_SOURCE_FILE,
        source,
        ["*"],
        warehouse,
        CANDLES.name,
        load_candles,
        files_per_batch,
        interval,
    )
    return warehouse.read_or_empty(CANDLES).drop("week")


def _merge_tweets(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy("tweet_id").agg(
        F.max(
            struct("hit_id", "search_term", "text", "likes", "retweets", "author_id")
        ).alias("latest"),
        F.sum("hits").alias("hits"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
    return merged_df.select("*", "latest.*")


def _tweets_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, TWEETS, ("tweet_id",), _merge_tweets)


def load_tweets(warehouse: Warehouse, hits: DataFrame, batch_id: int) -> None:
    """Upsert a batch of search hits into the tweets table."""
    tweets = hits.selectExpr(
        "id_str AS tweet_id",
        "search_term",
        "text",
        "favorite_count AS likes",
        "retweet_count AS retweets",
        "author.id AS author_id",
        "1L AS hits",
        "run_date AS first_run",
        "run_date AS last_run",
        "hit_id",
    )
    _tweets_table(warehouse).merge(tweets, batch_id)


def stream_tweet_latest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest record for each tweet, with its hit count and first and last run dates."""
    warehouse = Warehouse(spark, target)
    columns = [
        "hit_id",
        "run_date",
        "search_term",
        "id_str",
        "text",
        "favorite_count",
        "retweet_count",
        "author",
    ]
    run_file_stream(
        TWEET_HITS,
        source,
        columns,
        warehouse,
        TWEETS.name,
        load_tweets,
        files_per_batch,
        interval,
    )
    return _tweets_table(warehouse).read().drop("hit_id")
