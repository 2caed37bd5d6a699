"""Tweet tables for the mart: flatten search results into documents, the tweet fact table and its two dimensions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, expr

from starloom.functions.times import format_seconds, parse_time
from starloom.operators.survivors import last_per_key
from starloom.plans.social.sentiment import with_sentiment
from starloom.sources.crypto import SENTIMENT_LEXICON, TWEET_HITS
from starloom.storage.keyed import KeyedTable
from starloom.storage.tables import JSON, Table, Warehouse

# Maps each flattened tweet column to its field path in a search result.
TWEET_PATHS = {
    "tweet_id": "id_str",
    "tweet_user_id": "author.id",
    "name": "author.name",
    "nickname": "author.screen_name",
    "user_location": "author.location",
    "followers_count": "author.followers_count",
    "tweets_count": "author.statuses_count",
    "user_join_date": "author.created_at",
    "is_verified": "author.verified",
    "text": "text",
    "likes": "favorite_count",
    "retweets": "retweet_count",
    "tweet_date": "created_at",
    "tweet_location": "place.full_name",
    "source": "source",
    "search_term": "search_term",
}

_DATE_COLUMNS = ("user_join_date", "tweet_date")
_AUTHOR_COLUMNS = (
    "tweet_user_id string, name string, nickname string, user_location string, followers_count bigint, "
    "tweets_count bigint, user_join_date {date_type}, is_verified boolean"
)
_TWEET_COLUMNS = (
    f"tweet_id string, {_AUTHOR_COLUMNS}, text string, likes bigint, retweets bigint, "
    "tweet_date {date_type}, tweet_location string, source string, sentiment string, search_term string"
)
TWEET_DOCUMENTS = Table(
    "tweet_documents",
    f"{_TWEET_COLUMNS.format(date_type='string')}, hit_id bigint",
    file_format=JSON,
)
STAGED_TWEETS = Table("staged_tweets", _TWEET_COLUMNS.format(date_type="timestamp_ntz"))
TWEET_FACT = Table("crypto_tweet_fact_table", STAGED_TWEETS.columns)
TWEET_USERS = Table(
    "crypto_tweet_users",
    f"{_AUTHOR_COLUMNS.format(date_type='timestamp_ntz')}, source string",
)
USER_SENTIMENT = Table(
    "user_sentiment",
    "tweet_user_id string, name string, user_location string, followers_count bigint, tweets_count bigint, "
    "tweet_date timestamp_ntz, tweet_location string, sentiment string, search_term string",
)


def flatten_hits(hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten search results into tweet columns, keeping ``hit_id``, ``lang`` and any ``extra_cols``."""
    flattened = hits.selectExpr(
        "hit_id",
        "lang",
        *extra_cols,
        *(f"{path} AS {name}" for name, path in TWEET_PATHS.items()),
    )
    return flattened.withColumn("tweet_user_id", col("tweet_user_id").cast("string"))


def _latest(tweets: DataFrame) -> DataFrame:
    return last_per_key(tweets, ["tweet_id"], ["hit_id"])


def build_tweet_dimension(flat_hits: DataFrame, dimension: Table) -> DataFrame:
    """Build distinct dimension rows from the latest hit per tweet, skipping tweets whose latest hit has no author."""
    latest = _latest(flat_hits.select("tweet_id", "hit_id", *dimension.schema.names))
    return dimension.by_name(latest.filter("tweet_user_id IS NOT NULL")).distinct()


def _upsert_documents(
    warehouse: Warehouse,
    hits: DataFrame,
    lexicon: DataFrame,
    format_date: Callable[[str], Column],
    forget_earlier: bool,
) -> DataFrame:
    """Upsert one JSON document per tweet, keeping the one with the highest ``hit_id``, and return all documents."""
    documents = KeyedTable(warehouse, TWEET_DOCUMENTS, ("tweet_id",), _latest)
    labelled = with_sentiment(_latest(flatten_hits(hits)), lexicon)
    write = documents.overwrite if forget_earlier else documents.merge
    write(labelled.withColumns({name: format_date(name) for name in _DATE_COLUMNS}))
    return documents.read().drop("hit_id")


def stage_tweets(
    warehouse: Warehouse, hits: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Overwrite the documents using full-precision timestamps, stage them by field name, and return the staged rows."""
    documents = _upsert_documents(
        warehouse,
        hits,
        lexicon,
        lambda name: expr(f"string({name})"),
        forget_earlier=True,
    )
    return warehouse.refresh(
        STAGED_TWEETS,
        documents.withColumns({name: parse_time(name) for name in _DATE_COLUMNS}),
    )


def tweet_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert one flat JSON document per tweet, with its sentiment and the latest search term that matched it.

    Only hits for tweets created before ``run_date`` minus one day are ingested, so like counts have time to stabilize.
    """
    cutoff = date_sub("run_date", 1).cast("timestamp_ntz")
    warehouse = Warehouse(spark, target)
    eligible_hits = (
        TWEET_HITS.into(warehouse)
        .read(spark, source)
        .filter(col("created_at") < cutoff)
    )
    lexicon = SENTIMENT_LEXICON.into(warehouse).read(spark, source)
    return _upsert_documents(
        warehouse, eligible_hits, lexicon, format_seconds, forget_earlier=False
    )


def tweet_users_dim(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the dimension of distinct profile snapshots. Authors whose counts or app changed have multiple rows."""
    warehouse = Warehouse(spark, target)
    profiles = build_tweet_dimension(
        flatten_hits(TWEET_HITS.into(warehouse).read(spark, source)), TWEET_USERS
    )
    return warehouse.refresh(TWEET_USERS, profiles)


def user_sentiment_dim(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the dimension of tweet sentiment by user, time, location and search term."""
    warehouse = Warehouse(spark, target)
    hits, lexicon = (
        feed.into(warehouse).read(spark, source)
        for feed in (TWEET_HITS, SENTIMENT_LEXICON)
    )
    labelled = with_sentiment(flatten_hits(hits), lexicon)
    return warehouse.refresh(
        USER_SENTIMENT, build_tweet_dimension(labelled, USER_SENTIMENT)
    )
