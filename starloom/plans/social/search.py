"""Tweet reports by search term."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by

from starloom.functions import ColumnOrName
from starloom.moments import TimeLike, current_hour, time_literal, to_datetime
from starloom.operators.ranking import top_per_group
from starloom.operators.survivors import last_per_key
from starloom.operators.word_lists import match_terms
from starloom.sources.crypto import SEARCH_TERMS, TWEET_HITS

# Maximum number of tweets that a single search may return.
MAX_TWEETS_PER_TERM = 5000


def get_latest_hits(
    hits: DataFrame, *columns: ColumnOrName, per: str | None = None
) -> DataFrame:
    """Return ``tweet_id``, ``hit_id`` and ``columns`` from the latest hit per tweet, or per tweet and ``per`` value."""
    keys = ["tweet_id", per] if per else ["tweet_id"]
    projected_hits = hits.withColumnRenamed("id_str", "tweet_id").select(
        *keys, "hit_id", *columns
    )
    return last_per_key(projected_hits, keys, ["hit_id"])


def tweet_term_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each tweet's full text against the search term list, and tag it with the first and last matching terms."""
    tweets = get_latest_hits(TWEET_HITS.read(spark, source), "text")
    matches = match_terms(tweets, SEARCH_TERMS.read(spark, source), "tweet_id")
    return matches.withColumnRenamed("last_term", "search_term")


def tweet_term_cap(
    spark: SparkSession,
    source: str,
    cap: int = MAX_TWEETS_PER_TERM,
    run_day: TimeLike | None = None,
) -> DataFrame:
    """Return each search term's latest ``cap`` tweets posted before the day preceding ``run_day`` (default: today)."""
    if not 0 < cap <= MAX_TWEETS_PER_TERM:
        raise ValueError(
            f"The cap must be from 1 to {MAX_TWEETS_PER_TERM} tweets, not {cap}"
        )
    cutoff = time_literal(
        to_datetime(run_day or current_hour()).date() - timedelta(days=1)
    )
    latest_hits = get_latest_hits(
        TWEET_HITS.read(spark, source), "created_at", per="search_term"
    )
    tweets = latest_hits.filter(col("created_at") < cutoff)
    latest_tweets = top_per_group(
        tweets,
        ["search_term"],
        [desc("created_at"), desc("tweet_id")],
        cap,
        "recency_rank",
    )
    return latest_tweets.select("search_term", "recency_rank", "tweet_id", "created_at")


def top_authors_per_term(
    spark: SparkSession, source: str, authors: int = 10
) -> DataFrame:
    """Return the top authors for each search term, ranked by total likes and retweets."""
    tweets = get_latest_hits(
        TWEET_HITS.read(spark, source),
        col("author.id").alias("author_id"),
        col("author.screen_name").alias("nickname"),
        col("author.followers_count"),
        expr("coalesce(favorite_count, 0) + coalesce(retweet_count, 0) AS engagement"),
        per="search_term",
    )
    author_stats = (
        tweets.filter("author_id IS NOT NULL")
        .groupBy("search_term", "author_id")
        .agg(
            max_by("nickname", "hit_id").alias("nickname"),
            max_by("followers_count", "hit_id").alias("followers_count"),
            count("*").alias("tweets"),
            F.sum("engagement").alias("engagement"),
        )
    )
    top_authors = top_per_group(
        author_stats,
        ["search_term"],
        [desc("engagement"), "author_id"],
        authors,
        "author_rank",
    )
    return top_authors.select(
        "search_term",
        "author_rank",
        "author_id",
        "nickname",
        "followers_count",
        "tweets",
        "engagement",
    )
