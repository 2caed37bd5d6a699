"""Tweet sentiment analysis using a lexicon or a caller-supplied model."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from starloom.operators.joins import skew_join
from starloom.operators.sizing import repartition_if_small
from starloom.operators.word_lists import count_polar_words
from starloom.plans.social.search import get_latest_hits
from starloom.sources.crypto import SENTIMENT_LEXICON, TWEET_HITS
from starloom.storage.scratch import materialize

# Sentiment labels, and the fallback message used when a tweet's language is unsupported.
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
MIXED = "MIXED"
NEUTRAL = "NEUTRAL"
UNDETECTED_SENTIMENT = "Unable to detect sentiment in this language"

# A model maps (text, language) to a label. For unsupported input, it returns None or raises ValueError.
Model = Callable[[str, str | None], str | None]


def with_sentiment(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the counts of positive and negative lexicon words in ``text``, and the derived ``sentiment`` label."""
    sentiment = (
        when(isnull("positive_words"), UNDETECTED_SENTIMENT)
        .when(expr("positive_words > 0 AND negative_words > 0"), MIXED)
        .when(expr("positive_words > 0"), POSITIVE)
        .when(expr("negative_words > 0"), NEGATIVE)
        .otherwise(NEUTRAL)
    )
    labelled_tweets = count_polar_words(tweets, lexicon).withColumn(
        "sentiment", sentiment
    )
    return labelled_tweets.fillna(0, ["positive_words", "negative_words"])


def sentiment_score() -> Column:
    """Map ``sentiment`` to 1 if positive, -1 if negative and 0 otherwise."""
    return (
        when(col("sentiment") == POSITIVE, 1)
        .when(col("sentiment") == NEGATIVE, -1)
        .otherwise(0)
    )


def tweet_sentiment_lexicon(spark: SparkSession, source: str) -> DataFrame:
    """Label each tweet using the lexicon for its language, with a fallback message for unsupported languages."""
    tweets = get_latest_hits(TWEET_HITS.read(spark, source), "lang", "text")
    labelled_tweets = with_sentiment(tweets, SENTIMENT_LEXICON.read(spark, source))
    return labelled_tweets.select(
        "tweet_id", "lang", "positive_words", "negative_words", "sentiment"
    )


def sentiment_by_term_day(spark: SparkSession, source: str) -> DataFrame:
    """Count tweets by search term, day and sentiment. A tweet counts toward every term that returned it."""
    tweets = get_latest_hits(
        TWEET_HITS.read(spark, source), "created_at", "lang", "text", per="search_term"
    )
    labelled_tweets = with_sentiment(
        tweets.filter("created_at IS NOT NULL"), SENTIMENT_LEXICON.read(spark, source)
    )
    labels = {
        "positive": POSITIVE,
        "negative": NEGATIVE,
        "mixed": MIXED,
        "neutral": NEUTRAL,
        "undetected": UNDETECTED_SENTIMENT,
    }
    daily_counts = labelled_tweets.groupBy(
        "search_term", col("created_at").cast("date").alias("tweet_date")
    ).agg(
        count("*").alias("tweets"),
        *(
            count_if(col("sentiment") == label).alias(name)
            for name, label in labels.items()
        ),
    )
    return daily_counts.withColumn(
        "net_sentiment", expr("try_divide(positive - negative, tweets - undetected)")
    )


def make_emoji_model_loader(
    positive_emojis: str = "🚀📈🎉😀", negative_emojis: str = "📉💀😢😡"
) -> Callable[[], Model]:
    """Return a loader for a minimal emoji-based model. The model returns None if the language is unknown."""
    labels = {
        (True, True): MIXED,
        (True, False): POSITIVE,
        (False, True): NEGATIVE,
        (False, False): NEUTRAL,
    }

    def classify(text: str, lang: str | None) -> str | None:
        if lang in (None, "und"):
            return None
        return labels[
            any(emoji in text for emoji in positive_emojis),
            any(emoji in text for emoji in negative_emojis),
        ]

    return lambda: classify


def with_model_sentiment(
    tweets: DataFrame, load_model: Callable[[], Model]
) -> DataFrame:
    """Add the ``sentiment`` predicted from ``text`` and ``lang``, or the fallback message for unsupported input.

    The model is loaded once per task. Inference may be slow or billed per call, so inputs are deduplicated and
    predictions are materialized before use. Any other error than a ``ValueError`` from the model fails the task,
    which Spark retries.
    """
    fallback = UNDETECTED_SENTIMENT

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()

        def predict(text: str, lang: str | None) -> str:
            try:
                return model(text, lang) or fallback
            except ValueError:
                return fallback

        for batch in batches:
            labels = map(predict, batch["text"].to_pylist(), batch["lang"].to_pylist())
            yield pa.record_batch(
                [batch["_question"], pa.array(labels, pa.string())],
                ["_question", "sentiment"],
            )

    text_col = coalesce("text", lit("")).alias("text")
    keyed_tweets = materialize(
        tweets.withColumn("_question", sha2(to_json(struct(text_col, "lang")), 256))
    )
    model_inputs = repartition_if_small(
        keyed_tweets.select("_question", text_col, "lang").distinct()
    )
    predictions = materialize(
        model_inputs.mapInArrow(predict_batches, "_question string, sentiment string")
    )
    return skew_join(keyed_tweets, predictions, ["_question"]).drop("_question")


def tweet_sentiment_external_model(
    spark: SparkSession, source: str, load_model: Callable[[], Model] | None = None
) -> DataFrame:
    """Label all tweets with the model returned by ``load_model``, defaulting to a minimal emoji-based model."""
    tweets = get_latest_hits(TWEET_HITS.read(spark, source), "lang", "text")
    return with_model_sentiment(tweets, load_model or make_emoji_model_loader()).select(
        "tweet_id", "lang", "sentiment"
    )
