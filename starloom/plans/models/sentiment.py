"""A sentiment classifier trained on labelled tweets, in place of a paid service."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, concat_ws, expr, isnull, lit, when

from starloom.functions.text import words
from starloom.plans.models.reports import publish_report
from starloom.plans.social.search import get_latest_hits
from starloom.plans.social.sentiment import NEUTRAL
from starloom.sources.crypto import TWEET_HITS, TWEET_LABELS
from starloom.steps import run_concurrently
from starloom.storage import files
from starloom.storage.scratch import cached, materialize
from starloom.storage.tables import Table, Warehouse

MODEL_FOLDER = "sentiment_model"
REPORT = Table("sentiment_model_report", "test_tweets bigint, accuracy double")

# Number of hash buckets. Feature hashing covers every token regardless of vocabulary size.
_FEATURES = 2**16


def _with_tokens(tweets: DataFrame) -> DataFrame:
    """Tokenize the full text and append a language token so that ``tokens`` is never empty."""
    return tweets.withColumn(
        "tokens", array_append(words("text"), concat_ws("", lit("lang:"), "lang"))
    )


def train_classifier(labelled: DataFrame, features: int = _FEATURES) -> PipelineModel:
    """Fit an L1-regularized logistic regression that predicts ``sentiment`` from ``text`` and ``lang``."""
    with cached(_with_tokens(labelled).select("tokens", "sentiment")) as train_df:
        indexer = StringIndexer(
            inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted",
            labels=indexer.labels or [NEUTRAL],
        )
        if len(indexer.labels) < 2:
            return PipelineModel(
                [
                    SQLTransformer(
                        statement="SELECT *, 0D AS prediction FROM __THIS__"
                    ),
                    label_converter,
                ]
            )
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=features, binary=True
        )
        # Reduce regularization as the training set grows, so rarer tokens can get nonzero weights.
        reg_param = 0.1 / train_df.count() ** 0.5
        classifier = LogisticRegression(
            family="multinomial", regParam=reg_param, elasticNetParam=1.0, maxIter=25
        )
        return Pipeline(stages=[hashing_tf, classifier, label_converter]).fit(
            indexer.transform(train_df)
        )


def classify(model: PipelineModel, tweets: DataFrame) -> DataFrame:
    """Add the ``predicted`` sentiment column. Requires ``text`` and ``lang`` columns."""
    return model.transform(_with_tokens(tweets)).select(*tweets.columns, "predicted")


def load_classifier(target: str) -> PipelineModel:
    """Load the model that ``tweet_sentiment_model`` saved in ``target``."""
    return PipelineModel.load(files.join(target, MODEL_FOLDER))


def tweet_sentiment_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    features: int = _FEATURES,
) -> DataFrame:
    """Train and save a classifier, report its accuracy, and predict the sentiment of all tweets.

    Labelled tweets whose ID ends in 0 or 5 are held out as the test set and never seen in training.
    """
    warehouse = Warehouse(spark, target)
    labels = TWEET_LABELS.read(spark, source).withColumnRenamed("id_str", "tweet_id")
    is_held_out = expr("right(tweet_id, 1) IN ('0', '5')")
    data_split = (
        when(isnull("sentiment"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    latest = get_latest_hits(TWEET_HITS.read(spark, source), "text", "lang")
    tweets = materialize(
        latest.join(labels, "tweet_id", "left").withColumn("data_split", data_split)
    )

    model = train_classifier(tweets.filter("data_split = 'train'"), features)
    predictions = classify(model, tweets)
    metrics = predictions.filter("data_split = 'test' AND text <> ''").selectExpr(
        "count(*) AS test_tweets", "avg(int(predicted = sentiment)) AS accuracy"
    )
    run_concurrently(
        spark,
        lambda: model.write()
        .overwrite()
        .save(files.join(warehouse.root, MODEL_FOLDER)),
        lambda: publish_report(warehouse, REPORT, metrics),
    )
    return predictions.select("tweet_id", "data_split", "predicted")


def tweet_sentiment_rescore(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Predict the sentiment of all tweets using the classifier previously saved in ``target``."""
    tweets = get_latest_hits(TWEET_HITS.read(spark, source), "text", "lang")
    return classify(load_classifier(target), tweets).select("tweet_id", "predicted")
