"""Listener segmentation by play count, artist variety, subscription tier and time of day."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
)

from starloom.functions.times import utc_hour
from starloom.plans.models.reports import publish_report
from starloom.plans.plays import filter_user_plays
from starloom.sources.music import UNNUMBERED_LISTEN_LOG
from starloom.steps import run_concurrently
from starloom.storage.scratch import cached, materialize
from starloom.storage.tables import Table, Warehouse

HABITS = ("log_plays", "variety", "paid_share", "evening_share")
REPORT = Table(
    "listener_segments_report",
    "segment int, users bigint, " + ", ".join(f"{name} double" for name in HABITS),
)

_EVENING_FROM_HOUR = 18
# A standard deviation at or below this is floating-point noise, so the feature is treated as constant.
_LEAST_SPREAD = 1e-12


def build_listening_features(events: DataFrame) -> DataFrame:
    """Build per-user features: log play count, distinct artists per play, and the shares of paid and evening plays."""
    play_count = count("*")
    return (
        filter_user_plays(events)
        .groupBy("user_id")
        .agg(
            log(play_count).alias("log_plays"),
            (count_distinct("artist") / play_count).alias("variety"),
            (count_if(col("level") == "paid") / play_count).alias("paid_share"),
            (count_if(utc_hour("ts") >= _EVENING_FROM_HOUR) / play_count).alias(
                "evening_share"
            ),
        )
    )


def with_segments(features_df: DataFrame, segments: int, starts: int) -> DataFrame:
    """Add ``segment`` from the lowest-cost of ``starts`` k-means runs on features scaled to unit variance."""
    stddevs = (
        features_df.agg(*(stddev_pop(name).alias(name) for name in HABITS))
        .first()
        .asDict()
    )
    scaled_cols = [
        col(name) / stddev
        for name, stddev in stddevs.items()
        if (stddev or 0) > _LEAST_SPREAD
    ]
    if not scaled_cols:
        return features_df.withColumn("segment", lit(0))
    vectorized = features_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    with cached(vectorized.select("features")) as train_df:
        estimators = (
            KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment")
            for seed in range(starts)
        )
        models = run_concurrently(
            features_df.sparkSession,
            *(partial(kmeans.fit, train_df) for kmeans in estimators),
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectorized)
        .drop("features")
    )


def listener_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segments: int = 5,
    starts: int = 4,
) -> DataFrame:
    """Return each listener's features and segment, and report each segment's size and feature means."""
    segmented = with_segments(
        materialize(
            build_listening_features(UNNUMBERED_LISTEN_LOG.read(spark, source))
        ),
        segments,
        starts,
    )
    feature_means = (avg(name).alias(name) for name in HABITS)
    metrics = segmented.groupBy("segment").agg(
        count("*").alias("users"), *feature_means
    )
    publish_report(Warehouse(spark, target), REPORT, metrics)
    return segmented
