"""Upgrade propensity model: predict which free-tier users will subscribe next month."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.times import DAY_MS
from starloom.moments import TimeLike, add_months, to_millis
from starloom.operators.timeline import Timeline
from starloom.plans.models.reports import publish_report
from starloom.plans.plays import SUBMIT_UPGRADE_PAGE, UPGRADE_PAGE, filter_user_events
from starloom.sources.music import ARRIVAL_ORDER, LISTEN_LOG
from starloom.steps import run_concurrently
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Warehouse

REPORT = Table(
    "upgrade_propensity_report", "users bigint, upgraded bigint, area_under_roc double"
)


def free_users_at(log: DataFrame, month: TimeLike) -> DataFrame:
    """Return free-tier users at the start of ``month``, with prior ``features`` and that month's ``upgraded`` label."""
    start_ms = to_millis(add_months(month, 0))
    end_ms = to_millis(add_months(month, 1))
    is_before_month = col("ts") < start_ms
    users = (
        filter_user_events(log)
        .filter(col("ts") < end_ms)
        .groupBy("user_id")
        .agg(
            max_by(
                "level",
                when(
                    is_before_month & isnotnull("level"), struct("ts", *ARRIVAL_ORDER)
                ),
            ).alias("level"),
            count_if(is_before_month).alias("events"),
            count_if(is_before_month & (col("page") == UPGRADE_PAGE)).alias("visits"),
            F.max(when(is_before_month, col("ts"))).alias("last_seen"),
            (
                count_if(~is_before_month & (col("page") == SUBMIT_UPGRADE_PAGE)) > 0
            ).alias("upgraded"),
        )
    )
    inactive_days = f"({start_ms} - double(last_seen)) / {DAY_MS}"
    features = expr(
        f"array(ln(events), log1p(visits), sqrt(visits / (events + 10)), log1p({inactive_days}))"
    )
    return materialize(
        users.filter("level = 'free'").select(
            "user_id", "upgraded", features.alias("features")
        )
    )


def with_upgrade_probability(users: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the predicted upgrade ``probability``, or a smoothed base rate if ``train_df`` has fewer than two classes."""
    num_total, num_upgraded = train_df.agg(count("*"), count_if("upgraded")).first()
    if num_upgraded in (0, num_total):
        return users.withColumn(
            "probability", lit((num_upgraded + 1) / (num_total + 2))
        )
    input_cols = {
        "features": array_to_vector(col("features")),
        "label": col("upgraded").cast("double"),
    }
    model = LogisticRegression(regParam=0.05, maxIter=15).fit(
        train_df.withColumns(input_cols)
    )
    scored = model.transform(users.withColumns(input_cols))
    return scored.withColumn("probability", vector_to_array(col("probability"))[1])


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    class_counts = (
        expr("count_if(upgraded) AS yes"),
        expr("count_if(NOT upgraded) AS no"),
    )
    counts_by_score = scored.groupBy("probability").agg(*class_counts)
    timeline = Timeline.by_period(
        counts_by_score, [], ["probability"], floor(col("probability") * 100_000)
    )
    return (
        timeline.with_running_sum("no_up_to", "no")
        .frame()
        .selectExpr(
            "coalesce(sum(yes + no), 0) AS users",
            "coalesce(sum(yes), 0) AS upgraded",
            "try_divide(sum(yes * (no_up_to - no / 2)), double(sum(yes)) * sum(no)) AS area_under_roc",
        )
    )


def upgrade_propensity(
    spark: SparkSession, source: str, target: str | None = None, *, month: TimeLike
) -> DataFrame:
    """Return the upgrade probability and actual outcome in ``month`` for users who start it on the free tier.

    The model is trained on the previous month's outcomes, so no data from ``month`` onward leaks into predictions.
    """
    log = LISTEN_LOG.read(spark, source)
    months = (month, add_months(month, -1))
    users, train_df = run_concurrently(
        spark, *(partial(free_users_at, log, start) for start in months)
    )
    scored = with_upgrade_probability(users, train_df).select(
        "user_id", "probability", "upgraded"
    )
    publish_report(Warehouse(spark, target), REPORT, area_under_roc(scored))
    return scored
