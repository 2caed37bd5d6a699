"""Load a backlog of raw log files into the upsert star schema, tracking the outcome of every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.functions.numbers import floor_div
from starloom.functions.times import epoch_micros
from starloom.operators.constraints import split_required
from starloom.operators.sizing import repartition_if_small
from starloom.plans.plays import is_play
from starloom.plans.staging.documents import EVENT_PATHS
from starloom.plans.star.upsert import LOADED_LOG_FILES, USERS_WITH_LINEAGE, UpsertStar
from starloom.sources.json_fields import extract_fields
from starloom.sources.music import LOG_JSON_LINES
from starloom.storage.ledger import LOAD_NO
from starloom.storage.scratch import cached, short_lived_scratch
from starloom.storage.tables import Table

OUTCOMES = ("malformed", "skipped", "unusable", "loaded")
FILE_LOAD_STATS = Table(
    "log_file_accounts",
    f"source_file string, lines_read bigint, {', '.join(f'{name} bigint' for name in OUTCOMES)}, new_users bigint",
)
REJECTED_LINES = Table(
    "rejected_log_lines", f"{LOG_JSON_LINES.columns}, reason string, bad_field string"
)


def raw_backlog_load(
    spark: SparkSession, source: str, target: str | None = None, least_commits: int = 2
) -> DataFrame:
    """Load raw log files into the upsert star schema in batches, and return each file's line counts by outcome.

    Lines are validated against the staging table's strict types. Malformed lines and plays missing a timestamp or
    user id are written to ``rejected_log_lines``. A restart resumes after the last committed batch.
    """
    star = UpsertStar(spark, target)
    star.load_catalog(source)
    for batch in LOG_JSON_LINES.backlog(
        spark, source, star.read(LOADED_LOG_FILES), least=least_commits
    ):
        songs = star.song_lookup()
        with short_lived_scratch(spark), cached(
            _classify_lines(LOG_JSON_LINES.read_files(spark, source, batch))
        ) as lines:
            plays = lines.filter("outcome = 'loaded'")
            additions = {
                FILE_LOAD_STATS: _compute_file_stats(
                    lines, plays, star.ledger.read(USERS_WITH_LINEAGE)
                ),
                REJECTED_LINES: _get_rejected_lines(lines),
                LOADED_LOG_FILES: batch.names,
            }
            star.commit(additions | star.play_additions(plays, songs))
    return (
        star.ledger.read_numbered(FILE_LOAD_STATS)
        .withColumn("commit_no", col(LOAD_NO).cast("bigint"))
        .drop(LOAD_NO)
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and add an ``outcome`` column. Only rejected lines retain their raw text."""
    outcome = (
        when(isnotnull("reason"), "malformed")
        .when(~is_play().eqNullSafe(True), "skipped")
        .when(isnull("ts") | isnull("user_id"), "unusable")
        .otherwise("loaded")
    )
    classified = extract_fields(
        repartition_if_small(lines), "line", EVENT_PATHS
    ).withColumn("outcome", outcome)
    rejected_text = expr("if(outcome IN ('malformed', 'unusable'), line, NULL)")
    return classified.withColumns(
        {"line": rejected_text, "ts": floor_div(epoch_micros("ts"), 1000)}
    )


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    unusable = split_required(
        lines.filter("outcome = 'unusable'"), "ts", "user_id"
    ).offending
    with_reason = unusable.withColumns(
        {"reason": lit("missing_value"), "bad_field": col("missing_columns")}
    )
    return REJECTED_LINES.by_name(lines.filter("outcome = 'malformed'")).union(
        REJECTED_LINES.by_name(with_reason)
    )


def _compute_file_stats(
    lines: DataFrame, plays: DataFrame, existing_users: DataFrame
) -> DataFrame:
    outcome_counts = (count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    first_file_by_user = plays.groupBy("user_id").agg(
        F.min("source_file").alias("source_file")
    )
    new_user_counts = (
        first_file_by_user.join(existing_users, "user_id", "left_anti")
        .groupBy("source_file")
        .count()
    )
    file_stats = lines.groupBy("source_file").agg(
        count("*").alias("lines_read"), *outcome_counts
    )
    return file_stats.join(
        new_user_counts.withColumnRenamed("count", "new_users"), "source_file", "left"
    ).fillna(0)
