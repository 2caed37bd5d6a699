"""Profile the raw files in the landing zone before loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from starloom.frames import union_all
from starloom.functions.numbers import sum_or_zero
from starloom.functions.text import matches_glob
from starloom.operators.sizing import repartition_if_small
from starloom.sources.crypto import PRICE_CSV_LINES
from starloom.sources.json_fields import count_keys
from starloom.sources.music import EVENT_CSV_LINES, LOG_JSON_LINES, SONG_JSON_DOCS

# Each raw feed, its text column, and the glob patterns that loads use to select its files.
LANDING_PATTERNS = (
    (SONG_JSON_DOCS, "body", ("song_data/*/*/*/*.json", "song_data/**.json")),
    (LOG_JSON_LINES, "line", ("log_data/**.json",)),
    (EVENT_CSV_LINES, "line", ("event_data/*",)),
    (PRICE_CSV_LINES, "line", ("crypto_data/*.csv",)),
)


def count_by_pattern(
    records: DataFrame, text_column: str, patterns: Sequence[str]
) -> DataFrame:
    """Count the files, records and bytes matching each glob. Patterns are evaluated per file, not per record."""
    file_stats = records.groupBy("source_file").agg(
        count("*").alias("records"), F.sum(octet_length(text_column)).alias("bytes")
    )
    totals = []
    for pattern in patterns:
        is_match = matches_glob("source_file", pattern)
        totals.append(
            struct(
                lit(pattern).alias("pattern"),
                count_if(is_match).alias("file_count"),
                sum_or_zero(when(is_match, col("records"))).alias("record_count"),
                sum_or_zero(when(is_match, col("bytes"))).alias("byte_count"),
            )
        )
    return file_stats.agg(array(*totals).alias("totals")).select(inline("totals"))


def landing_file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count the files, records and bytes (excluding line endings) matching each load's glob pattern."""
    return union_all(
        count_by_pattern(feed.read(spark, source), column, patterns)
        for feed, column, patterns in LANDING_PATTERNS
    )


def log_schema_discovery(spark: SparkSession, source: str) -> DataFrame:
    """List the top-level keys and JSON types observed in the raw logs, and the first file containing each."""
    lines = repartition_if_small(
        LOG_JSON_LINES.read(spark, source).select("source_file", "line")
    )
    key_counts_by_file = count_keys(lines, "line")
    return key_counts_by_file.groupBy("field_name", "json_type").agg(
        F.sum("documents").alias("line_count"),
        count("*").alias("file_count"),
        F.min("source_file").alias("first_file"),
    )
