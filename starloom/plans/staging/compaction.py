"""Compact the music app's raw files into Parquet so that downstream jobs avoid listing and parsing them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starloom.frames import union_all
from starloom.sources.feed import Feed
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG
from starloom.storage.ledger import Ledger
from starloom.storage.scratch import short_lived_scratch
from starloom.storage.tables import Table, Warehouse


def compact_feed(warehouse: Warehouse, feed: Feed, source: str) -> DataFrame:
    """Ingest new files, committing their rows and file names together, and return the full table."""
    spark, ledger = warehouse.spark, Ledger(warehouse)
    compacted_files = Table(f"{feed.name}_files", "source_file string")
    for batch in feed.backlog(spark, source, ledger.read(compacted_files)):
        with short_lived_scratch(spark):
            batch_df = feed.into(warehouse).read_files(spark, source, batch)
            ledger.commit(
                ledger.write({feed.table: batch_df, compacted_files: batch.names})
            )
    return ledger.read(feed.table)


def music_feeds_compact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new log and catalog files to their Parquet tables, and return each table's total file and row counts.

    Afterwards, ``target`` can be used as the source for all star schema loads, listening reports and streams.
    """
    feeds = (LISTEN_LOG, SONG_CATALOG)
    warehouse = Warehouse(spark, target)
    tables = [compact_feed(warehouse, feed, source) for feed in feeds]
    count_aggs = (
        count_distinct("source_file").alias("file_count"),
        count("*").alias("row_count"),
    )
    return union_all(
        df.agg(lit(feed.name).alias("feed"), *count_aggs)
        for feed, df in zip(feeds, tables, strict=True)
    )
