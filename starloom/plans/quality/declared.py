"""Data quality checks for declared keys, NOT NULL constraints and column widths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.frames import tagged_union, union_all
from starloom.functions.times import epoch_micros, from_epoch_millis
from starloom.operators.checks import (
    Check,
    enforce_checks,
    reconcile_row_counts,
    run_checks,
)
from starloom.operators.constraints import (
    ValidationSplit,
    find_orphan_keys,
    find_duplicate_keys,
    split_required,
    count_width_overflows,
)
from starloom.plans.mart import listings, prices, tweets
from starloom.plans.plays import is_play, split_plays, numeric_user_id
from starloom.plans.star import model, scheduled
from starloom.sources.crypto import PRICE_BARS, TWEET_HITS
from starloom.sources.feed import Feed
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG, UNNUMBERED_LISTEN_LOG
from starloom.steps import run_concurrently
from starloom.storage.tables import Table, Warehouse

# Declared widths, in characters, of the target columns in a SQL warehouse.
DECLARED_WIDTHS = {
    UNNUMBERED_LISTEN_LOG: {
        "first_name": 25,
        "last_name": 25,
        "gender": 1,
        "level": 8,
        "artist": 256,
        "song": 256,
        "user_agent": 256,
    },
    SONG_CATALOG: {"artist_id": 50, "artist_name": 256, "title": 256},
    PRICE_BARS: {"currency_name": 15},
    TWEET_HITS: {"text": 380},
}


def dq_null_gate(
    spark: SparkSession,
    source: str,
    gate: bool = False,
    checks: Sequence[Check] = scheduled.NULL_KEY_CHECKS,
) -> DataFrame:
    """Run count checks against the star schema built without quarantining any rows, and report each result.

    If ``gate`` is set, the first failed check raises ``QualityError`` instead.
    """
    catalog = SONG_CATALOG.read(spark, source)
    play_events = UNNUMBERED_LISTEN_LOG.read(spark, source).filter(is_play())
    plays = play_events.withColumns(
        {"userid": numeric_user_id(), "start_time": from_epoch_millis("ts")}
    )
    star_tables = {
        "users": scheduled.USERS.by_position(model.get_distinct_users(play_events)),
        "songs": scheduled.SONGS.by_position(
            model.select_song_columns(catalog).distinct()
        ),
        "artists": scheduled.ARTISTS.by_position(
            model.select_artist_columns(catalog).distinct()
        ),
        "time": plays.select("start_time"),
        "songplays": plays,
    }
    report = run_checks(spark, star_tables, checks)
    if gate:
        enforce_checks(report.collect())
    return report


def dq_not_null_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine plays and catalog rows that are missing a required value, and list the quarantined rows."""
    warehouse = Warehouse(spark, target)
    plays = LISTEN_LOG.into(warehouse).read(spark, source).filter(is_play())
    catalog = SONG_CATALOG.into(warehouse).read(spark, source)

    def quarantine(
        feed: Feed, input_df: DataFrame, split: ValidationSplit
    ) -> DataFrame:
        passed_table = Table(f"{feed.name}_passed", feed.columns)
        quarantine_table = Table(
            f"{feed.name}_quarantine", f"{feed.columns}, missing_columns string"
        )
        warehouse.overwrite_all(
            {passed_table: split.passing, quarantine_table: split.offending}
        )
        reconcile_row_counts(
            input_df, warehouse.read(passed_table), warehouse.read(quarantine_table)
        )
        return warehouse.read(quarantine_table).withColumn(
            "source_table", lit(feed.name)
        )

    quarantined_dfs = run_concurrently(
        spark,
        lambda: quarantine(
            LISTEN_LOG,
            plays,
            split_required(plays, "ts", "session_id", user_id=numeric_user_id()),
        ),
        lambda: quarantine(
            SONG_CATALOG, catalog, split_required(catalog, "song_id", "artist_id")
        ),
    )
    return union_all(quarantined_dfs).select(
        "source_table", "source_file", "line_no", "missing_columns"
    )


def dq_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate primary keys and their row counts in the dimensions built from distinct rows."""
    catalog = SONG_CATALOG.read(spark, source)
    bitcoin_bars = prices.get_distinct_pair_bars(PRICE_BARS.read(spark, source))
    authors = tweets.build_tweet_dimension(
        tweets.flatten_hits(TWEET_HITS.read(spark, source)), tweets.TWEET_USERS
    )
    dimensions = {
        model.USERS: (
            model.get_distinct_users(UNNUMBERED_LISTEN_LOG.read(spark, source)),
            col("user_id"),
        ),
        model.SONGS: (model.get_distinct_songs(catalog), col("song_id")),
        model.ARTISTS: (model.get_distinct_artists(catalog), col("artist_id")),
        prices.BITCOIN_PRICES: (bitcoin_bars, epoch_micros("price_timestamp")),
        tweets.TWEET_USERS: (authors, col("tweet_user_id")),
    }
    duplicates = {
        table.name: find_duplicate_keys(df, key.cast("string"))
        for table, (df, key) in dimensions.items()
    }
    return tagged_union("table_name", duplicates)


def dq_foreign_keys(
    spark: SparkSession, source: str, *, users_loaded_from: str
) -> DataFrame:
    """Report fact table foreign keys that have no matching dimension row, without failing the run.

    Both relationships have orphans by design: the scheduled load overwrites its users with those from the latest
    folder, ``users_loaded_from``, and the coin dimension contains only the top-ranked coins.
    """
    plays = split_plays(UNNUMBERED_LISTEN_LOG.read(spark, source)).passing
    users = plays.filter(col("source_file").startswith(users_loaded_from))
    coins = listings.read_latest_coins(spark, source, "cmc_rank")
    orphan_keys = {
        "songplays.user_id": find_orphan_keys(plays, users, "user_id"),
        "crypto_latest_info.crypto_id": find_orphan_keys(
            coins, listings.filter_top_ranked(coins), "crypto_id"
        ),
    }
    return tagged_union("reference_name", orphan_keys)


def dq_column_widths(spark: SparkSession, source: str) -> DataFrame:
    """Count the values that exceed their column's declared width, in characters and in bytes."""
    overflows = {
        feed.name: count_width_overflows(feed.read(spark, source), widths)
        for feed, widths in DECLARED_WIDTHS.items()
    }
    return tagged_union("table_name", overflows)
