"""Match plays to catalog songs. The log has title, artist and length, but no catalog ID."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from starloom.frames import create_dataframe
from starloom.functions.numbers import finite_or_null, toward_zero, whole_number
from starloom.operators.joins import dimension_join
from starloom.plans.plays import is_play
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG, UNNUMBERED_LISTEN_LOG

PLAY_KEY = ("song", "artist", "length")
CATALOG_KEY = ("title", "artist_name", "duration")


class MatchRule(StrEnum):
    """The join keys used to match a play to a catalog row, ordered from loosest to strictest."""

    TITLE = "title"
    TITLE_ARTIST = "title_artist"
    TITLE_ARTIST_SECOND = "title_artist_second"
    TITLE_ARTIST_LENGTH = "title_artist_length"

    def key(
        self, title_col: str, artist_col: str, length_col: str
    ) -> dict[str, Column]:
        """Return this rule's join key expressions by column name."""
        join_keys = {"_title": col(title_col)}
        if self is not MatchRule.TITLE:
            join_keys["_artist"] = col(artist_col)
        if self is MatchRule.TITLE_ARTIST_SECOND:
            join_keys["_length"] = toward_zero(length_col)
        if self is MatchRule.TITLE_ARTIST_LENGTH:
            join_keys["_length"] = col(length_col)
        return join_keys


def match_catalog(
    plays: DataFrame, catalog: DataFrame, rule: MatchRule, keep_unmatched: bool
) -> DataFrame:
    """Add ``song_id`` and ``artist_id`` to plays, with one row per matching catalog row. Null keys never match."""
    join_keys = rule.key(*CATALOG_KEY)
    songs = catalog.withColumns(join_keys).select(*join_keys, "song_id", "artist_id")
    join_type = "left" if keep_unmatched else "inner"
    return dimension_join(
        plays.withColumns(rule.key(*PLAY_KEY)), songs, list(join_keys), join_type
    ).drop(*join_keys)


def look_up_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join song and artist IDs onto plays. ``songs`` must be unique on title, artist and duration.

    Only the plays side can be skewed, which adaptive query execution handles, so each input is read once.
    """
    song_lookup = songs.select(*CATALOG_KEY, "song_id", "artist_id").toDF(
        *PLAY_KEY, "song_id", "artist_id"
    )
    return plays.join(song_lookup, list(PLAY_KEY), "left")


def songplays_whole_second_match(spark: SparkSession, source: str) -> DataFrame:
    """Match plays to the catalog on whole seconds, as integer staging columns would: 218.2 matches 218.9.

    Each play produces one row per matching catalog row, or a single row with null IDs if unmatched.
    """
    plays = (
        LISTEN_LOG.read(spark, source)
        .filter(is_play())
        .withColumn("length", whole_number("length"))
    )
    catalog = SONG_CATALOG.read(spark, source).withColumn(
        "duration", whole_number("duration")
    )
    plays_with_lineage = plays.select("source_file", "line_no", *PLAY_KEY)
    matched = match_catalog(
        plays_with_lineage, catalog, MatchRule.TITLE_ARTIST_LENGTH, keep_unmatched=True
    )
    return matched.selectExpr(
        "source_file", "line_no", "length AS whole_length", "song_id", "artist_id"
    )


def catalog_match_rates(spark: SparkSession, source: str) -> DataFrame:
    """Count the matched plays, ambiguous plays and resulting fact rows for each match rule.

    Both sides are counted per join key and the counts multiplied, which avoids materializing the join.
    """
    plays = (
        UNNUMBERED_LISTEN_LOG.read(spark, source)
        .filter(is_play())
        .selectExpr(*PLAY_KEY, "1L AS plays", "0L AS entries")
    )
    catalog_entries = SONG_CATALOG.read(spark, source).selectExpr(
        *CATALOG_KEY, "0L", "1L"
    )
    agg_exprs = [F.sum("plays").alias("plays"), F.sum("entries").alias("entries")]
    exact_key_counts = (
        plays.union(catalog_entries)
        .withColumn("length", finite_or_null("length"))
        .groupBy(*PLAY_KEY)
        .agg(*agg_exprs)
    )

    def build_key_struct(rule: MatchRule) -> Column:
        join_keys = {
            "_title": lit(""),
            "_artist": lit(""),
            "_length": lit(0.0),
        } | rule.key(*PLAY_KEY)
        return struct(
            lit(rule.value).alias("match_rule"),
            *(expr.alias(name) for name, expr in join_keys.items())
        )

    rule_key_counts = (
        exact_key_counts.select(
            inline(array(*map(build_key_struct, MatchRule))), "plays", "entries"
        )
        .groupBy("match_rule", "_title", "_artist", "_length")
        .agg(*agg_exprs)
        .withColumn(
            "entries",
            F.expr(
                "if(_title IS NULL OR _artist IS NULL OR _length IS NULL, 0, entries)"
            ),
        )
        .select("match_rule", "plays", "entries")
    )
    zero_counts = create_dataframe(
        spark,
        [(rule.value, 0, 0) for rule in MatchRule],
        rule_key_counts.schema.toDDL(),
    )
    return (
        rule_key_counts.union(zero_counts)
        .groupBy("match_rule")
        .agg(
            F.expr("sum(plays) AS plays"),
            F.expr("sum(if(entries > 0, plays, 0)) AS matched_plays"),
            F.expr("sum(if(entries > 1, plays, 0)) AS ambiguous_plays"),
            F.expr("sum(plays * entries) AS joined_rows"),
        )
    )
