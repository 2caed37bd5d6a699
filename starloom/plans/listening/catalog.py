"""Catalogue cleanup: fuzzy matching of song titles and entity resolution for artists with multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower, trim

from starloom.functions.text import normalise
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_join
from starloom.operators.near_match import nearest_within_distance
from starloom.plans.plays import is_play, has_song_and_artist
from starloom.sources.music import SONG_CATALOG, UNNUMBERED_LISTEN_LOG
from starloom.storage.scratch import materialize


def catalog_near_matches(
    spark: SparkSession, source: str, max_distance: int = 2
) -> DataFrame:
    """List played songs missing from the catalogue, each with the closest title by the same artist, if any.

    Matching ignores case and spacing, and allows an edit distance of up to ``max_distance`` on the title.
    """
    catalog = SONG_CATALOG.read(spark, source).selectExpr(
        "song_id", "artist_name AS artist", "title AS song"
    )
    plays = UNNUMBERED_LISTEN_LOG.read(spark, source).filter(
        is_play() & has_song_and_artist()
    )
    play_counts = plays.groupBy("artist", "song").agg(count("*").alias("plays"))
    unmatched = play_counts.join(
        catalog.drop("song_id").distinct(), ["artist", "song"], "left_anti"
    )
    normalised = materialize(
        unmatched.withColumns(
            {"name": normalise("artist"), "sought": normalise("song")}
        )
    )
    titles = (
        catalog.filter("song_id IS NOT NULL")
        .groupBy(normalise("artist").alias("name"), normalise("song").alias("title"))
        .agg(F.min("song_id").alias("song_id"))
    )
    join_keys = ["name", "sought"]
    queries = normalised.select(*join_keys).distinct()
    nearest = nearest_within_distance(
        queries, titles, "name", "sought", "title", "song_id", max_distance
    )
    return normalised.join(nearest, join_keys, "left").select(
        "artist", "song", "plays", "song_id", "distance"
    )


def artist_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group artist ids transitively linked by shared names, using the smallest artist id as the group id."""
    catalog = SONG_CATALOG.read(spark, source).filter("artist_id <> ''")
    names = materialize(
        catalog.select("artist_id", trim(lower("artist_name")).alias("name")).distinct()
    )
    valid_names = names.filter("name <> ''")
    # Linking each id to the smallest id with the same name gives the same components as linking every pair.
    edges = skew_join(
        valid_names,
        valid_names.groupBy("name").agg(F.min("artist_id").alias("least")),
        ["name"],
    ).drop("name")
    components = connected_components(edges).toDF("artist_id", "group_id")
    members = (
        names.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
    )
    with_counts = skew_join(
        members,
        components.groupBy("group_id").agg(count("*").alias("linked")),
        ["group_id"],
        "left",
    )
    return with_counts.selectExpr(
        "artist_id", "group_id", "coalesce(linked, 0) + 1 AS group_size"
    )
