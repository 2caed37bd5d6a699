"""Session-based reports: session summaries, song transitions and artist similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.functions.numbers import finite_or_null, sum_or_zero
from starloom.functions.times import from_epoch_millis
from starloom.operators.overlap import top_k_similar
from starloom.operators.page_rank import page_rank
from starloom.operators.ranking import top_per_group
from starloom.operators.survivors import first_per_key
from starloom.operators.timeline import Timeline
from starloom.plans.plays import (
    has_user,
    is_play,
    has_song_and_artist,
    filter_timestamped_plays,
)
from starloom.sources.music import ARRIVAL_ORDER, LISTEN_LOG, UNNUMBERED_LISTEN_LOG
from starloom.storage.scratch import materialize


def session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's user, start and end times, event and play counts, and entry and exit pages.

    Events are deduplicated, keeping the first to arrive.
    """
    event_key = ["session_id", "ts", "item_in_session"]
    log = LISTEN_LOG.read(spark, source).filter(
        "session_id IS NOT NULL AND ts IS NOT NULL"
    )
    events = first_per_key(
        log.select(*event_key, *ARRIVAL_ORDER, "user_id", "page", "length"),
        event_key,
        ARRIVAL_ORDER,
    )
    sort_key = struct("ts", "item_in_session")
    return events.groupBy("session_id").agg(
        min_by("user_id", when(has_user(), sort_key)).alias("user_id"),
        from_epoch_millis(F.min("ts")).alias("started_at"),
        from_epoch_millis(F.max("ts")).alias("ended_at"),
        count("*").alias("event_count"),
        count_if(is_play()).alias("plays"),
        sum_or_zero(when(is_play(), finite_or_null("length"))).alias("seconds_played"),
        min_by("page", sort_key).alias("entry_page"),
        max_by("page", sort_key).alias("exit_page"),
    )


def count_song_transitions(log: DataFrame) -> DataFrame:
    """Count the ``transitions`` from each (artist, song) to each (next_artist, next_song) within a session.

    The first play of a session counts as a transition from a null song.
    """
    order_by = ["ts", "artist", "song"]
    plays = (
        filter_timestamped_plays(log)
        .filter(has_song_and_artist() & isnotnull("session_id"))
        .select("session_id", *order_by)
    )
    with_previous = Timeline.linked(plays, ["session_id"], order_by).frame()
    transitions = with_previous.selectExpr(
        "previous.artist", "previous.song", "artist AS next_artist", "song AS next_song"
    )
    return materialize(
        transitions.groupBy(*transitions.columns).agg(count("*").alias("transitions"))
    )


def next_song_transitions(
    spark: SparkSession, source: str, followers: int = 3
) -> DataFrame:
    """Return each song's most frequent next songs within a session, with their transition probabilities."""
    transitions = count_song_transitions(
        UNNUMBERED_LISTEN_LOG.read(spark, source)
    ).filter("song IS NOT NULL")
    song_key = ["artist", "song"]
    top_transitions = top_per_group(
        transitions,
        song_key,
        [desc("transitions"), "next_artist", "next_song"],
        followers,
        "follower_rank",
    )
    totals = transitions.groupBy(*song_key).agg(F.sum("transitions").alias("total"))
    return top_transitions.join(totals, song_key).selectExpr(
        *song_key,
        "follower_rank",
        "next_artist",
        "next_song",
        "transitions",
        "transitions / total AS probability"
    )


def song_flow_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score songs with PageRank over the song transition graph, weighted by transition count."""
    edges = count_song_transitions(
        UNNUMBERED_LISTEN_LOG.read(spark, source)
    ).selectExpr(
        "if(song IS NOT NULL, struct(artist, song), NULL) AS source",
        "struct(next_artist AS artist, next_song AS song) AS target",
        "transitions AS weight",
    )
    return page_rank(edges, iterations, damping).select("node.*", "score")


def similar_artists(spark: SparkSession, source: str, neighbours: int = 5) -> DataFrame:
    """Return each artist's nearest neighbours by the Jaccard similarity of the sessions they were played in."""
    plays = UNNUMBERED_LISTEN_LOG.read(spark, source).filter(
        is_play() & isnotnull("session_id") & isnotnull("artist")
    )
    similarities = top_k_similar(
        plays.selectExpr("artist AS item", "session_id AS group"), neighbours
    )
    return similarities.toDF(
        "artist", "similarity_rank", "other_artist", "shared_sessions", "jaccard"
    )
