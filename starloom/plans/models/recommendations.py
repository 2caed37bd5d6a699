"""Artist recommendations using cluster-based collaborative filtering.

Training alternates between assigning each user to the taste cluster with the highest total vote from their artists,
and updating each artist's votes to favour clusters where it has more listeners than expected by chance. Each iteration
uses every user-artist pair. Artists are then ranked once per cluster, which avoids a cross join of users and artists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, lit, posexplode

from starloom.moments import TimeLike, current_hour, to_millis
from starloom.operators.joins import skew_join
from starloom.operators.numbering import with_dense_ids
from starloom.operators.ranking import top_per_group
from starloom.plans.models.reports import publish_report
from starloom.plans.plays import filter_user_plays
from starloom.sources.music import UNNUMBERED_LISTEN_LOG
from starloom.storage.scratch import materialize, release
from starloom.storage.tables import Table, Warehouse

REPORT = Table("recommendation_report", "model_hits bigint, baseline_hits bigint")

_TURNS = 4
# Smoothing term added to an artist's listener count to downweight votes based on only a few listeners.
_DOUBT = 5
# Prior strength: each cluster's ranking is smoothed with this many pseudo-pairs from the global distribution.
_PRIOR_PAIRS = 300
# Votes are fixed-point integers (millionths), so their sums don't depend on summation order.
_VOTE_UNIT = 1_000_000
_PLACES_PER_ROW = 1000


def _count_listeners_by_cluster(
    interactions: DataFrame, users: DataFrame, tastes: int
) -> DataFrame:
    counts = array(*(count_if(col("taste") == cluster) for cluster in range(tastes)))
    artists = skew_join(interactions, users, ["user_id"]).groupBy("artist")
    return materialize(
        artists.agg(count("*").alias("listeners"), counts.alias("by_taste"))
    )


def _assign_clusters(votes_df: DataFrame, tastes: int) -> DataFrame:
    """Count each user's ``artists`` and assign the ``taste`` cluster with the highest sum of their ``votes``."""
    vote_sums = array(*(F.sum(col("votes")[cluster]) for cluster in range(tastes)))
    users = votes_df.groupBy("user_id").agg(
        count("*").alias("artists"), vote_sums.alias("sums")
    )
    return materialize(
        users.selectExpr(
            "user_id", "artists", "array_position(sums, array_max(sums)) - 1 AS taste"
        )
    )


def _count_pairs_per_cluster(users: DataFrame, tastes: int) -> list[int]:
    totals = dict(users.groupBy("taste").sum("artists").collect())
    return [totals.get(cluster, 0) for cluster in range(tastes)]


def fit_taste_clusters(
    interactions: DataFrame, tastes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit clusters from hash-initialized votes. Return each user's ``taste`` and artist listener counts ``by_taste``."""
    initial_votes = array(
        *(F.hash("artist", lit(cluster)) for cluster in range(tastes))
    )
    users = _assign_clusters(interactions.withColumn("votes", initial_votes), tastes)
    artists = _count_listeners_by_cluster(interactions, users, tastes)
    for _ in range(_TURNS - 1):
        cluster_sizes = [size + 1 for size in _count_pairs_per_cluster(users, tastes)]
        vote_exprs = (
            f"bigint((by_taste[{cluster}] - listeners * {share:e}) * {_VOTE_UNIT / share**0.5:e} / (listeners + {_DOUBT}))"
            for cluster, share in enumerate(
                size / sum(cluster_sizes) for size in cluster_sizes
            )
        )
        artist_votes = artists.selectExpr(
            "artist", f"array({', '.join(vote_exprs)}) AS votes"
        )
        previous_dfs, users = (users, artists), _assign_clusters(
            skew_join(interactions, artist_votes, ["artist"]), tastes
        )
        artists = _count_listeners_by_cluster(interactions, users, tastes)
        release(*previous_dfs)
    return users, artists


def _rank_artists_by_cluster(artists: DataFrame, cluster_sizes: list[int]) -> DataFrame:
    """Compute each artist's rank (``place``) and ``score`` per cluster, with the global ranking as an extra cluster."""
    total_pairs = max(sum(cluster_sizes), 1)
    prior = col("listeners") * (_PRIOR_PAIRS / total_pairs)
    shares = [
        (col("by_taste")[cluster] + prior) / (size + _PRIOR_PAIRS)
        for cluster, size in enumerate(cluster_sizes)
    ]
    scores = posexplode(array(*shares, col("listeners") / total_pairs)).alias(
        "taste", "score"
    )
    ranked = with_dense_ids(
        artists.select("artist", scores).orderBy("taste", desc("score"), "artist"),
        "place",
    )
    return materialize(
        ranked.withColumn(
            "place", col("place") - col("taste").cast("bigint") * artists.count()
        )
    )


def recommend(plays: DataFrame, picks: int, tastes: int) -> DataFrame:
    """Return each user's top unplayed artists for each ``method``: ``model`` and the popularity-only ``baseline``.

    For a user with n artists, candidates are limited to the top n + picks, since at most n of those are already played.
    """
    interactions = materialize(plays.select("user_id", "artist").distinct())
    users, artists = fit_taste_clusters(interactions, tastes)
    candidate_ranks = (
        users.selectExpr(
            "user_id",
            "artists",
            f"stack(2, 'model', taste, 'baseline', {tastes}L) AS (method, taste)",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, artists + {picks - 1}, {_PLACES_PER_ROW})) AS start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_PLACES_PER_ROW}, artists + {picks}) - 1)) AS place",
        )
    )
    candidates = skew_join(
        candidate_ranks,
        _rank_artists_by_cluster(artists, _count_pairs_per_cluster(users, tastes)),
        ["taste", "place"],
    )
    unplayed = candidates.join(interactions, ["user_id", "artist"], "left_anti")
    recommendations = top_per_group(
        unplayed, ["user_id", "method"], ["place"], picks, "pick_rank"
    )
    return materialize(
        recommendations.select("method", "user_id", "pick_rank", "artist", "score")
    )


def artist_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: TimeLike | None = None,
    picks: int = 10,
    tastes: int = 32,
) -> DataFrame:
    """Recommend unplayed artists to every user with plays before ``cutoff``, training only on those plays.

    ``cutoff`` defaults to the current hour. The report counts how many recommendations were played afterwards, for the
    model and for a popularity baseline.
    """
    plays = filter_user_plays(UNNUMBERED_LISTEN_LOG.read(spark, source)).filter(
        "artist IS NOT NULL"
    )
    is_before_cutoff = col("ts") < to_millis(cutoff or current_hour())
    recommendations = recommend(plays.filter(is_before_cutoff), picks, tastes)
    hits = recommendations.join(
        plays.filter(~is_before_cutoff).select("user_id", "artist").distinct(),
        ["user_id", "artist"],
    )
    metrics = hits.selectExpr(
        *(
            f"count_if(method = '{method}') AS {method}_hits"
            for method in ("model", "baseline")
        )
    )
    publish_report(Warehouse(spark, target), REPORT, metrics)
    return recommendations.filter("method = 'model'").drop("method")
