"""Tests for reports with no SQL equivalent: iterative scores, approximations and caller-supplied models."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

import pytest

from starloom.plans.listening.audience import approx_listeners
from starloom.plans.listening.charts import approx_heavy_songs
from starloom.plans.listening.duckdb_sql import SONG_TRANSITIONS
from starloom.plans.listening.sessions import song_flow_rank
from starloom.plans.markets.risk import approx_volume_quantiles
from starloom.plans.social.search import tweet_term_cap
from starloom.plans.social.sentiment import (
    UNDETECTED_SENTIMENT,
    tweet_sentiment_external_model,
)
from starloom.sources.crypto import TWEET_HITS
from tests.rows import at, append_feed_rows, make_search_hit
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb


@pytest.fixture(params=["sample_source", "odd_source", "empty_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


def test_song_flow_rank_matches_reference_pagerank(spark, any_source):
    _, transitions = run_duckdb(any_source, SONG_TRANSITIONS)
    edges = [(row[:2], row[2:]) for row in transitions if row[3] is not None]
    out_degree = Counter(song for song, _ in edges)
    songs = {row[:2] for row in transitions}
    scores = {song: 1 / len(songs) for song in songs}
    for _ in range(20):
        dangling_mass = sum(
            score for song, score in scores.items() if song not in out_degree
        )
        contributions = {song: dangling_mass / len(songs) for song in songs}
        for song, next_song in edges:
            contributions[next_song] += scores[song] / out_degree[song]
        scores = {
            song: 0.15 / len(songs) + 0.85 * contributions[song] for song in songs
        }
    assert_same_rows(
        collect_sorted_rows(song_flow_rank(spark, any_source)),
        [(*song, score) for song, score in scores.items()],
    )


def test_listener_estimates_are_within_tolerance(spark, any_source):
    _, exact_rows = run_duckdb(
        any_source,
        """SELECT grain, date_trunc(grain, epoch_ms(ts))::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM listen_log)
        WHERE page = 'NextSong' AND user_id <> '' AND ts IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_listeners(spark, any_source)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])


def _assert_heavy_hitter_songs(spark, source):
    _, exact_rows = run_duckdb(
        source,
        """SELECT artist, song, count(*) FROM listen_log
        WHERE page = 'NextSong' AND artist || song IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = {(artist, song): plays for artist, song, plays in exact_rows}
    exact_total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(approx_heavy_songs(spark, source))
    assert {row[:2] for row in heavy_hitters} >= {
        song for song, plays in exact_counts.items() if plays >= 0.005 * exact_total
    }
    for artist, song, estimate, total_plays in heavy_hitters:
        assert total_plays == exact_total
        assert exact_counts[artist, song] >= 0.004 * exact_total
        assert abs(estimate - exact_counts[artist, song]) <= ceil(0.001 * exact_total)


def test_finds_all_heavy_hitter_songs(spark, any_source):
    _assert_heavy_hitter_songs(spark, any_source)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, source):
    title_expr = "CASE WHEN id < 100000 THEN id DIV 2000 WHEN id < 180000 THEN -(id DIV 1599) ELSE id END"
    plays_df = spark.range(400_000).selectExpr(
        "'NextSong' AS page", "'Quartet' AS artist", f"string({title_expr}) AS song"
    )
    plays_df.repartition(4).write.parquet(f"{source}/listen_log.parquet")
    _assert_heavy_hitter_songs(spark, source)
    with pytest.raises(ValueError, match="too small"):
        approx_heavy_songs(spark, source, min_share=1e-9)


def _assert_quantiles_within_rank_error(spark, source):
    _, exact_rows = run_duckdb(
        source,
        """SELECT currency_name, list(volume ORDER BY volume) FROM price_bars
        WHERE isfinite(volume) AND volume >= 0 GROUP BY 1 ORDER BY 1""",
    )
    approx_rows = collect_sorted_rows(approx_volume_quantiles(spark, source))
    for (pair, count, *estimates), (expected_pair, volumes) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (pair, count) == (expected_pair, len(volumes))
        rank_tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in volumes
            min_rank = bisect_left(volumes, estimate) + 1
            max_rank = bisect_right(volumes, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_volume_quantiles_are_within_rank_error(spark, any_source):
    _assert_quantiles_within_rank_error(spark, any_source)


def test_volume_quantiles_are_within_rank_error_when_pair_far_exceeds_sketch_capacity(
    spark, source
):
    bars_df = spark.range(600_000).selectExpr(
        "'btcusd' AS currency_name", "exp(randn(1) * 3) AS volume"
    )
    bars_df.write.parquet(f"{source}/price_bars.parquet")
    _assert_quantiles_within_rank_error(spark, source)


def test_term_cap_and_run_date_are_configurable(spark, source):
    append_feed_rows(
        source,
        TWEET_HITS,
        [
            make_search_hit(n, str(n), created_at=at(minutes))
            for n, minutes in enumerate([0, 719, 719, 720])
        ],
    )
    assert collect_sorted_rows(
        tweet_term_cap(spark, source, 2, "2018-11-07"), "recency_rank", "tweet_id"
    ) == [(1, "2"), (2, "1")]
    with pytest.raises(ValueError, match="5000"):
        tweet_term_cap(spark, source, cap=5001)


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_external_model_scores_each_distinct_input_once_and_may_reject_it(
    request, source, tmp_path, session
):
    spark = request.getfixturevalue(session)
    retweets = [make_search_hit(n, f"retweet {n}", "same") for n in range(30)]
    append_feed_rows(
        source,
        TWEET_HITS,
        [
            *retweets,
            make_search_hit(30, "a", "same", lang="ja"),
            make_search_hit(31, "b", "x", lang=None),
            make_search_hit(32, "c", None),
        ],
    )
    call_log_path = tmp_path / "calls"

    def model(text, lang):
        with call_log_path.open("a") as log:
            log.write(".")
        if lang == "ja":
            raise ValueError("unsupported")
        return lang and f"{len(text)} letters"

    sentiments = collect_sorted_rows(
        tweet_sentiment_external_model(spark, source, lambda: model), "sentiment"
    )
    assert Counter(sentiments) == {
        ("4 letters",): 30,
        (UNDETECTED_SENTIMENT,): 2,
        ("0 letters",): 1,
    }
    assert call_log_path.read_text() == "...."


def test_unexpected_model_error_is_not_treated_as_rejected_input(spark, source):
    append_feed_rows(
        source,
        TWEET_HITS,
        [
            make_search_hit(1, "a", "🚀"),
            make_search_hit(2, "b", "🚀📉"),
            make_search_hit(3, "c", "📉", lang="und"),
        ],
    )
    assert collect_sorted_rows(
        tweet_sentiment_external_model(spark, source), "sentiment"
    ) == [
        ("MIXED",),
        ("POSITIVE",),
        (UNDETECTED_SENTIMENT,),
    ]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        tweet_sentiment_external_model(spark, source, lambda: lambda text, lang: 1 / 0)
