"""Tests that models beat their baselines on held-out data, avoid data leakage, and handle edge-case and empty input."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from starloom.examples import MID_JANUARY, NEW_YEAR
from starloom.frames import create_dataframe
from starloom.moments import to_millis
from starloom.plans.duckdb_sql import CLEAN_BARS, USER_EVENTS
from starloom.plans.models import (
    price_range,
    propensity,
    recommendations,
    segments,
    sentiment,
)
from starloom.sources.crypto import PRICE_BARS, TWEET_HITS, TWEET_LABELS
from starloom.sources.music import LISTEN_LOG
from starloom.storage.tables import Warehouse
from tests.rows import append_feed_rows, make_search_hit, make_play
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb


@pytest.fixture
def large_source(data_dir):
    return str(data_dir / "sf0.1")


def read_report(spark, target, module):
    return Warehouse(spark, target).read(module.REPORT)


def test_sentiment_model_is_accurate_and_can_be_loaded(spark, large_source, target):
    predictions = collect_sorted_rows(
        sentiment.tweet_sentiment_model(spark, large_source, target)
    )
    _, tweets = run_duckdb(
        large_source,
        """SELECT id_str, text, lang, sentiment FROM tweet_hits LEFT JOIN tweet_labels USING (id_str)
        QUALIFY hit_id = max(hit_id) OVER (PARTITION BY id_str) ORDER BY id_str""",
    )
    correct = []
    for (tweet_id, data_split, prediction), (id_str, text, _, label) in zip(
        predictions, tweets, strict=True
    ):
        assert tweet_id == id_str
        assert data_split == (
            "unlabelled" if not label else "test" if id_str[-1] in "05" else "train"
        )
        if data_split == "test" and text:
            correct.append(prediction == label)
    assert np.mean(correct) >= 0.8
    assert_same_rows(
        collect_sorted_rows(read_report(spark, target, sentiment)),
        [(len(correct), float(np.mean(correct)))],
    )

    unlabelled_df = create_dataframe(
        spark, [tweet[:3] for tweet in tweets], "id string, text string, lang string"
    )
    classified_df = sentiment.classify(sentiment.load_classifier(target), unlabelled_df)
    assert collect_sorted_rows(classified_df, "id", "predicted") == [
        (tweet_id, prediction) for tweet_id, _, prediction in predictions
    ]
    rescored_df = sentiment.tweet_sentiment_rescore(spark, large_source, target)
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        classified_df, "id", "predicted"
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [({}, "NEUTRAL"), ({"1": "MIXED"}, "MIXED")]
)
def test_sentiment_model_does_not_train_on_test_labels(spark, source, labels, expected):
    append_feed_rows(
        source,
        TWEET_HITS,
        [
            make_search_hit(1, "1", "good"),
            make_search_hit(2, "5", "bad"),
            make_search_hit(3, "7", None, lang=None),
        ],
    )
    all_labels = labels | {"5": "NEGATIVE"}
    append_feed_rows(
        source,
        TWEET_LABELS,
        [{"id_str": key, "sentiment": label} for key, label in all_labels.items()],
    )
    assert (
        collect_sorted_rows(sentiment.tweet_sentiment_model(spark, source), "predicted")
        == [(expected,)] * 3
    )


def test_classifier_uses_rare_words_despite_many_frequent_words(spark):
    common_text = " ".join(map("".join, product("abcdefgh", repeat=3)))
    tweets = [
        (common_text, "en", label) for label in ("POSITIVE", "POSITIVE", "NEGATIVE")
    ] * 3
    tweets += [("", "en", "POSITIVE")] * 3 + [
        ("rugpull swindle hoax fraud scam sham trick", "en", "NEGATIVE")
    ] * 2
    labelled_df = create_dataframe(
        spark, tweets, "text string, lang string, sentiment string"
    )
    classified_df = sentiment.classify(
        sentiment.train_classifier(labelled_df, features=512), labelled_df
    )
    assert classified_df.filter(
        (col("text") != common_text) & (col("predicted") != col("sentiment"))
    ).isEmpty()


ARTIST_PLAYS = f"""
SELECT user_id, artist, moment < '2019-01-15' FROM {USER_EVENTS} WHERE page = 'NextSong' AND artist IS NOT NULL
"""


def _count_hits(spark, source, target):
    """Validate the recommendations and independently count hits for the model and the popularity baseline."""
    _, plays = run_duckdb(source, ARTIST_PLAYS)
    holdout_pairs = {
        (user, artist)
        for user, artist, is_before_cutoff in plays
        if not is_before_cutoff
    }
    played_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, artist, _ in filter(lambda row: row[2], plays):
        played_by_user[user].add(artist)
    for user, *rec in collect_sorted_rows(
        recommendations.artist_recommendations(
            spark, source, target, cutoff=MID_JANUARY
        )
    ):
        recs_by_user[user].append(rec)
    listener_counts = Counter(
        artist for artists in played_by_user.values() for artist in artists
    )
    by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    model_hits = baseline_hits = 0
    assert recs_by_user.keys() <= played_by_user.keys()
    for user, played in played_by_user.items():
        unplayed = [artist for artist in by_popularity if artist not in played]
        ranks, artists, scores = (
            [rec[i] for rec in recs_by_user[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(len(unplayed), 10) + 1))
        assert len(set(artists) & set(unplayed)) == len(ranks)
        assert scores == sorted(filter(isfinite, scores), reverse=True)
        model_hits += sum((user, artist) in holdout_pairs for artist in artists)
        baseline_hits += sum(
            (user, artist) in holdout_pairs for artist in unplayed[:10]
        )
    assert collect_sorted_rows(read_report(spark, target, recommendations)) == [
        (model_hits, baseline_hits)
    ]
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, large_source, target):
    model_hits, baseline_hits = _count_hits(spark, large_source, target)
    assert model_hits > 1.3 * baseline_hits


@pytest.mark.parametrize("name", ["odd_source", "empty_source"])
def test_recommendations_fill_top_k_unless_candidates_are_exhausted(
    request, as_if_large, target, name
):
    _count_hits(as_if_large, request.getfixturevalue(name), target)


def test_recommends_unplayed_artists_to_user_with_over_10k_played(
    spark, source, target
):
    heavy_user_plays = [make_play(n, artist=f"artist {n}") for n in range(10_500)]
    append_feed_rows(
        source,
        LISTEN_LOG,
        [
            *heavy_user_plays,
            *(make_play(n, artist=f"other {n}", user_id="2") for n in range(12)),
        ],
    )
    _count_hits(spark, source, target)


FREE_USERS_AT_NEW_YEAR = f"""
SELECT user_id, count(*) FILTER (page = 'Submit Upgrade' AND strftime(moment, '%Y-%m') = '2019-01') > 0
FROM {USER_EVENTS} GROUP BY user_id
HAVING last(level ORDER BY ts, source_file, line_no) FILTER (level IS NOT NULL AND moment < '2019-01-01') = 'free'
"""


def test_propensity_ranks_upgraders_higher(spark, large_source, target):
    scored_users = collect_sorted_rows(
        propensity.upgrade_propensity(spark, large_source, target, month=NEW_YEAR)
    )
    assert_same_rows(
        [(user, upgraded) for user, _, upgraded in scored_users],
        run_duckdb(large_source, FREE_USERS_AT_NEW_YEAR)[1],
    )
    positive_scores, negative_scores = (
        np.array([p for _, p, upgraded in scored_users if upgraded is outcome])
        for outcome in (True, False)
    )
    auc = float(np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
    assert auc >= 0.7
    assert_same_rows(
        collect_sorted_rows(read_report(spark, target, propensity)),
        [(len(scored_users), len(positive_scores), auc)],
    )


def test_propensity_ignores_events_after_cutoff(spark, sample_source, source):
    history_df = LISTEN_LOG.read(spark, sample_source).filter(
        col("ts") < to_millis("2019-01-01")
    )
    history_df.write.parquet(f"{source}/listen_log.parquet")
    full_log_scores, truncated_log_scores = (
        collect_sorted_rows(
            propensity.upgrade_propensity(spark, source_dir, month=NEW_YEAR),
            "user_id",
            "probability",
        )
        for source_dir in (sample_source, source)
    )
    assert len({probability for _, probability in full_log_scores}) > 1
    assert_same_rows(full_log_scores, truncated_log_scores)


USER_FEATURES = f"""
SELECT user_id, ln(count(*)), count(DISTINCT artist) / count(*), count(*) FILTER (level = 'paid') / count(*),
    count(*) FILTER (hour(moment) >= 18) / count(*)
FROM {USER_EVENTS} WHERE page = 'NextSong' GROUP BY user_id
"""


def _within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def _reference_k_means(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(40):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("name", ["sample_source", "large_source"])
def test_segment_inertia_is_close_to_best_reference_k_means_run(
    request, spark, target, name
):
    source = request.getfixturevalue(name)
    users = collect_sorted_rows(segments.listener_segments(spark, source, target))
    assert_same_rows([user[:5] for user in users], run_duckdb(source, USER_FEATURES)[1])
    features = np.array([user[1:5] for user in users])
    labels = np.array([user[5] for user in users])
    points = features / features.std(axis=0)
    assert set(labels) == set(range(5))
    assert _within_cluster_sum_of_squares(points, labels) <= 1.1 * min(
        _within_cluster_sum_of_squares(points, _reference_k_means(points, seed))
        for seed in range(50)
    )
    assert dict(
        collect_sorted_rows(read_report(spark, target, segments), "segment", "users")
    ) == Counter(labels.tolist())


def test_listeners_with_identical_features_share_a_segment(spark, source):
    append_feed_rows(
        source, LISTEN_LOG, [make_play(1, user_id="a"), make_play(2, user_id="b")]
    )
    assert collect_sorted_rows(
        segments.listener_segments(spark, source), "segment"
    ) == [(0,), (0,)]
    append_feed_rows(source, LISTEN_LOG, [make_play(3, user_id="c", level="paid")])
    (_, a), (_, b), (_, c) = collect_sorted_rows(
        segments.listener_segments(spark, source), "user_id", "segment"
    )
    assert a == b != c


DAILY_PRICE_RANGES = f"""
WITH days AS (
    SELECT currency_name, price_date, ln(max(price_close) / min(price_close)) AS swing FROM {CLEAN_BARS} GROUP BY ALL
)
SELECT t.currency_name, t.price_date, y.swing, t.swing
FROM days t JOIN days y ON y.currency_name = t.currency_name AND y.price_date = t.price_date - 1
WHERE t.price_date >= '2019-01-15'
"""


def test_range_forecast_beats_previous_day_baseline(spark, large_source, target):
    forecasts = collect_sorted_rows(
        price_range.price_range_forecast(
            spark, large_source, target, cutoff=MID_JANUARY
        )
    )
    assert_same_rows(
        [row[:4] for row in forecasts], run_duckdb(large_source, DAILY_PRICE_RANGES)[1]
    )
    previous, actual, predicted = np.array([row[2:] for row in forecasts]).T
    mean_abs_errors = [
        float(np.abs(prediction - actual).mean())
        for prediction in (predicted, previous)
    ]
    assert mean_abs_errors[0] < 0.9 * mean_abs_errors[1]
    assert_same_rows(
        collect_sorted_rows(read_report(spark, target, price_range)),
        [(len(forecasts), *mean_abs_errors)],
    )


def test_range_forecast_fits_on_only_ten_days(spark):
    training_rows = [([n / 10] * 6, (n / 5) ** 2, 99.0) for n in range(1, 11)]
    history_df = create_dataframe(
        spark,
        training_rows,
        "features array<double>, actual_range double, usual_range double",
    )
    predictions = collect_sorted_rows(
        history_df.select(price_range.fit_forecast(history_df).alias("range"))
    )
    assert [value for (value,) in predictions] == pytest.approx(
        [row[1] for row in training_rows], abs=0.01
    )


def test_range_forecast_has_no_lookahead_bias(spark, sample_source, source):
    perturbed_close = expr(
        "price_close * if(price_timestamp >= TIMESTAMP_NTZ '2019-01-15', 1 + line_no % 3, 1)"
    )
    bars_df = PRICE_BARS.read(spark, sample_source).withColumn(
        "price_close", perturbed_close
    )
    bars_df.write.parquet(f"{source}/price_bars.parquet")
    is_cutoff_day = col("price_date") == date(2019, 1, 15)
    forecast_dfs = (
        price_range.price_range_forecast(spark, source_dir, cutoff=MID_JANUARY)
        for source_dir in (sample_source, source)
    )
    original, perturbed = (
        collect_sorted_rows(
            df.filter(is_cutoff_day), "currency_name", "predicted_range"
        )
        for df in forecast_dfs
    )
    assert original
    assert_same_rows(original, perturbed)


@pytest.mark.parametrize("name", ["odd_source", "empty_source"])
def test_models_handle_edge_case_and_empty_input(request, spark, name):
    source = request.getfixturevalue(name)
    predictions = collect_sorted_rows(
        sentiment.tweet_sentiment_model(spark, source), "predicted"
    )
    assert {prediction for (prediction,) in predictions} <= {
        "POSITIVE",
        "NEGATIVE",
        "MIXED",
    }
    users = collect_sorted_rows(
        propensity.upgrade_propensity(spark, source, month=NEW_YEAR)
    )
    assert_same_rows(
        [(user, upgraded) for user, p, upgraded in users if 0 <= p <= 1],
        run_duckdb(source, FREE_USERS_AT_NEW_YEAR)[1],
    )
    assert_same_rows(
        [
            user[:5]
            for user in collect_sorted_rows(segments.listener_segments(spark, source))
        ],
        run_duckdb(source, USER_FEATURES)[1],
    )
    forecasts = collect_sorted_rows(
        price_range.price_range_forecast(spark, source, cutoff=MID_JANUARY)
    )
    assert_same_rows(
        [row[:4] for row in forecasts if isfinite(row[4]) and row[4] >= 0],
        run_duckdb(source, DAILY_PRICE_RANGES)[1],
    )
