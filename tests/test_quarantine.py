"""Every raw record is either loaded or quarantined. The files and truncated records here are synthetic."""

import json

import pytest

from starloom.plans.mart.listings import coin_listing_ingest
from starloom.plans.mart.tweets import tweet_ingest
from starloom.plans.social.sentiment import tweet_sentiment_lexicon
from starloom.plans.staging.compaction import music_feeds_compact
from starloom.plans.staging.responses import REJECTED_RESPONSES, stage_responses
from starloom.plans.star.lake import lake_catalog_load, lake_plays_load
from starloom.plans.star.upsert import star_upsert_load
from starloom.sources.crypto import COIN_LISTINGS, SENTIMENT_LEXICON, TWEET_HITS
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG
from starloom.storage.ledger import Ledger
from starloom.storage.tables import Warehouse
from starloom.streaming.star import stream_users_upsert
from tests.rows import (
    as_json,
    append_feed_rows,
    make_search_hit,
    write_raw_file,
    make_play,
    song,
)
from tests.support import fail_once, collect_sorted_rows


def read_malformed_records(spark, target, feed):
    return collect_sorted_rows(Warehouse(spark, target).read(feed.broken_records))


def response(*prices, **fields):
    coins = [
        {"id": n, "slug": "x", "quote": {"USD": {"price": price, "other": 1}}}
        for n, price in enumerate(prices)
    ]
    return json.dumps({"data": coins, **fields})


def test_truncated_log_lines_and_song_files_are_quarantined_across_loads(
    spark, source, target
):
    write_raw_file(source, "song_data/A/A/A/a.json", json.dumps(song("A")))
    write_raw_file(source, "song_data/A/A/A/b.json", '{"song_id": "S2", "ti')
    for name in "ab":
        write_raw_file(
            source,
            f"log_data/{name}.json",
            as_json(make_play(1)),
            '{"page": "Next',
            as_json(make_play(3, 1)),
        )
        plays_df = star_upsert_load(spark, source, target)
    assert plays_df.count() == 4
    malformed_lines = [
        (f"log_data/{name}.json", 2, '{"page": "Next', "not_object") for name in "ab"
    ]
    assert read_malformed_records(spark, target, LISTEN_LOG) == malformed_lines
    for _ in range(2):
        assert collect_sorted_rows(
            lake_catalog_load(spark, source, f"{target}/lake"), "song_id"
        ) == [("S1",)]
    malformed_songs = [
        ("song_data/A/A/A/b.json", 1, '{"song_id": "S2", "ti', "not_object")
    ]
    assert (
        read_malformed_records(spark, target, SONG_CATALOG)
        == read_malformed_records(spark, f"{target}/lake", SONG_CATALOG)
        == malformed_songs
    )


def test_load_without_line_numbering_still_reports_malformed_line_numbers(
    spark, source, target
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    write_raw_file(
        source,
        "log_data/a.json",
        *("{" if n % 25 == 0 else as_json(make_play(n)) for n in range(1, 101)),
    )
    assert collect_sorted_rows(lake_plays_load(session, source, target), "plays") == [
        (96,)
    ]
    assert [row[1] for row in read_malformed_records(spark, target, LISTEN_LOG)] == [
        25,
        50,
        75,
        100,
    ]


def test_malformed_tweets_are_excluded_and_quarantined(spark, source, target):
    tweet_json = json.dumps(
        make_search_hit(1, "a", favorite_count="many"),
        default=lambda ts: ts.isoformat(),
    )
    write_raw_file(
        source, "tweet_hits/a.json", tweet_json, tweet_json[:40], '{"hit_id": 3}'
    )
    append_feed_rows(source, SENTIMENT_LEXICON, [])
    assert collect_sorted_rows(tweet_sentiment_lexicon(spark, source), "tweet_id") == [
        ("a",)
    ]
    assert collect_sorted_rows(
        tweet_ingest(spark, source, target), "tweet_id", "likes"
    ) == [("a", None)]
    assert [row[1::2] for row in read_malformed_records(spark, target, TWEET_HITS)] == [
        (2, "not_object"),
        (3, "no_key"),
    ]


def test_listings_load_from_raw_api_responses(spark, source, target):
    responses = [response(1.5, 2.5, status={"timestamp": "2018-11-05T12:00:00.000Z"})]
    responses += [
        response(1.75, status={"timestamp": "2018-11-06T12:00:00.000Z"}),
        response(9.0)[:-1],
    ]
    write_raw_file(source, "coin_listings/sweep.json", *responses)
    assert collect_sorted_rows(
        coin_listing_ingest(spark, source, target), "crypto_id", "curr_price"
    ) == [(0, 1.75), (1, 2.5)]
    assert read_malformed_records(spark, target, COIN_LISTINGS) == [
        ("coin_listings/sweep.json", 3, responses[2], "not_object")
    ]


def test_quote_history_records_each_failed_response_and_is_idempotent(
    spark, tmp_path, target
):
    documents = {
        1: response(1.5).replace(",", ",\n"),
        2: response(2.5)[:-1],
        3: '{"status": {}}',
        4: response(),
    }
    for response_id, document in documents.items():
        write_raw_file(tmp_path / "first", f"response-{response_id}.json", document)
    write_raw_file(
        tmp_path / "second", "5.json", '{"data": [null, {"name": "x"}, {"id": 7}]}'
    )
    for folder in ("first", "second", "second"):
        history_df = stage_responses(spark, str(tmp_path / folder), target)
    rejected = [
        (2, 0, "malformed"),
        (3, 0, "no_data"),
        (5, 1, "no_id"),
        (5, 2, "no_id"),
    ]
    accepted = [(1, 1, "staged", 1.5), (4, 0, "empty", None), (5, 3, "staged", None)]
    columns = ("response_id", "position", "outcome")
    assert collect_sorted_rows(history_df, *columns, "curr_price") == sorted(
        [*accepted, *((*row, None) for row in rejected)]
    )
    assert (
        collect_sorted_rows(Warehouse(spark, target).read(REJECTED_RESPONSES), *columns)
        == rejected
    )


def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, source, target, monkeypatch
):
    write_raw_file(source, "song_data/A/A/A/a.json", json.dumps(song("A")))
    write_raw_file(
        source,
        "log_data/a.json",
        as_json(make_play(1)),
        as_json(make_play(2, 1, level="paid")),
    )
    fail_once(monkeypatch, Ledger, "commit")
    with pytest.raises(InterruptedError):
        music_feeds_compact(spark, source, target)
    assert LISTEN_LOG.read(spark, target).isEmpty()
    music_feeds_compact(spark, source, target)
    assert collect_sorted_rows(LISTEN_LOG.read(spark, target)) == collect_sorted_rows(
        LISTEN_LOG.read(spark, source)
    )
    assert collect_sorted_rows(
        stream_users_upsert(spark, target), "user_id", "level"
    ) == [(1, "paid")]


def test_staging_responses_from_many_folders_uses_few_tasks(spark, source, target):
    num_folders = 40 * spark.sparkContext.defaultParallelism
    for response_id in range(num_folders):
        write_raw_file(
            source, f"{response_id}/{response_id}.json", '{"data": [{"id": 1}]}'
        )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", target)
    try:
        history_df = stage_responses(spark, source, target)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(history_df, "response_id", "outcome") == [
        (response_id, "staged") for response_id in range(num_folders)
    ]
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(target)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= num_folders // 5
    )
