"""Tests that streaming jobs produce the same tables regardless of batching, input order or failures."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.sources.crypto import PRICE_BARS, TWEET_HITS
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG
from starloom.storage import files
from starloom.streaming.crypto import stream_price_candles, stream_tweet_latest
from starloom.streaming.listening import stream_hourly_plays, stream_listening_spells
from starloom.streaming.star import stream_songplays_load, stream_users_upsert
from tests.rows import NOON, at, make_bar, append_feed_rows, make_play, song
from tests.support import (
    assert_matches_sql,
    fail_once,
    collect_sorted_rows,
    get_reference_sql,
)

FEED_BY_STREAM = {
    stream_songplays_load: LISTEN_LOG,
    stream_users_upsert: LISTEN_LOG,
    stream_hourly_plays: LISTEN_LOG,
    stream_listening_spells: LISTEN_LOG,
    stream_price_candles: PRICE_BARS,
    stream_tweet_latest: TWEET_HITS,
}


@pytest.mark.parametrize("job", FEED_BY_STREAM, ids=lambda job: job.__name__)
def test_matches_reference_after_out_of_order_batches_and_restart(
    spark, odd_source, source, target, monkeypatch, job
):
    shutil.copytree(
        Path(odd_source, "song_catalog.parquet"), Path(source, "song_catalog.parquet")
    )
    feed_dir = Path(source, f"{FEED_BY_STREAM[job].name}.parquet")
    feed_dir.mkdir()
    first_file, *remaining_files = Path(odd_source, feed_dir.name).iterdir()
    shutil.copy(first_file, feed_dir)
    job(spark, source, target)

    for file in remaining_files:
        shutil.copy(file, feed_dir)
    fail_once(
        monkeypatch, files.Markers, "mark", lambda _, entry, state: state == "done"
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, source, target, files_per_batch=1)
    job(spark, source, target, files_per_batch=1)
    assert_matches_sql(job(spark, source, target), source, get_reference_sql(job))


def test_stream_with_trigger_interval_runs_until_stopped(spark, source, target):
    append_feed_rows(source, LISTEN_LOG, [make_play(1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_users_upsert, spark, source, target, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_feed_rows(source, LISTEN_LOG, [make_play(2, 1, level="paid")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "level") == [("paid",)]


def test_late_play_merges_listening_sessions_across_midnight(spark, source, target):
    append_feed_rows(
        source,
        LISTEN_LOG,
        [make_play(1, 690), make_play(2, 750), make_play(3, 780.001)],
    )
    assert stream_listening_spells(spark, source, target).count() == 3
    append_feed_rows(source, LISTEN_LOG, [make_play(4, 720), make_play(5, 690)])
    assert collect_sorted_rows(stream_listening_spells(spark, source, target)) == [
        ("1", at(690), at(750), 3),
        ("1", at(780.001), at(780.001), 1),
    ]


def test_price_correction_can_delete_candle(spark, source, target):
    append_feed_rows(
        source, PRICE_BARS, [make_bar(2, 0, 5.0), make_bar(3, 14_400, 6.0)]
    )
    stream_price_candles(spark, source, target)
    append_feed_rows(
        source, PRICE_BARS, [make_bar(1, 0, 4.0), make_bar(4, 14_400, 0.0)]
    )
    assert collect_sorted_rows(
        stream_price_candles(spark, source, target), "window_start", "price_close"
    ) == [(NOON, 5.0)]


def test_batch_preserves_existing_plays_and_quarantines_invalid_rows(
    spark, source, target
):
    append_feed_rows(source, SONG_CATALOG, [song("A")])
    append_feed_rows(source, LISTEN_LOG, [make_play(1), make_play(2, session_id=None)])
    stream_songplays_load(spark, source, target)
    (first_file,) = Path(target, "songplays").rglob("*.parquet")
    append_feed_rows(
        source,
        LISTEN_LOG,
        [
            make_play(3, 1440),
            make_play(4, ts=None, user_id=""),
            make_play(5, level="paid"),
            make_play(6, 1),
        ],
    )
    assert (
        collect_sorted_rows(stream_songplays_load(spark, source, target), "level")
        == [("free",)] * 3
    )
    assert first_file.exists()
    rejected_df = spark.read.parquet(f"{target}/rejected_plays")
    assert collect_sorted_rows(rejected_df, "line_no", "missing_columns") == [
        (2, "session_id"),
        (4, "ts,user_id"),
    ]


def test_late_duplicate_with_lower_line_no_replaces_existing_play(
    spark, source, target
):
    append_feed_rows(source, SONG_CATALOG, [song("A")])
    for line_no, level in ((2, "paid"), (1, "free"), (3, "paid")):
        append_feed_rows(source, LISTEN_LOG, [make_play(line_no, level=level)])
        songplays_df = stream_songplays_load(spark, source, target)
    assert collect_sorted_rows(songplays_df, "level", "song_id") == [("free", "S1")]
