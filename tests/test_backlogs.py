"""Test that a large backlog loads fully without collecting every file name to the driver or repeating table scans."""

import pytest

from starloom.plans.staging.compaction import music_feeds_compact
from starloom.plans.star.backlog import raw_backlog_load
from starloom.plans.star.drills import songplays_late_catalog_repair, star_upsert_resume
from starloom.plans.star.upsert import song_id_lookup, star_upsert_load
from starloom.sources.music import LISTEN_LOG, LOG_JSON_LINES, SONG_CATALOG
from tests.rows import as_json, append_feed_rows, make_play, song
from tests.support import collect_sorted_rows

FILE_COUNT = 120


@pytest.fixture
def collected(spark, source, monkeypatch):
    """Write six full batches of catalog files and return a list recording their names as the driver collects them."""
    monkeypatch.setattr("starloom.sources.feed.MAX_NAMED_FILES", FILE_COUNT // 6)
    append_feed_rows(
        source,
        SONG_CATALOG,
        [
            song(f"A{n:03}", song_id=f"S{n}", title=f"Song {n}")
            for n in range(FILE_COUNT)
        ],
    )
    plays = [
        make_play(1, song="Song 0"),
        make_play(1, 1, file="2019/01/a", song="Song 119"),
    ]
    append_feed_rows(source, LISTEN_LOG, plays)
    append_feed_rows(
        source, LOG_JSON_LINES, [event | {"line": as_json(event)} for event in plays]
    )
    dataframe_class = type(spark.range(0))
    file_names = []
    original_collect = dataframe_class.collect

    def collect_spy(self):
        rows = original_collect(self)
        file_names.extend(
            value
            for row in rows
            for value in row
            if str(value).startswith("song_data/")
        )
        return rows

    monkeypatch.setattr(dataframe_class, "collect", collect_spy)
    return file_names


def test_lookup_collects_only_bounds_of_four_batches(spark, source, collected):
    assert collect_sorted_rows(
        song_id_lookup(spark, source, title="Song 119"), "song_id"
    ) == [("S119",)]
    assert set(collected) == {
        song(f"A{n:03}")["source_file"] for n in (0, 29, 30, 59, 60, 89, 90, 119)
    }


def test_compaction_loads_out_of_order_files_and_collects_only_batch_bounds(
    spark, source, target, collected
):
    assert collect_sorted_rows(music_feeds_compact(spark, source, target)) == [
        ("listen_log", 2, 2),
        ("song_catalog", 120, 120),
    ]
    append_feed_rows(source, SONG_CATALOG, [song("A010b"), song("A100b")])
    assert collect_sorted_rows(music_feeds_compact(spark, source, target)) == [
        ("listen_log", 2, 2),
        ("song_catalog", 122, 122),
    ]
    assert len(collected) <= 12


def test_star_load_collects_only_batch_bounds(spark, source, collected):
    assert collect_sorted_rows(star_upsert_load(spark, source), "song_id") == [
        ("S0",),
        ("S119",),
    ]
    assert len(collected) <= 10


def test_raw_load_collects_only_batch_bounds(spark, source, collected):
    assert collect_sorted_rows(
        raw_backlog_load(spark, source), "commit_no", "loaded", "new_users"
    ) == [(5, 1, 1), (6, 1, 0)]
    assert len(collected) <= 10


def test_repair_collects_only_batch_bounds(spark, source, collected):
    plays_df = songplays_late_catalog_repair(
        spark, source, known_before="song_data/A/A/A/A020"
    )
    assert collect_sorted_rows(plays_df, "song_id", "matched_by") == [
        ("S0", "load"),
        ("S119", "repair"),
    ]
    assert len(collected) <= 12


def test_resume_collects_only_batch_bounds(spark, source, collected):
    counts_df = star_upsert_resume(spark, source, stop_at="log_data/2019").filter(
        "table_name LIKE 'song%'"
    )
    assert collect_sorted_rows(
        counts_df, "table_name", "rows_at_stop", "rows_final"
    ) == [("songplays", 1, 2), ("songs", 120, 120)]
    assert len(collected) <= 10
