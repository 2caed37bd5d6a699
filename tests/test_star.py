"""Tests for the tables that star schema loads write besides the one they return, and for behavior across runs."""

import hashlib
import json
from pathlib import Path

import pytest

from starloom.operators.checks import Check, QualityError
from starloom.plans.quality.declared import dq_null_gate
from starloom.plans.star import (
    backfill,
    backlog,
    dimensions,
    lake,
    model,
    reconcile,
    scheduled,
    upsert,
    warehouse,
)
from starloom.plans.star.duckdb_sql import LOG_FILE_ACCOUNTS
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG
from starloom.storage.ledger import Ledger
from starloom.storage.tables import Warehouse
from tests.rows import (
    NOON,
    as_json,
    at,
    append_feed_rows,
    write_raw_file,
    make_play,
    song,
)
from tests.support import (
    assert_matches_sql,
    count_written_rows,
    fail_once,
    get_physical_plan,
    collect_sorted_rows,
    get_reference_sql,
)


@pytest.fixture
def music(spark, source):
    """Seed the source with a user who upgrades, three catalog rows sharing a title, and one invalid row of each kind."""
    catalog = [
        song("A"),
        song("B", song_id="S2", duration=218.9),
        song("C", song_id="S3", artist_id="A2", artist_name="Trio"),
    ]
    append_feed_rows(
        source, SONG_CATALOG, [*catalog, song("D", song_id=None, title="Keyless")]
    )
    events = [
        make_play(1),
        make_play(2, 1, level="paid", song="Unlisted"),
        make_play(3, 2, page="Home", user_id="2"),
    ]
    append_feed_rows(
        source, LISTEN_LOG, [*events, make_play(4, 3, user_id="", song="Unlisted")]
    )
    return source


def test_upsert_star_tables(spark, music, target):
    assert collect_sorted_rows(
        upsert.star_upsert_load(spark, music, target), "level", "song_id"
    ) == [
        ("free", "S1"),
        ("paid", None),
    ]
    star = upsert.UpsertStar(spark, target)
    assert collect_sorted_rows(star.read(model.USERS)) == [
        (1, "Ama", None, None, "paid")
    ]
    assert collect_sorted_rows(star.read(model.TIME)) == [
        (NOON, 12, 5, 45, 11, 2018, 0),
        (at(1), 12, 5, 45, 11, 2018, 0),
    ]
    assert collect_sorted_rows(
        star.read(model.REJECTED_PLAYS), "line_no", "missing_columns"
    ) == [(4, "user_id")]
    assert collect_sorted_rows(
        star.read(model.REJECTED_SONGS), "title", "missing_columns"
    ) == [("Keyless", "song_id")]


def test_song_lookup_filters_on_provided_attributes(spark, music, target):
    assert upsert.song_id_lookup(spark, music, target, title="Harbour").count() == 3
    stored_matches_df = upsert.song_id_lookup(
        spark, None, target, title="Harbour", artist="Quartet", length=218.9
    )
    assert collect_sorted_rows(stored_matches_df) == [("S2", "A1", "Quartet", 218.9)]


def test_play_ids_stay_unique_after_a_load_without_plays(spark, music, target):
    append_feed_rows(
        music,
        LISTEN_LOG,
        [
            make_play(1, file="2018/12/a", page="Home"),
            make_play(1, 5, file="2019/01/a"),
        ],
    )
    for path_cutoff, expected_count in (
        ("log_data/2018/12", 2),
        ("log_data/2019", 2),
        (None, 3),
    ):
        assert (
            len(
                set(
                    collect_sorted_rows(
                        upsert.star_upsert_load(spark, music, target, path_cutoff),
                        "songplay_id",
                    )
                )
            )
            == expected_count
        )


def test_upsert_star_loads_raw_files_incrementally_and_recovers_from_interruption(
    spark, source, target, monkeypatch
):
    write_raw_file(source, "song_data/A/A/A/a.json", json.dumps(song("A")))
    write_raw_file(
        source,
        "log_data/2018/11/a.json",
        as_json(make_play(1)),
        as_json(make_play(2, 1)),
    )
    initial_rows = collect_sorted_rows(upsert.star_upsert_load(spark, source, target))
    assert (
        collect_sorted_rows(upsert.star_upsert_load(spark, source, target))
        == initial_rows
    )

    write_raw_file(
        source, "song_data/A/A/A/b.json", json.dumps(song("B", artist_name="Renamed"))
    )
    write_raw_file(
        source,
        "log_data/2018/11/b [1].json",
        as_json(make_play(1, first_name="Other", level="paid")),
    )
    star = upsert.UpsertStar(spark, target)
    star.load_catalog(source)
    fail_once(monkeypatch, Ledger, "commit")
    with pytest.raises(InterruptedError):
        upsert.star_upsert_load(spark, source, target)
    assert collect_sorted_rows(star.read(upsert.SONGPLAYS)) == initial_rows

    plays_df = upsert.star_upsert_load(spark, source, target)
    assert collect_sorted_rows(plays_df)[:2] == initial_rows
    assert len(set(collect_sorted_rows(plays_df, "songplay_id"))) == 3
    assert collect_sorted_rows(plays_df, "song_id") == [("S1",)] * 3
    assert collect_sorted_rows(star.read(model.USERS), "first_name", "level") == [
        ("Ama", "paid")
    ]
    plays_by_level_sql = "SELECT users.level, count(*) FROM songplays JOIN users USING (user_id) GROUP BY 1"
    assert collect_sorted_rows(
        upsert.keyed_star_query(spark, target, plays_by_level_sql)
    ) == [("paid", 3)]
    assert star.read(model.TIME).count() == 2


def test_warehouse_star_tables(spark, music, target):
    warehouse.star_warehouse_load(spark, music, target)
    assert collect_sorted_rows(
        warehouse.star_warehouse_load(spark, music, target), "song_id"
    ) == [("S1",), ("S2",)]
    star_warehouse = warehouse.StarWarehouse(spark, target)
    assert collect_sorted_rows(
        star_warehouse.sql("SELECT user_id, level FROM users")
    ) == [(1, "free"), (1, "paid"), (2, "free")]
    assert collect_sorted_rows(
        star_warehouse.sql("SELECT weekday, count(*) FROM time GROUP BY 1")
    ) == [(1, 4)]
    songs_by_artist_sql = (
        "SELECT song_id FROM songs JOIN artists USING (artist_id) WHERE name = :name"
    )
    assert collect_sorted_rows(
        star_warehouse.sql(songs_by_artist_sql, name="Trio")
    ) == [("S3",)]
    assert star_warehouse.sql(
        "SELECT * FROM artists WHERE name = :name", name="' OR '' = '"
    ).isEmpty()


def test_reset_empties_all_warehouse_tables(spark, music, target):
    warehouse.StarWarehouse(spark, target).stage(music)
    assert collect_sorted_rows(warehouse.warehouse_reset(spark, target)) == sorted(
        (table.name, 0) for table in warehouse.TABLES
    )


def test_warehouse_ids_have_no_gaps(as_if_large, odd_source):
    ids = collect_sorted_rows(
        warehouse.star_warehouse_load(as_if_large, odd_source), "songplay_id"
    )
    assert ids and ids == [(n,) for n in range(len(ids))]


def test_star_previews_show_the_first_rows_of_each_table(spark, music):
    preview_rows = collect_sorted_rows(
        warehouse.star_table_previews(spark, music, rows=2)
    )
    assert [row[:2] for row in preview_rows] == sorted(
        (table.name, n) for table in warehouse.STAR_TABLES for n in (1, 2)
    )
    assert [
        json.loads(row_json)["song_id"]
        for name, _, row_json in preview_rows
        if name == "songs"
    ] == ["S1", "S2"]


def test_lake_star_tables(spark, music, target):
    append_feed_rows(music, LISTEN_LOG, [make_play(1)])
    lake.star_lake_load(spark, music, target)
    plays_df = lake.star_lake_load(spark, music, target)
    assert collect_sorted_rows(plays_df.groupBy("songplay_id").count(), "count") == [
        (3,),
        (3,),
    ]
    time_df = Warehouse(spark, target).read(lake.TIME)
    assert (
        collect_sorted_rows(plays_df.join(time_df, "start_time"), "weekday")
        == [("Mon",)] * 6
    )
    assert collect_sorted_rows(
        Warehouse(spark, target).read(lake.USERS), "user_id", "level"
    ) == [
        ("", "free"),
        ("1", "free"),
        ("1", "paid"),
    ]
    for partition_dir in (
        "songplays/year=2018/month=11",
        "time/year=2018/month=11",
        "songs/year=2001",
    ):
        assert Path(target, partition_dir).is_dir()


def test_partitioning_by_artist_produces_the_same_songs(spark, odd_source, target):
    songs_df = lake.lake_catalog_load(spark, odd_source, target, artist_folders=True)
    assert_matches_sql(songs_df, odd_source, get_reference_sql(lake.lake_catalog_load))
    assert any(Path(target).glob("songs/year=0/artist_id=A*"))


def test_late_arriving_plays_are_added_only_to_reloaded_month(spark, source, target):
    append_feed_rows(source, LISTEN_LOG, [make_play(1), make_play(2, 30 * 24 * 60)])
    lake.lake_plays_load(spark, source, target)
    append_feed_rows(source, LISTEN_LOG, [make_play(3), make_play(4, 30 * 24 * 60)])
    daily_plays_df = lake.lake_plays_load(spark, source, target, month="2018-12-01")
    assert collect_sorted_rows(daily_plays_df, "month", "plays") == [(11, 1), (12, 2)]


def test_reloading_month_without_plays_clears_its_partition(spark, source, target):
    append_feed_rows(source, LISTEN_LOG, [make_play(1), make_play(2, 30 * 24 * 60)])
    data_lake = lake.Lake(spark, target)
    log_df = LISTEN_LOG.read(spark, source)
    data_lake.load_plays(log_df)
    data_lake.reload_month(log_df.filter("line_no = 1"), "2018-12-24")
    assert collect_sorted_rows(data_lake.daily_plays()) == [(2018, 11, 5, 1, 1)]


def test_scheduled_runs_append_their_input_folder_idempotently(spark, music, target):
    append_feed_rows(
        music, LISTEN_LOG, [make_play(1, 60, file="2018/12/2018-12-01", user_id="5")]
    )
    for run_time in ("2018-11-30", "2018-12-01", "2018-12-01"):
        plays_df = scheduled.star_gated_load(
            spark, music, target, run_time, "log_data/{year}/{month}/"
        )
    assert collect_sorted_rows(plays_df, "userid", "songid") == [
        (1, None),
        (1, "S1"),
        (5, "S1"),
    ]
    assert (hashlib.md5(b"12018-11-05 12:00:00").hexdigest(),) in collect_sorted_rows(
        plays_df, "playid"
    )
    target_warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(target_warehouse.read(scheduled.USERS), "userid") == [
        (5,)
    ]
    assert (
        collect_sorted_rows(target_warehouse.read(scheduled.TIME), "month", "weekday")
        == [("11", "1")] * 3
    )
    assert target_warehouse.read(scheduled.REJECTED_PLAYS).count() == 1


def test_scheduled_run_can_match_on_duration_in_whole_seconds(spark, music):
    plays_df = scheduled.star_gated_load(spark, music, match_rule="title_artist_second")
    assert collect_sorted_rows(plays_df, "songid") == [(None,), ("S1",), ("S2",)]


def test_step_failing_after_write_is_retried_without_duplicates(
    spark, music, monkeypatch
):
    original_overwrite = Warehouse.overwrite_partition

    def write_and_check_if_songplays(target_warehouse, table, df, **partition):
        original_overwrite(target_warehouse, table, df, **partition)
        return table == scheduled.SONGPLAYS

    failures = fail_once(
        monkeypatch, Warehouse, "overwrite_partition", write_and_check_if_songplays
    )
    assert scheduled.star_gated_load(spark, music, retry_delay_seconds=0).count() == 2
    assert failures


def test_quality_gates_report_first_failed_check(spark, music):
    checks = [
        *scheduled.NULL_KEY_CHECKS,
        Check.no_nulls("songplays", "songid"),
        Check("size", "SELECT count(*) FROM songs"),
    ]
    with pytest.raises(QualityError, match=r"songplays\.songid\) expected 0, found 1"):
        scheduled.star_gated_load(spark, music, checks=checks)
    with pytest.raises(QualityError, match=r"songs\.songid\) expected 0, found 1"):
        dq_null_gate(spark, music, gate=True)


@pytest.mark.parametrize("folder_hours", [1, 24])
def test_rerunning_an_hour_overwrites_only_its_own_rows(
    spark, music, target, folder_hours
):
    def run_backfill(first_hour, last_hour):
        report_df = backfill.star_hourly_backfill(
            spark, music, target, first_hour, last_hour, False, folder_hours
        )
        return collect_sorted_rows(
            report_df, "run_hour", "staged_rows", "fact_rows", "fact_rows_so_far"
        )

    append_feed_rows(music, LISTEN_LOG, [make_play(5, 60), make_play(6, 120)])
    assert run_backfill(NOON, at(60)) == [(NOON, 4, 2, 2), (at(60), 1, 1, 3)]
    append_feed_rows(
        music,
        LISTEN_LOG,
        [make_play(1, 59, file="late"), make_play(2, 119, file="late")],
    )
    assert run_backfill(at(90), at(90)) == [(NOON, 4, 2, 2), (at(60), 2, 2, 4)]


@pytest.mark.parametrize(
    "job", [dimensions.users_upsert_latest_level, dimensions.artists_insert_first_wins]
)
def test_dimensions_are_unaffected_by_batch_boundaries_and_replays(
    spark, odd_source, target, job
):
    job(spark, odd_source, target, batch_starts=["log_data/2018/12", "song_data/B"])
    assert_matches_sql(
        job(spark, odd_source, target, batch_starts=[]),
        odd_source,
        get_reference_sql(job),
    )


def test_colocated_tables_join_without_a_shuffle(as_if_large, music):
    plan = get_physical_plan(dimensions.songs_artists_colocated(as_if_large, music))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_hourly_backfill_from_raw_log_writes_only_requested_hour(
    spark, source, target, monkeypatch
):
    write_raw_file(source, "song_data/A/A/A/a.json", json.dumps(song("A")))
    write_raw_file(
        source,
        "log_data/a.json",
        *(as_json(make_play(minute, minute)) for minute in range(5000)),
    )
    backfill.star_hourly_backfill(
        spark, source, target, NOON, NOON, repeat_latest=False
    )
    existing_files = set(Path(target, "songplays").rglob("*.parquet"))
    written_row_counts = count_written_rows(monkeypatch)
    report_df = backfill.star_hourly_backfill(
        spark, source, target, at(60), at(60), repeat_latest=False
    )
    assert collect_sorted_rows(report_df, "fact_rows") == [(60,), (60,)]
    # The journal contains the hour's plays plus one row identifying their partition.
    assert max(written_row_counts) == 61
    assert existing_files < set(Path(target, "songplays").rglob("*.parquet"))


def test_scheduled_run_with_target_requires_run_time(spark, music, target):
    with pytest.raises(ValueError, match="run_time"):
        scheduled.star_gated_load(spark, music, target)


def test_restart_skips_committed_batches(spark, music, target, monkeypatch):
    append_feed_rows(
        music,
        LISTEN_LOG,
        [make_play(1, 5, file="2018/12/a"), make_play(1, 6, file="2019/01/a")],
    )
    upsert.UpsertStar(spark, target).load_catalog(music)
    monkeypatch.setattr("starloom.sources.feed.MAX_NAMED_FILES", 2)
    fail_once(monkeypatch, Ledger, "commit", lambda _, load_no: load_no == 3)
    with pytest.raises(InterruptedError):
        upsert.star_upsert_load(spark, music, target)
    upsert.star_upsert_load(spark, music, target)
    rows_per_load_df = (
        upsert.UpsertStar(spark, target)
        .ledger.read_numbered(upsert.SONGPLAYS)
        .groupBy("load_no")
        .count()
    )
    assert collect_sorted_rows(rows_per_load_df) == [(2, 3), (4, 1)]


def test_interrupted_backlog_load_processes_each_line_exactly_once(
    spark, odd_source, target, monkeypatch
):
    fail_once(monkeypatch, Ledger, "commit", lambda _, load_no: load_no == 3)
    with pytest.raises(InterruptedError):
        backlog.raw_backlog_load(spark, odd_source, target)
    file_audit_df = backlog.raw_backlog_load(spark, odd_source, target)
    assert_matches_sql(file_audit_df.drop("commit_no"), odd_source, LOG_FILE_ACCOUNTS)
    commits = [
        commit_no
        for _, commit_no in collect_sorted_rows(
            file_audit_df, "source_file", "commit_no"
        )
    ]
    assert (
        commits == sorted(commits)
        and commits[0] == 2
        and 3 not in commits
        and commits[-1] > 3
    )
    star = upsert.UpsertStar(spark, target)
    stored_counts = (
        star.read(upsert.SONGPLAYS).count(),
        star.read(backlog.REJECTED_LINES).count(),
    )
    assert collect_sorted_rows(
        file_audit_df.selectExpr("sum(loaded)", "sum(malformed + unusable)")
    ) == [stored_counts]


def test_repair_backfills_missing_song_ids_idempotently_and_preserves_other_data(
    spark, music, target, monkeypatch
):
    rows_before_repair = collect_sorted_rows(
        upsert.star_upsert_load(spark, music, target).drop("song_id", "artist_id")
    )
    append_feed_rows(
        music,
        SONG_CATALOG,
        [song("E", song_id="S9", title="Unlisted"), song("F", song_id="S0")],
    )
    fail_once(monkeypatch, Ledger, "commit", lambda _, load_no: load_no == 4)
    with pytest.raises(InterruptedError):
        upsert.songplays_repair(spark, music, target)
    for _ in range(2):
        lineage_df = upsert.songplays_repair(spark, music, target)
        assert collect_sorted_rows(lineage_df, "line_no", "song_id", "matched_by") == [
            (1, "S1", "load"),
            (2, "S9", "repair"),
        ]
    assert (
        collect_sorted_rows(
            upsert.UpsertStar(spark, target)
            .read(upsert.SONGPLAYS)
            .drop("song_id", "artist_id")
        )
        == rows_before_repair
    )


def test_reconciles_stored_facts_without_reloading(spark, music, target):
    table_dirs = {"warehouse": f"{target}/warehouse", "lake": f"{target}/lake"}
    reconcile.warehouse_lake_reconcile(spark, music, **table_dirs)
    differences_df = reconcile.warehouse_lake_reconcile(
        spark, target=target, **table_dirs
    )
    assert collect_sorted_rows(
        differences_df, "song_id", "warehouse_rows", "lake_rows", "difference"
    ) == [("S3", 0, 1, "only_lake")]
    assert collect_sorted_rows(Warehouse(spark, target).read(reconcile.REPORT)) == [
        (2, 3)
    ]
