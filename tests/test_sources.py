"""Raw files produce the same rows as Parquet inputs, and jobs run on them end to end.

The files written by these tests, including their names and deliberately malformed lines, are synthetic.
"""

import json
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starloom.frames import create_dataframe
from starloom.jobs import JOBS
from starloom.plans.mart.prices import price_fact_load, price_history_prepare
from starloom.plans.staging.compaction import music_feeds_compact
from starloom.plans.staging.documents import stage_log_json
from starloom.plans.staging.folders import stage_log_folder, stage_price_csv
from starloom.sources.crypto import BAR_VALUE_FIELDS, PRICE_BARS, PRICE_CSV_LINES
from starloom.sources.json_fields import (
    Field,
    count_keys,
    extract_fields,
    with_json_paths,
)
from starloom.sources.music import LISTEN_LOG, LOG_JSON_LINES
from tests.rows import as_json, append_feed_rows, write_raw_file, make_play, song
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_job_runner,
    collect_sorted_rows,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def both_forms(spark, data_dir, tmp_path_factory):
    """Return the smallest sample as raw files and as tables. The log is renumbered, as files can't repeat a line number."""
    sample_dir = data_dir / "sf0.001"
    raw_dir = tmp_path_factory.mktemp("raw") / "a+b c%"
    tables_dir = tmp_path_factory.mktemp("tables")

    def read_rows(table_name):
        return pq.read_table(sample_dir / f"{table_name}.parquet").to_pylist()

    def group_rows_by_file(table_name, file_column="source_file"):
        rows_by_file = defaultdict(list)
        for row in sorted(read_rows(table_name), key=lambda row: row["line_no"]):
            rows_by_file[row[file_column]].append(row)
        return rows_by_file.items()

    for table_path in sample_dir.glob("*.parquet"):
        if table_path.stem != LISTEN_LOG.name:
            (tables_dir / table_path.name).symlink_to(table_path)
    events_by_file = group_rows_by_file("listen_log")
    append_feed_rows(
        tables_dir,
        LISTEN_LOG,
        (
            row | {"line_no": n}
            for _, events in events_by_file
            for n, row in enumerate(events, start=1)
        ),
    )
    for name, events in events_by_file:
        write_raw_file(raw_dir, name, *map(as_json, events))
    for row in read_rows("song_catalog"):
        write_raw_file(raw_dir, row.pop("source_file"), json.dumps(row, indent=1))
    for feed in ("event_csv_lines", "price_csv_lines"):
        for name, lines in group_rows_by_file(feed):
            write_raw_file(raw_dir, name, *(row["line"] for row in lines))
    columns = ("price_timestamp", *BAR_VALUE_FIELDS, "currency_name")
    for pair, bars in group_rows_by_file("price_bars", "currency_name"):
        records = (
            ",".join("" if bar[name] is None else str(bar[name]) for name in columns)
            for bar in bars
        )
        write_raw_file(raw_dir, f"price_history/{pair}.csv", "a,b,c,d,e,f,g", *records)
    for feed in ("coin_listings", "tweet_hits", "sentiment_lexicon"):
        write_raw_file(
            raw_dir,
            f"{feed}/all.json",
            *(
                json.dumps(row, default=lambda ts: ts.isoformat())
                for row in read_rows(feed)
            ),
        )
    return str(raw_dir), str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "star_upsert_resume",
        "star_warehouse_load",
        "star_lake_load",
        "star_gated_load",
        "stage_run_month",
        "event_csv_consolidate",
        "event_query_tables_load",
        "price_history_prepare",
        "tweet_ingest",
        "crypto_mart_load",
        "stream_songplays_load",
        "stream_price_candles",
        "stream_tweet_latest",
    ],
)
def test_job_on_raw_files_matches_reference_sql(spark, both_forms, name):
    raw_dir, tables_dir = both_forms
    assert_matches_sql(
        get_job_runner(name)(spark, raw_dir), tables_dir, get_reference_sql(JOBS[name])
    )


def test_line_numbers_are_preserved_across_file_splits(spark, source):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    expected = [
        (f"log_data/{name}.json", n, "" if n % 7 == 1 else str(n))
        for name in "ab"
        for n in range(1, 1001)
    ]
    for name in "ab":
        write_raw_file(
            source, f"log_data/{name}.json", *(line for *_, line in expected[:1000])
        )
    write_raw_file(source, "log_data/notes.txt", "not a log")
    assert collect_sorted_rows(LOG_JSON_LINES.read(session, source)) == expected


@pytest.mark.parametrize("max_named_files", [1, 100], ids=["file by file", "at once"])
def test_compaction_adds_each_raw_file_once(
    spark, source, target, monkeypatch, max_named_files
):
    monkeypatch.setattr("starloom.sources.feed.MAX_NAMED_FILES", max_named_files)
    write_raw_file(source, "song_data/A/A/A/a.json", json.dumps(song("A")))
    write_raw_file(source, "log_data/b.json", as_json(make_play(1)))
    write_raw_file(source, "log_data/empty.json")
    music_feeds_compact(spark, source, target)
    write_raw_file(
        source, "log_data/a.json", as_json(make_play(1, 1)), as_json(make_play(2, 2))
    )
    for _ in range(2):
        assert collect_sorted_rows(music_feeds_compact(spark, source, target)) == [
            ("listen_log", 2, 3),
            ("song_catalog", 1, 1),
        ]
    assert collect_sorted_rows(LISTEN_LOG.read(spark, target)) == collect_sorted_rows(
        LISTEN_LOG.read(spark, source)
    )


def test_run_with_missing_input_folder_truncates_staging_table(spark, source, target):
    write_raw_file(source, "log_data/2018/11/a.json", as_json(make_play(1)))
    assert stage_log_folder(spark, source, "2018-11-15", target).count() == 1
    assert stage_log_folder(spark, source, "2018-12-15", target).isEmpty()


def test_json_paths_extract_nested_values_in_declared_order(spark, source, target):
    write_raw_file(
        source,
        "log_data/a.json",
        '{"device": {"os": "x"}, "trials": [4, "5"], "at": "2018-11-01T21:05:00Z"}',
        '{"trials": [1, 1.5]}',
    )
    fields = [
        Field("trials[1]", "trial", "int"),
        Field("device.os", "os"),
        Field("at", "seen", "time"),
    ]
    stage_log_json(spark, source, target, fields)
    staged_df = stage_log_json(spark, source, target, fields)
    assert collect_sorted_rows(staged_df) == [
        ("log_data/a.json", 1, 5, "x", datetime(2018, 11, 1, 21, 5))
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/staged_log_rejects"), "line_no", "bad_field"
    ) == [(2, "trials[1]")]
    with pytest.raises(ValueError, match="kind"):
        Field("a", "a", "money")


def test_jsonpaths_file_maps_to_columns_by_position(spark, source):
    write_raw_file(
        source, "log_data/a.json", '{"who": {"first name": "Ama"}, "trials": [4, 5]}'
    )
    write_raw_file(
        source,
        "paths.json",
        json.dumps({"jsonpaths": ["$['who']['first name']", "$.trials[1]"]}, indent=1),
    )
    fields = [Field("unused", "name"), Field("unused", "trial", "int")]
    staged_df = stage_log_json(
        spark, source, paths=fields, paths_file=f"{source}/paths.json"
    )
    assert collect_sorted_rows(staged_df, "name", "trial") == [("Ama", 5)]


@pytest.mark.parametrize("json_paths", [[], ["$.a[*]"], ["$..a"], ["$['a.b']"], ["a"]])
def test_rejects_json_paths_that_do_not_select_a_single_value(json_paths):
    with pytest.raises(ValueError, match="path"):
        with_json_paths([Field("a", "a")], json_paths)


def test_integers_keep_full_64_bit_precision(spark, source):
    numbers = [
        "9007199254740993.0",
        '"9223372036854775807"',
        "-9223372036854775808",
        "9223372036854775808",
        '"1e-99"',
    ]
    write_raw_file(
        source, "log_data/a.json", *(f'{{"sessionId": {number}}}' for number in numbers)
    )
    assert collect_sorted_rows(
        stage_log_json(spark, source), "line_no", "session_id"
    ) == [
        (1, 2**53 + 1),
        (2, 2**63 - 1),
        (3, -(2**63)),
    ]


def test_integers_in_scientific_notation_are_validated_without_rounding(spark, source):
    numbers = [
        "9007199254740993e0",
        "0.7E+1",
        "1e-400",
        "7.0000000000000000001e0",
        "7." + "0" * 45 + "1",
        "07e0",
    ]
    write_raw_file(
        source,
        "log_data/a.json",
        *(f'{{"song": "a\\": 1e5,", "status": 2, "sessionId": {n} }}' for n in numbers),
    )
    staged_rows = collect_sorted_rows(
        stage_log_json(spark, source), "line_no", "session_id", "song"
    )
    assert staged_rows == [(1, 2**53 + 1, 'a": 1e5,'), (2, 7, 'a": 1e5,')]


def test_scientific_notation_in_double_field_preserves_integer_precision(spark):
    fields = [
        Field("size", "size", "double"),
        Field("rate", "rate", "double"),
        Field("box.size", "count", "bigint"),
    ]
    lines = [
        '{"rate":1.5E12}',
        '{"rate":1e999}',
        '{"rate":2e0,"box":{"size":9007199254740993e0}}',
    ]
    staged_df = extract_fields(
        create_dataframe(spark, zip(lines), "line string"), "line", fields
    )
    expected = [
        (None, None, "rate"),
        (2.0, 9007199254740993, None),
        (1.5e12, None, None),
    ]
    assert_same_rows(
        collect_sorted_rows(staged_df, "rate", "count", "bad_field"), expected
    )


def test_duplicate_json_key_is_counted_once(spark):
    lines_df = create_dataframe(
        spark,
        [('{"a": 1, "a": 2, "b": {"c": 1, "c": 2}, "t": "true"}',)],
        "line string",
    )
    assert collect_sorted_rows(count_keys(lines_df, "line")) == [
        ("a", "number", 1),
        ("b", "object", 1),
        ("t", "string", 1),
    ]


def test_price_csv_is_staged_by_position(spark, source):
    write_raw_file(
        source,
        "a.csv",
        "volume,high,x,x,x,x,x",
        "2018-11-01 21:05:00,1,2,3,4,5,a",
        "2018-11-01T22:05:00.5+01:00,,,,,0.25,b",
    )
    assert collect_sorted_rows(stage_price_csv(spark, source)) == [
        (datetime(2018, 11, 1, 21, 5), 1.0, 2.0, 3.0, 4.0, 5.0, "a"),
        (datetime(2018, 11, 1, 21, 5, 0, 500000), None, None, None, None, 0.25, "b"),
    ]


def test_price_csv_preserves_unusual_pair_names_and_accepts_lf_or_crlf(spark, source):
    write_raw_file(
        source,
        "a.csv",
        "a,b,c,d,e,f,g",
        ',1,,,,,"two\nlines"',
        ',2,,,,,""',
        ",3,,,,, spaced ",
    )
    write_raw_file(source, "b.csv", "a,b,c,d,e,f,g\r", ",4,,,,,windows\r", "")
    staged_rows = collect_sorted_rows(
        stage_price_csv(spark, source), "price_open", "currency_name"
    )
    assert_same_rows(
        staged_rows,
        [(1.0, "two\nlines"), (2.0, ""), (3.0, " spaced "), (4.0, "windows")],
    )


def test_later_price_file_takes_precedence_regardless_of_arrival_order(
    spark, source, target
):
    def make_bar_line(close):
        return f"2018-11-05 12:00:00,1,{close},9,1,1,btcusd"

    for name, closes in (
        ("btcusd.csv", [4, 5]),
        ("btcusd.v2.csv", [9]),
        ("btcusd.v1.csv", [6, 7, 8]),
    ):
        write_raw_file(
            source,
            f"price_history/{name}",
            "a,b,c,d,e,f,g",
            *map(make_bar_line, closes),
        )
        candles_df = JOBS["stream_price_candles"](spark, source, target)
    assert collect_sorted_rows(candles_df, "price_close") == collect_sorted_rows(
        JOBS["price_daily_candles"](spark, source), "price_close"
    )
    assert collect_sorted_rows(candles_df, "price_close") == [(9.0,)]


def test_prepared_prices_load_into_mart(spark, source, target):
    write_raw_file(
        source,
        "crypto_data/btcusd.v2.csv",
        "Unnamed: 0,time,open,close,high,low,volume",
        "0,60000,1,2,3,0.5,7",
    )
    write_raw_file(
        source, "crypto_data/ethusd.csv", "time,open,close,high,low,volume", "halted"
    )
    price_history_prepare(spark, source, target)
    assert price_history_prepare(spark, source, target).count() == 2
    assert {
        partition_dir.name
        for partition_dir in Path(target, "price_history").glob("pair=*")
    } == {"pair=btcusd", "pair=ethusd"}
    assert collect_sorted_rows(price_fact_load(spark, target)) == [
        (0, datetime(1970, 1, 1, 0, 1), 1.0, 2.0, 3.0, 0.5, 7.0, "btcusd")
    ]


def test_correction_order_is_preserved_when_pair_partition_spans_multiple_files(
    spark, source, target
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    lines = [
        "time,open,close,high,low,volume",
        *(f"{n % 3 * 86_400_000},1,{n},1,1,1" for n in range(1, 3001)),
    ]
    rows = [
        {"source_file": "btcusd.csv", "line_no": n, "line": line}
        for n, line in enumerate(lines, start=1)
    ]
    Random(1).shuffle(rows)
    for part in range(4):
        append_feed_rows(source, PRICE_CSV_LINES, rows[part::4])
    price_history_prepare(session, source, target)
    assert len(list(Path(target).glob("price_history/pair=btcusd/*.csv"))) > 1
    assert collect_sorted_rows(
        PRICE_BARS.read(spark, target), "line_no", "price_close"
    ) == [(n, n) for n in range(1, 3001)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_source):
    plan = get_physical_plan(JOBS["top_songs_weekly"](spark, sample_source))
    assert "EqualTo(page,NextSong)" in plan
    assert "user_agent" not in plan
    assert "WindowGroupLimit" in plan
    log_2018_df = LISTEN_LOG.read_under(spark, sample_source, "log_data/2018/")
    assert "StringStartsWith(source_file,log_data/2018/" in get_physical_plan(
        log_2018_df
    )
