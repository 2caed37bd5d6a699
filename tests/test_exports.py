"""Tests for the on-disk format of the consolidated CSV and lookup tables, using synthetic valid and malformed rows."""

from pathlib import Path

import pyarrow.parquet as pq

from starloom.plans.exports.consolidate import event_csv_consolidate
from starloom.plans.exports.lookups import (
    BY_SESSION,
    PlayLookups,
    event_query_tables_load,
    lookup_song_listeners,
)
from starloom.sources.music import EXPORT_FIELDS
from tests.rows import write_raw_file
from tests.support import get_physical_plan, collect_sorted_rows

HEADER = ",".join(EXPORT_FIELDS)


def record(item_in_session: int | str, title: str) -> str:
    """Build a CSV record for a play by user 1 in session 3."""
    fields = {
        "artist": "Quartet",
        "song": title,
        "session_id": "3",
        "item_in_session": str(item_in_session),
        "user_id": "1",
    }
    return ",".join(fields.get(name, "") for name in EXPORT_FIELDS)


def test_consolidate_quotes_all_fields_and_quarantines_malformed_records(
    spark, source, target
):
    write_raw_file(
        source,
        "event_data/a.csv",
        HEADER,
        record(0, '"Two\nlines, ""quoted"""'),
        "too,short",
    )
    assert collect_sorted_rows(
        event_csv_consolidate(spark, source, target), "song"
    ) == [('Two\nlines, "quoted"',)]
    (output_file,) = Path(target, "event_plays").glob("*.csv")
    assert output_file.read_text().startswith('"artist","first_name",')
    assert output_file.read_text().endswith(
        '\n"Quartet","","","0","","","","","3","Two\nlines, ""quoted""","1"\n'
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/malformed_records"), "line"
    ) == [("too,short",)]


def test_consolidate_handles_crlf_line_endings_and_bom(spark, source):
    write_raw_file(
        source,
        "event_data/a.csv",
        f"\ufeff{HEADER}\r",
        record(0, "Harbour") + "\r",
        record(1, '"A, B"') + "\r",
        "",
    )
    assert collect_sorted_rows(
        event_csv_consolidate(spark, source), "song", "user_id"
    ) == [("A, B", "1"), ("Harbour", "1")]


def test_upsert_keeps_latest_record_regardless_of_load_order(spark, tmp_path, target):
    write_raw_file(
        tmp_path / "new",
        "event_data/b.csv",
        HEADER,
        record(10, "Corrected"),
        record("#REF", "Keyless"),
        "cut",
    )
    write_raw_file(
        tmp_path / "old",
        "event_data/a.csv",
        HEADER,
        record(10, "Wrong"),
        record(2, "Opening"),
    )
    for batch_name in ("new", "old", "old"):
        event_query_tables_load(spark, str(tmp_path / batch_name), target)
    lookups = PlayLookups(spark, target)
    assert [row.song_title for row in lookups.session_playlist(1, 3).collect()] == [
        "Opening",
        "Corrected",
    ]
    assert collect_sorted_rows(lookups.song_at(3, 10), "song_title") == [("Corrected",)]
    assert collect_sorted_rows(
        lookup_song_listeners(spark, target=target, title="Keyless"), "user_id"
    ) == [(1,)]
    assert collect_sorted_rows(spark.read.parquet(f"{target}/malformed_records")) == [
        ("event_data/b.csv", 4, "cut")
    ]
    assert collect_sorted_rows(
        lookups.warehouse.read(BY_SESSION.rejects), "song_title"
    ) == [("Keyless",)]


def test_lookup_prunes_to_one_bucket_of_sorted_files(spark, sample_source, target):
    lookups = PlayLookups(spark, target)
    lookups.load(sample_source, BY_SESSION)
    plan = get_physical_plan(lookups.song_at(338, 4))
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert "EqualTo(session_id,338)" in plan
    assert (
        len({Path(file).parent for file in lookups.song_at(338, 4).inputFiles()}) == 1
    )
    parquet_files = list(Path(target, BY_SESSION.name).glob("bucket=*/*.parquet"))
    assert len(parquet_files) > 1
    for file in parquet_files:
        keys = [
            tuple(row.values())
            for row in pq.read_table(
                file, columns=list(BY_SESSION.primary_key)
            ).to_pylist()
        ]
        assert keys == sorted(keys)
