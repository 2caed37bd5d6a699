"""Tests for table read/write round trips and recovery from interrupted writes."""

from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom import settings
from starloom.frames import create_dataframe
from starloom.steps import run_concurrently
from starloom.storage import files
from starloom.storage.catalog import Catalog
from starloom.storage.keyed import KeyedTable
from starloom.storage.ledger import Ledger
from starloom.storage.merging import MergeTable
from starloom.storage.scratch import (
    materialize,
    release,
    create_scratch_folder,
    short_lived_scratch,
)
from starloom.storage.tables import CSV, JSON, PARQUET, QUOTED_CSV, Table, Warehouse
from tests.support import (
    assert_same_rows,
    count_written_rows,
    fail_once,
    collect_sorted_rows,
)

NUMBERS = Table("numbers", "id bigint")
TOTALS = Table("totals", "key int, total bigint, part int", ("part",))


def add_up(rows):
    return rows.groupBy("key", "part").agg(F.sum("total").alias("total"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "it's [a] 100% {odd} folder"))


@pytest.mark.parametrize(
    "file_format",
    [PARQUET, JSON, CSV, QUOTED_CSV],
    ids=["parquet", "json", "csv", "quoted"],
)
def test_round_trip_is_exact(spark, warehouse, file_format):
    table = Table(
        "t",
        "part int, text string, number double, local timestamp_ntz, instant timestamp",
        ("part",),
        (),
        file_format,
    )
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 123456)
    texts = [' "a", b ', "two\nlines", "cr\r\nlf\r", "back\\", '\\"', "#😀", '""', None]
    numbers = [0.1 + 0.2, 1e-320, -1e300, nan, inf, -inf, 5.0, None]
    rows = [
        (
            len(text) if text else None,
            text,
            number,
            timestamp,
            timestamp.replace(tzinfo=UTC),
        )
        for text, number in zip(texts, numbers, strict=True)
    ]
    assert_same_rows(
        collect_sorted_rows(
            warehouse.refresh(table, create_dataframe(spark, rows, table.columns))
        ),
        rows,
    )


def test_load_rejects_unknown_mode(spark, warehouse):
    with pytest.raises(ValueError, match="replace"):
        warehouse.load(NUMBERS, spark.range(1), "replace")


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = MergeTable(warehouse, TOTALS)
    table.merge(create_dataframe(spark, [(1, 1, 1), (2, 1, 2)], TOTALS.columns), add_up)
    unaffected_files = set(Path(warehouse.path(TOTALS), "part=1").iterdir())
    table.merge(create_dataframe(spark, [(2, 5, 2), (3, 1, 3)], TOTALS.columns), add_up)
    assert collect_sorted_rows(table.read()) == [(1, 1, 1), (2, 6, 2), (3, 1, 3)]
    assert set(Path(warehouse.path(TOTALS), "part=1").iterdir()) == unaffected_files

    table.replace_where(col("key") > 1, create_dataframe(spark, [], TOTALS.columns))
    assert collect_sorted_rows(table.read()) == [(1, 1, 1)]


def test_merge_matches_existing_null_partition(spark, warehouse):
    table = MergeTable(warehouse, TOTALS)
    for _ in range(2):
        table.merge(
            create_dataframe(spark, [(1, 1, None), (2, 1, -1)], TOTALS.columns), add_up
        )
    assert collect_sorted_rows(table.read()) == [(1, 2, None), (2, 2, -1)]


def test_merge_preserves_rows_written_directly_to_warehouse(spark, warehouse):
    batch_df = create_dataframe(spark, [(1, 1, 1)], TOTALS.columns)
    warehouse.overwrite(TOTALS, batch_df)
    MergeTable(warehouse, TOTALS).merge(batch_df, add_up)
    assert collect_sorted_rows(warehouse.read(TOTALS)) == [(1, 2, 1)]


@pytest.mark.parametrize(
    "stop_at",
    [("batch-0", "done"), ("batch-1", "ready"), ("batch-1", "done")],
    ids="-".join,
)
def test_batch_replay_is_idempotent_after_failure(
    spark, warehouse, monkeypatch, stop_at
):
    failures = fail_once(
        monkeypatch, files.Markers, "mark", lambda _, *marker: marker == stop_at
    )
    batch_df = create_dataframe(spark, [(1, 1, 1)], TOTALS.columns)
    for batch_id in (0, 0, 0, 1, 1, 1):
        try:
            MergeTable(warehouse, TOTALS).merge(batch_df, add_up, batch_id)
        except InterruptedError:
            continue
    assert failures
    assert collect_sorted_rows(warehouse.read(TOTALS)) == [(1, 2, 1)]


def test_merge_recovers_from_journal_after_interrupted_overwrite(
    spark, warehouse, monkeypatch
):
    table = MergeTable(warehouse, TOTALS)
    batch_df = create_dataframe(spark, [(1, 1, 1)], TOTALS.columns)
    table.merge(batch_df, add_up)
    fail_once(monkeypatch, Warehouse, "overwrite_partitions")
    with pytest.raises(InterruptedError):
        table.merge(batch_df, add_up)
    warehouse.overwrite(TOTALS, batch_df.limit(0))
    table.merge(create_dataframe(spark, [(2, 1, 2)], TOTALS.columns), add_up)
    assert collect_sorted_rows(table.read()) == [(1, 2, 1), (2, 1, 2)]


def test_keyed_table_preserves_bucketing_when_bucket_setting_changes(spark, warehouse):
    KeyedTable(warehouse, NUMBERS, ("id",), lambda rows: rows.distinct()).merge(
        spark.range(100)
    )
    new_session = spark.newSession()
    new_session.conf.set(settings.BUCKETS, "3")
    reopened = KeyedTable(
        Warehouse(new_session, warehouse.root),
        NUMBERS,
        ("id",),
        lambda rows: rows.distinct(),
    )
    reopened.merge(new_session.range(50, 150))
    assert reopened.read().count() == 150
    assert [collect_sorted_rows(reopened.lookup(key)) for key in (7, 149, 150)] == [
        [(7,)],
        [(149,)],
        [],
    ]


def make_keyed_totals_table(warehouse):
    totals = Table("keyed", "id bigint, total bigint", sort_by=("id",))
    return KeyedTable(
        warehouse,
        totals,
        ("id",),
        lambda rows: rows.groupBy("id").agg(F.sum("total").alias("total")),
    )


def make_unit_totals(spark, start, end):
    return spark.range(start, end).withColumn("total", lit(1))


def test_small_upsert_does_not_rewrite_base_files(spark, target, monkeypatch):
    table = make_keyed_totals_table(Warehouse(spark, target))
    table.merge(make_unit_totals(spark, 0, 50_000))
    base_files = set(Path(target).rglob("*.parquet"))
    written_row_counts = count_written_rows(monkeypatch)
    table.merge(make_unit_totals(spark, 49_990, 50_020))
    assert max(written_row_counts) == 30
    assert set(Path(target, "keyed").rglob("*.parquet")) == base_files
    assert tuple(table.read().agg(count("*"), F.sum("total")).first()) == (
        50_020,
        50_030,
    )
    assert [
        collect_sorted_rows(table.lookup(key), "total") for key in (7, 49_995, 50_010)
    ] == [[(1,)], [(2,)], [(1,)]]


def test_bucket_count_scales_with_row_count(as_if_large, target):
    table = make_keyed_totals_table(Warehouse(as_if_large, target))
    for row_count, expected_buckets in ((100, 4), (1000, 16)):
        table.merge(make_unit_totals(as_if_large, 0, row_count))
        assert len(list(Path(target, "keyed").glob("bucket=*"))) == expected_buckets
    assert collect_sorted_rows(table.lookup(99)) == [(99, 2)]
    table.overwrite(make_unit_totals(as_if_large, 5, 6))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.lookup(5))
        == [(5, 1)]
    )


@pytest.mark.parametrize(
    "stop_at", ["batch-1.done", "2_3_4_1.done", "batch-3.ready", "batch-3.done"]
)
def test_deltas_apply_exactly_once_after_interrupted_merge_or_compaction(
    spark, warehouse, monkeypatch, stop_at
):
    monkeypatch.setattr("starloom.storage.keyed.MAX_DELTAS", 1)
    failures = fail_once(
        monkeypatch,
        files.Markers,
        "mark",
        lambda _, *marker: ".".join(marker) == stop_at,
    )
    table = make_keyed_totals_table(warehouse)
    for batch_id, row_count in enumerate([100, 3, 3, 3]):
        try:
            table.merge(make_unit_totals(spark, 0, row_count), batch_id)
        except InterruptedError:
            assert table.read().agg(F.max("total")).first()[0] in (
                batch_id,
                batch_id + 1,
            )
        table.merge(make_unit_totals(spark, 0, row_count), batch_id)
    assert failures
    assert collect_sorted_rows(table.read()) == [
        (key, 4 if key < 3 else 1) for key in range(100)
    ]


def test_ledger_reads_only_committed_loads(spark, warehouse):
    ledger = Ledger(warehouse)
    ledger.commit(ledger.write({NUMBERS: spark.range(0, 1)}))
    ledger.write({NUMBERS: spark.range(1, 2)})
    snapshot_df = ledger.read(NUMBERS)
    ledger.commit(ledger.write({NUMBERS: spark.range(2, 3)}))
    assert collect_sorted_rows(snapshot_df) == [(0,)]
    assert collect_sorted_rows(ledger.read(NUMBERS)) == [(0,), (2,)]


def test_catalog_create_preserves_data_and_drop_deletes_it(spark, target):
    warehouse = Warehouse(spark, target)
    catalog = Catalog(warehouse, "first_name")
    catalog.drop([NUMBERS])
    catalog.create([NUMBERS])
    warehouse.append(NUMBERS, spark.range(3))
    second_catalog = Catalog(warehouse, "second_name")
    second_catalog.create([NUMBERS])
    assert spark.sql("SELECT * FROM second_name.numbers").count() == 3
    catalog.drop([NUMBERS])
    assert not spark.catalog.tableExists("first_name.numbers")
    assert second_catalog.read(NUMBERS).isEmpty()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        files.absolute_path(spark, checkpoint_dir) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_deletes_only_folders_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(files.exists(spark, folder) for folder in scoped_folders)
    assert not any(files.exists(spark, folder) for folder in scoped_folders)
    assert outer_df.count() == 3


def test_only_scratch_tables_can_be_released(spark, warehouse):
    scratch_df = materialize(spark.range(3))
    release(scratch_df)
    assert not any(files.exists(spark, path) for path in scratch_df.inputFiles())
    with pytest.raises(KeyError):
        release(warehouse.refresh(NUMBERS, spark.range(3)))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(stub_spark)
