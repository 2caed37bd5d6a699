"""Merge-on-read tables with one row per key, where the cost of an upsert scales with the batch size."""

from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starloom import settings
from starloom.frames import union_all
from starloom.functions import all_of
from starloom.storage import files
from starloom.storage.merging import MergeTable, Transform
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.tables import Table, Warehouse

BUCKET = "bucket"
# Compact deltas into the base table when they would exceed this count or reach this fraction of its rows.
MAX_DELTAS = 16
MAX_DELTA_SHARE = 0.25

_NO_BATCH = -1


class _TableSegment(NamedTuple):
    """Metadata for a base table version or a delta, as encoded in its marker file name."""

    number: int
    rows: int
    buckets: int
    batch_id: int

    def __str__(self) -> str:
        return "_".join(map(str, self))


class KeyedTable:
    """A table of sorted files, hash-bucketed by a lookup key, with recent batches stored separately in ``_deltas``.

    ``reduce_fn`` must reduce rows to one per key regardless of batching or order. Small batches are appended as
    deltas and merged on read. A lookup lists one bucket per segment and skips the row groups of other keys.
    The bucket count is recomputed from the row count on each rewrite. Concurrent writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        lookup_key: tuple[str, ...],
        reduce_fn: Transform,
    ):
        self.spark = warehouse.spark
        self.table = table
        self.lookup_key = lookup_key
        self.fold = lambda df: table.by_name(reduce_fn(table.by_name(df)))
        self.bucketed = replace(
            table, columns=f"{table.columns}, {BUCKET} int", partition_by=(BUCKET,)
        )
        self.main = MergeTable(warehouse, self.bucketed)
        self.deltas = Warehouse(
            self.spark, files.join(warehouse.root, "_deltas", table.name)
        )
        self.markers = files.Markers(self.spark, self.deltas.root)

    def read(self) -> DataFrame:
        """Read all rows, merging the base table with its deltas."""
        _, deltas = self._parts()
        return self._folded(
            self.main.read(), [self.deltas.read(self._slot(delta)) for delta in deltas]
        )

    def lookup(self, *key: Any) -> DataFrame:
        """Return the rows that match the given lookup key value."""
        key_pairs = zip(self.lookup_key, key, strict=True)
        key_values = {
            name: lit(value).cast(self.table.schema[name].dataType)
            for name, value in key_pairs
        }
        (key_hash,) = (
            self.spark.range(1, numPartitions=1)
            .select(xxhash64(*key_values.values()))
            .first()
        )

        def get_partitions(segment: _TableSegment) -> list[str]:
            return [f"{BUCKET}={key_hash % segment.buckets}"]

        def matches_key(segment: _TableSegment) -> Column:
            return all_of(
                col(name) == value
                for name, value in {
                    BUCKET: key_hash % segment.buckets,
                    **key_values,
                }.items()
            )

        base, deltas = self._parts()
        delta_dfs = [
            self.deltas.read_partitions(
                self._slot(delta), get_partitions(delta)
            ).filter(matches_key(delta))
            for delta in deltas
        ]
        return self._folded(
            self.main.read(get_partitions(base)).filter(matches_key(base)), delta_dfs
        )

    def merge(self, batch_df: DataFrame, batch_id: int = _NO_BATCH) -> None:
        """Upsert a batch into the table. Passing a ``batch_id`` makes replays idempotent."""
        self.main.recover()
        base, deltas = self._parts()
        if batch_id != _NO_BATCH and batch_id <= max(
            segment.batch_id for segment in (base, *deltas)
        ):
            return
        with short_lived_scratch(self.spark):
            reduced_df = materialize(self.fold(batch_df))
            segment = self._next_part(reduced_df.count(), batch_id)
            num_delta_rows = segment.rows + sum(delta.rows for delta in deltas)
            if (
                segment.number - base.number <= MAX_DELTAS
                and num_delta_rows < MAX_DELTA_SHARE * base.rows
            ):
                self.deltas.overwrite(
                    self._slot(segment), self._placed(reduced_df, segment)
                )
                self.markers.mark(str(segment), "done")
            elif self.main.is_new():
                self._rewrite(reduced_df, segment)
            else:
                upper_bound_segment = self._next_part(
                    self.main.read().count() + num_delta_rows, batch_id
                )
                self._rewrite(
                    self.fold(self.read().unionByName(reduced_df)), upper_bound_segment
                )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, reduced to one row per key."""
        self.main.recover()
        with short_lived_scratch(self.spark):
            reduced_df = materialize(self.fold(df))
            self._rewrite(reduced_df, self._next_part(reduced_df.count(), _NO_BATCH))

    def _rewrite(self, df: DataFrame, segment: _TableSegment) -> None:
        """Rewrite the base table. The marker is written first but takes effect only once the change is committed."""
        self.markers.mark(str(segment), "main")

        def get_affected_partitions() -> set[str]:
            existing_partitions = files.names(
                self.spark, self.main.warehouse.path(self.table), f"{BUCKET}=*"
            )
            return {
                *existing_partitions,
                *(f"{BUCKET}={bucket}" for bucket in range(segment.buckets)),
            }

        self.main.change(
            get_affected_partitions, lambda _: self._placed(df, segment), segment.number
        )

    def _parts(self) -> tuple[_TableSegment, list[_TableSegment]]:
        """Return the current base table version and the deltas written after it."""
        committed = (
            segment
            for segment in reversed(self._marked("main"))
            if self.main.has_accepted(segment.number)
        )
        base = next(committed, _TableSegment(0, 0, 1, _NO_BATCH))
        return base, [
            segment for segment in self._marked("done") if segment.number > base.number
        ]

    def _marked(self, state: str) -> list[_TableSegment]:
        return sorted(
            _TableSegment(*map(int, entry.split("_")))
            for entry in self.markers.entries(state)
        )

    def _next_part(self, num_rows: int, batch_id: int) -> _TableSegment:
        next_number = (
            max(
                (
                    segment.number
                    for segment in self._marked("main") + self._marked("done")
                ),
                default=0,
            )
            + 1
        )
        return _TableSegment(
            next_number, num_rows, settings.bucket_count(self.spark, num_rows), batch_id
        )

    def _slot(self, delta: _TableSegment) -> Table:
        """Return the table that stores a delta. Slots are reused round-robin, so compacted deltas don't accumulate."""
        return replace(self.bucketed, name=f"slot-{delta.number % MAX_DELTAS}")

    def _placed(self, df: DataFrame, segment: _TableSegment) -> DataFrame:
        return df.withColumn(
            BUCKET, pmod(xxhash64(*self.lookup_key), lit(segment.buckets))
        )

    def _folded(self, base_df: DataFrame, delta_dfs: list[DataFrame]) -> DataFrame:
        return (
            self.fold(union_all([base_df, *delta_dfs]))
            if delta_dfs
            else base_df.drop(BUCKET)
        )
