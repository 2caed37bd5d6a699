"""Upserts for partitioned file-based tables, which do not support MERGE."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, every, isnotnull

from starloom.frames import create_dataframe, union_all
from starloom.steps import run_concurrently
from starloom.storage import files
from starloom.storage.tables import Table, Warehouse

Transform = Callable[[DataFrame], DataFrame]


class MergeTable:
    """A table with date or numeric partitions that is updated by rewriting only the affected partitions.

    Changes are staged in a write-ahead journal, so the next write completes an interrupted one without data loss.
    Changes with a ``batch_id`` are idempotent on replay.
    Concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.table = table
        self.journal = files.Markers(
            self.spark, files.join(warehouse.root, "_journal", table.name)
        )
        self._pending = Warehouse(self.spark, self.journal.folder)
        # Staging table: the new rows, plus one marker row per partition being replaced.
        self._change = Table("change", f"{table.columns}, replaced_folder string")

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions, overlaying any interrupted change from the journal."""
        table, warehouse = self.table, self.warehouse
        df = (
            warehouse.read_or_empty(table)
            if folders is None
            else warehouse.read_partitions(table, folders)
        )
        if not self._cut_off():
            return df
        staged_df = self._pending.read(self._change)
        folder_col = table.partition_folder()
        replaced_folders = [
            name for (name,) in staged_df.select("replaced_folder").dropna().collect()
        ]
        df = df.filter(~folder_col.isin(replaced_folders)).union(
            table.by_name(staged_df.filter("replaced_folder IS NULL"))
        )
        return df if folders is None else df.filter(folder_col.isin(*folders))

    def has_accepted(self, batch_id: int) -> bool:
        """Return whether the batch's change is visible to readers."""
        return any(
            self.journal.has(f"batch-{batch_id}", state) for state in ("done", "ready")
        )

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the partition folders that the rows of ``df`` belong to."""
        partitions = df.select(*self.table.partition_by).distinct()
        return {
            folder
            for (folder,) in partitions.select(self.table.partition_folder()).collect()
        }

    def merge(
        self, batch_df: DataFrame, merge_fn: Transform, batch_id: int | None = None
    ) -> None:
        """Upsert a batch. ``merge_fn`` reduces the batch and its partitions' existing rows to one row per key."""
        batch_df = self.table.by_name(batch_df)
        self.change(
            lambda: self.folders_of(batch_df),
            lambda existing_df: merge_fn(existing_df.unionByName(batch_df)),
            batch_id,
        )

    def replace_where(
        self, condition: Column, df: DataFrame, folders: Collection[str] | None = None
    ) -> None:
        """Delete the rows that match ``condition`` and insert ``df``.

        Pass ``folders`` to skip the scan for affected partitions. It must list every partition with deletes or inserts.
        """
        df = self.table.by_name(df)

        def find_partitions() -> set[str]:
            return (
                self.folders_of(self.read().filter(condition).union(df))
                if folders is None
                else set(folders)
            )

        self.change(
            find_partitions,
            lambda existing_df: existing_df.filter(
                ~condition.eqNullSafe(True)
            ).unionByName(df),
        )

    def change(
        self,
        find_partitions: Callable[[], set[str]],
        transform: Transform,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with the result of applying ``transform`` to their rows.

        ``find_partitions`` must return the folder of every partition with deletes or inserts.
        """
        entry = (
            f"single-{uuid.uuid4().hex}" if batch_id is None else f"batch-{batch_id}"
        )
        self.recover(batch_id)
        if self.journal.has(entry, "done"):
            return
        if self.is_new():
            # The initial load skips staging because there is no existing data to protect.
            self.journal.mark("table", "new")
            self.warehouse.overwrite(
                self.table,
                transform(create_dataframe(self.spark, [], self.table.columns)),
            )
            self.journal.mark(entry, "done")
        elif folders := find_partitions():
            updated_df = self.table.by_name(
                transform(self.warehouse.read_partitions(self.table, folders))
            )
            markers_df = create_dataframe(
                self.spark, [(folder,) for folder in folders], "replaced_folder string"
            )
            self._pending.overwrite(
                self._change, union_all([updated_df, markers_df.coalesce(1)])
            )
            self.journal.mark(entry, "ready")
            self._publish(entry)

    def recover(self, batch_id: int | None = None) -> None:
        """Complete any interrupted change. In a stream, only the current batch can be incomplete."""
        for entry in self._cut_off(
            "*" if batch_id is None else f"{{single-*,batch-{batch_id}}}"
        ):
            self._publish(entry)

    def is_new(self) -> bool:
        """Return whether the table has no data yet, or only partial output from an interrupted initial load."""
        initially_empty = self.journal.has(
            "table", "new"
        ) or not self.warehouse.has_data(self.table)
        return initially_empty and not self.journal.has_any("done")

    def _cut_off(self, pattern: str = "*") -> set[str]:
        return self.journal.entries("ready", pattern) - self.journal.entries(
            "done", pattern
        )

    def _publish(self, entry: str) -> None:
        staged_df = self._pending.read(self._change)
        by_partition = staged_df.groupBy(
            coalesce("replaced_folder", self.table.partition_folder()).alias("folder")
        )
        empty_partitions_df = by_partition.agg(
            every(isnotnull("replaced_folder")).alias("is_empty")
        ).filter("is_empty")
        _, empty_partitions = run_concurrently(
            self.spark,
            lambda: self.warehouse.overwrite_partitions(
                self.table, staged_df.filter("replaced_folder IS NULL")
            ),
            empty_partitions_df.collect,
        )
        for row in empty_partitions:
            partition_spec = dict(
                segment.split("=") for segment in row.folder.split("/")
            )
            self.warehouse.overwrite_partition(
                self.table, staged_df.limit(0), **partition_spec
            )
        self.journal.mark(entry, "done")
