"""Atomic loads across multiple tables."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.steps import run_concurrently
from starloom.storage import files
from starloom.storage.tables import Table, Warehouse

LOAD_NO = "load_no"


def _partition_by_load(table: Table) -> Table:
    return Table(table.name, f"{table.columns}, {LOAD_NO} int", partition_by=(LOAD_NO,))


class Ledger:
    """Append-only tables partitioned by load number.

    A single marker commits a load across all tables. Uncommitted loads are invisible to readers, and their
    load numbers are never reused. Concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.loads = files.Markers(
            warehouse.spark, files.join(warehouse.root, "_loads")
        )

    def write(self, dfs_by_table: Mapping[Table, DataFrame]) -> int:
        """Write each table's new rows as an uncommitted load and return the load number."""
        load_no = max(map(int, self.loads.entries("begun")), default=0) + 1
        self.loads.mark(load_no, "begun")
        write_partition = partial(
            self.warehouse.overwrite_partition, **{LOAD_NO: load_no}
        )
        run_concurrently(
            self.warehouse.spark,
            *(
                partial(write_partition, _partition_by_load(table), df)
                for table, df in dfs_by_table.items()
            ),
        )
        return load_no

    def commit(self, load_no: int) -> None:
        """Commit a load, making all of its rows visible to readers."""
        self.loads.mark(load_no, "committed")

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the committed rows. Later commits don't affect the returned DataFrame."""
        return self.read_numbered(table).drop(LOAD_NO)

    def read_numbered(self, table: Table) -> DataFrame:
        """Read the committed rows, including the ``load_no`` that added each one."""
        committed_loads = self._committed()
        latest_load = max(committed_loads, default=0)
        aborted_loads = sorted(set(range(1, latest_load)) - committed_loads)
        is_committed = (col(LOAD_NO) <= latest_load) & ~col(LOAD_NO).isin(aborted_loads)
        return self.warehouse.read_or_empty(_partition_by_load(table)).filter(
            is_committed
        )

    def newest_first(self, table: Table) -> Iterator[DataFrame]:
        """Yield one DataFrame per committed load that added rows to the table, newest first."""
        for load_no in sorted(self._committed(), reverse=True):
            partition = f"{LOAD_NO}={load_no}"
            if files.has_glob_match(
                self.warehouse.spark, self.warehouse.path(table), partition
            ):
                yield self.warehouse.read_partitions(
                    _partition_by_load(table), [partition]
                ).drop(LOAD_NO)

    def _committed(self) -> set[int]:
        return set(map(int, self.loads.entries("committed")))
