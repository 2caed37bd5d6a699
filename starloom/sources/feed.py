"""A single input dataset in a source directory, delivered as raw files or as an equivalent Parquet table."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamReader

from starloom.frames import create_dataframe
from starloom.operators.numbering import with_dense_ids
from starloom.sources.raw_files import RawFiles
from starloom.storage import files
from starloom.storage.ledger import LOAD_NO, Ledger
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Warehouse

# Maximum number of raw files per backlog batch. Files are read by explicit path, so the scan skips all others.
MAX_NAMED_FILES = 20_000
# Each batch of a table source rescans the table, so beyond this limit the batch size grows instead of the batch count.
MAX_TABLE_BATCHES = 4
MALFORMED_RECORD_COLUMNS = (
    "source_file string, line_no bigint, record string, reason string"
)


class FileBatch(NamedTuple):
    """A batch of backlog files from ``first`` to ``last`` inclusive. ``names`` has one ``source_file`` row per file."""

    names: DataFrame
    first: str
    last: str


@dataclass(frozen=True)
class Feed:
    """Reads ``<source>/<name>.parquet`` if it exists, falling back to the feed's raw files.

    Malformed raw records (not exactly one complete document) are dropped. Loads use ``into`` to quarantine them.
    """

    name: str
    columns: str
    raw: RawFiles
    quarantine: Warehouse | None = None

    @property
    def table(self) -> Table:
        """The definition of the feed's Parquet table in a source directory."""
        return Table(f"{self.name}.parquet", self.columns)

    @property
    def broken_records(self) -> Table:
        """The quarantine table that accumulates the feed's malformed records across loads."""
        return Table(f"broken_{self.name}", MALFORMED_RECORD_COLUMNS)

    def into(self, warehouse: Warehouse) -> Self:
        """Return a copy of the feed that quarantines malformed records in ``warehouse``."""
        return replace(self, quarantine=warehouse)

    def is_table(self, spark: SparkSession, source: str) -> bool:
        """Return whether the source delivers the feed as a Parquet table."""
        return files.exists(spark, self._table_path(source))

    def read(
        self, spark: SparkSession, source: str, raw_pattern: str | None = None
    ) -> DataFrame:
        """Read all rows. ``raw_pattern``, a glob relative to the source, restricts which raw files are read."""
        if not self.is_table(spark, source):
            return self._read_raw(spark, source, [raw_pattern or self.raw.folder])
        if files.has_glob_match(spark, self._table_path(source), f"{LOAD_NO}=*"):
            return Ledger(Warehouse(spark, source)).read(self.table)
        return spark.read.schema(self.columns).parquet(
            files.escape_glob(self._table_path(source))
        )

    def read_under(
        self, spark: SparkSession, source: str, prefix: str | None
    ) -> DataFrame:
        """Read rows whose ``source_file`` starts with ``prefix``, if given. Other raw files are not listed."""
        if not prefix:
            return self.read(spark, source)
        if self.is_table(spark, source):
            return self.read(spark, source).filter(
                col("source_file").startswith(prefix)
            )
        pattern = f"{files.escape_glob(prefix)}*"
        return self._read_raw(
            spark,
            source,
            [pattern] if files.has_glob_match(spark, source, pattern) else [],
        )

    def read_files(
        self, spark: SparkSession, source: str, batch: FileBatch
    ) -> DataFrame:
        """Read a batch of files. Names are collected to the driver only for raw files, which Spark opens by path."""
        if self.is_table(spark, source):
            in_range_df = self.read(spark, source).filter(
                col("source_file").between(batch.first, batch.last)
            )
            return in_range_df.join(batch.names, "source_file", "left_semi")
        return self._read_raw(
            spark,
            source,
            sorted(files.escape_glob(name) for (name,) in batch.names.collect()),
        )

    def backlog(
        self,
        spark: SparkSession,
        source: str,
        known_files: DataFrame,
        before: str | None = None,
        least: int = 1,
    ) -> Iterator[FileBatch]:
        """Yield ordered, evenly sized batches of new files whose names sort before ``before``, if given.

        Targets a minimum of ``least`` batches if there are enough files, and more if the batch size limit requires it.
        Only the first and last file name of each batch are collected to the driver.
        """
        file_col = col("source_file")
        new_files_df = self._file_names(spark, source).join(
            known_files, "source_file", "left_anti"
        )
        pending_df = materialize(
            new_files_df.filter(file_col < before) if before else new_files_df
        )
        num_files, first, last = pending_df.agg(
            count("*"), F.min(file_col), F.max(file_col)
        ).first()
        required = math.ceil(num_files / MAX_NAMED_FILES)
        num_batches = min(
            max(
                least,
                (
                    min(required, MAX_TABLE_BATCHES)
                    if self.is_table(spark, source)
                    else required
                ),
            ),
            num_files,
        )
        if num_batches == 1:
            yield FileBatch(pending_df, first, last)
        elif num_batches > 1:
            numbered_df = with_dense_ids(pending_df.orderBy(file_col), "place")
            by_batch = numbered_df.groupBy(
                expr(f"place DIV {math.ceil(num_files / num_batches)}")
            )
            for _, first, last in sorted(
                by_batch.agg(F.min(file_col), F.max(file_col)).collect()
            ):
                yield FileBatch(
                    numbered_df.filter(file_col.between(first, last)).select(file_col),
                    first,
                    last,
                )

    def stream(
        self,
        spark: SparkSession,
        reader: DataStreamReader,
        source: str,
        columns: Sequence[str],
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Return a stream of incoming files and a transform that converts each micro-batch to ``columns``."""
        source_glob = files.escape_glob(str(source))
        if self.is_table(spark, source):
            # Using a glob lets the name match either a single file or a directory of files.
            reader = reader.schema(self.columns).option("recursiveFileLookup", "true")
            table_df = reader.parquet(
                files.join(source_glob, f"{self.name}.{{parquet}}")
            )
            return table_df.select(*columns), lambda batch_df: batch_df
        raw_df = self.raw.scan(reader, source, files.join(source_glob, self.raw.folder))
        return raw_df, lambda batch_df: self._finish(batch_df).select(*columns)

    def _table_path(self, source: str) -> str:
        return files.join(source, self.table.name)

    def _file_names(self, spark: SparkSession, source: str) -> DataFrame:
        if self.is_table(spark, source):
            return self.read(spark, source).select("source_file").distinct()
        return self.raw.names(spark, source)

    def _read_raw(
        self, spark: SparkSession, source: str, patterns: list[str]
    ) -> DataFrame:
        if not patterns:
            return create_dataframe(spark, [], self.columns)
        paths = [files.join(files.escape_glob(source), pattern) for pattern in patterns]
        return self._finish(self.raw.scan(spark.read, source, paths))

    def _finish(self, raw_df: DataFrame) -> DataFrame:
        on_malformed = self.quarantine and partial(
            self.quarantine.append_absent, self.broken_records
        )
        return self.table.by_name(self.raw.finish(raw_df, on_malformed))
