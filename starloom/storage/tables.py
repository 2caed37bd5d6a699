"""Table definitions and the file-based warehouse that stores them."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit
from pyspark.sql.types import StructType

from starloom.frames import create_dataframe, run_sql
from starloom.steps import run_concurrently
from starloom.storage import files
from starloom.storage.scratch import create_scratch_folder


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


# Spark's placeholder for null values in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FULL_PRECISION_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_LOSSLESS_CSV_OPTIONS = {
    **_FULL_PRECISION_TIMES,
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable across tasks, so cap their size.
    "maxRecordsPerFile": "1000000",
}

PARQUET = FileFormat("parquet")
JSON = FileFormat("json", {**_FULL_PRECISION_TIMES, "ignoreNullFields": "false"})
CSV = FileFormat("csv", _LOSSLESS_CSV_OPTIONS)
QUOTED_CSV = FileFormat("csv", {**_LOSSLESS_CSV_OPTIONS, "quoteAll": "true"})


class LoadMode(StrEnum):
    """Whether a load appends to a table or truncates it first."""

    APPEND = "append"
    TRUNCATE = "truncate"


@dataclass(frozen=True)
class Table:
    """A table's name, schema (as DDL) and storage layout.

    With ``keeps_order``, input must already be sorted by the partition columns and is written in that order.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: FileFormat = PARQUET
    keeps_order: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL string."""
        return StructType.fromDDL(self.columns)

    def by_name(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` by name and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in self.schema
            )
        )

    def by_position(self, rows: DataFrame) -> DataFrame:
        """Map the columns of ``rows`` to the schema by position and cast them to the declared types."""
        return self.by_name(rows.toDF(*self.schema.names))

    def partition_folder(self) -> Column:
        """The folder, like ``year=2018/month=11``, in which a row is stored. Partition values are numbers or dates."""
        segments = (
            f"'{name}=' || coalesce(string(`{name}`), '{_NULL_PARTITION}')"
            for name in self.partition_by
        )
        return concat_ws("/", *map(expr, segments))


class Warehouse:
    """A root folder with one subfolder per table. Defaults to a scratch folder deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark)

    def path(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return files.join(self.root, table.name)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.exists(self.spark, self.path(table))

    def has_data(self, table: Table) -> bool:
        """Return whether the table's folder contains anything other than marker or hidden files."""
        return files.has_glob_match(self.spark, self.path(table), "[!_.]*")

    def read(self, table: Table) -> DataFrame:
        """Read the table, restoring partition columns to their declared position and type."""
        return self._scan(table, files.escape_glob(self.path(table)))

    def read_partitions(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the partitions matching any glob in ``folders``, e.g. ``year=2018``, without listing the others."""
        pattern = "{" + ",".join(sorted(folders)) + "}"
        if not folders or not files.has_glob_match(
            self.spark, self.path(table), pattern
        ):
            return create_dataframe(self.spark, [], table.columns)
        return self._scan(
            table,
            files.join(files.escape_glob(self.path(table)), pattern),
            basePath=self.path(table),
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has no data yet."""
        return (
            self.read(table)
            if self.has_data(table)
            else create_dataframe(self.spark, [], table.columns)
        )

    def sql(self, tables: Iterable[Table], query: str, **parameters: Any) -> DataFrame:
        """Run a SQL query against the given tables, binding ``:name`` markers to ``parameters``."""
        return run_sql(
            self.spark,
            {table.name: self.read(table) for table in tables},
            query,
            **parameters,
        )

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Replace the table's contents."""
        self._writer(table, rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path(table))

    def overwrite_all(self, df_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently. They must not depend on each other."""
        run_concurrently(
            self.spark,
            *(
                partial(self.overwrite, table, rows)
                for table, rows in df_by_table.items()
            ),
        )

    def refresh(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(table, rows)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(table, rows).mode("append").save(self.path(table))

    def append_absent(self, table: Table, rows: DataFrame) -> None:
        """Append distinct rows not already in the table, e.g. to keep quarantine writes idempotent on reruns."""
        self.append(table, table.by_name(rows).subtract(self.read_or_empty(table)))

    def load(
        self, table: Table, rows: DataFrame, mode: LoadMode | str = LoadMode.APPEND
    ) -> None:
        """Append rows to the table, or overwrite it in ``truncate`` mode."""
        if LoadMode(mode) is LoadMode.TRUNCATE:
            self.overwrite(table, rows)
        else:
            self.append(table, rows)

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer(table, rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path(table))

    def overwrite_partition(
        self, table: Table, rows: DataFrame, **partition_spec: Any
    ) -> None:
        """Overwrite one partition, even if ``rows`` is empty. Partition values must be numbers or dates."""
        folder = files.join(
            self.path(table),
            *(f"{name}={partition_spec[name]}" for name in table.partition_by),
        )
        conformed_df = table.by_name(
            rows.withColumns(
                {name: lit(value) for name, value in partition_spec.items()}
            )
        )
        writer = conformed_df.drop(*table.partition_by).write.format(
            table.file_format.name
        )
        writer.options(**table.file_format.options).mode("overwrite").save(folder)

    def _scan(self, table: Table, pattern: str, **options: str) -> DataFrame:
        reader = self.spark.read.format(table.file_format.name).options(
            **table.file_format.options, **options
        )
        rows = reader.schema(table.schema).load(pattern)
        return rows.select(*table.schema.names) if table.partition_by else rows

    @staticmethod
    def _writer(table: Table, rows: DataFrame) -> DataFrameWriter:
        rows = table.by_name(rows)
        if table.partition_by and not table.keeps_order:
            # Unlike repartition, rebalance splits skewed partitions across tasks and coalesces small ones.
            rows = rows.hint("rebalance", *table.partition_by)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = rows.write.format(table.file_format.name).options(
            **table.file_format.options
        )
        return writer.partitionBy(*table.partition_by)
