"""Register warehouse tables in the Spark catalog to support DDL and bucketing."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starloom import settings
from starloom.frames import create_dataframe
from starloom.functions.text import sql_string_literal
from starloom.storage import files
from starloom.storage.tables import Table, Warehouse


class Catalog:
    """Registers a warehouse's unpartitioned Parquet directories as external tables in a single schema.

    All state is stored in the warehouse directory, so any session can re-register the tables and read their data.
    """

    def __init__(self, warehouse: Warehouse, schema: str | None = None):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.schema = (
            schema
            or f"starloom_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {self._location(warehouse.root)}"
        )

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"`{self.schema}`.`{table.name}`"

    def read(self, table: Table) -> DataFrame:
        """Refresh the table and return its current contents."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def create(self, tables: Iterable[Table]) -> None:
        """Create the tables if they don't exist, preserving any data already in their directories."""
        for table in tables:
            self._create(table)

    def drop(self, tables: Iterable[Table]) -> None:
        """Truncate the tables and drop them from the catalog. Missing tables are ignored."""
        tables = list(tables)
        populated_tables = [table for table in tables if self.warehouse.has_data(table)]
        self.warehouse.overwrite_all(
            {
                table: create_dataframe(self.spark, [], table.columns)
                for table in populated_tables
            }
        )
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def create_distributed(self, table: Table, bucket_key: str) -> None:
        """Register a table written by ``overwrite_distributed``, including its bucket spec."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._create(
            table,
            f"CLUSTERED BY (`{bucket_key}`) SORTED BY (`{bucket_key}`) INTO {self._buckets(table)} BUCKETS",
        )

    def overwrite_distributed(
        self, table: Table, df: DataFrame, bucket_key: str, expected_rows: int
    ) -> None:
        """Overwrite a table bucketed by ``bucket_key``. Skewed buckets are written by multiple tasks.

        The bucket count scales with ``expected_rows``. Tables with the same estimate can be joined without a shuffle.
        """
        self._layout(table).mark(
            settings.bucket_count(self.spark, expected_rows), "buckets"
        )
        self.create_distributed(table, bucket_key)
        bucket_id = pmod(F.hash(bucket_key), lit(self._buckets(table)))
        rebalanced_df = (
            table.by_name(df)
            .withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        rebalanced_df.write.insertInto(self.name(table), overwrite=True)

    def _layout(self, table: Table) -> files.Markers:
        return files.Markers(
            self.spark, files.join(self.warehouse.root, "_layout", table.name)
        )

    def _buckets(self, table: Table) -> int:
        return max(map(int, self._layout(table).entries("buckets")))

    def _create(self, table: Table, bucket_clause: str = "") -> None:
        path = self.warehouse.path(table)
        fs, jvm_path = files.hadoop_path(self.spark, path)
        fs.mkdirs(jvm_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({table.columns}) "
            f"USING parquet {bucket_clause} LOCATION {self._location(path)}"
        )

    def _location(self, path: str) -> str:
        fs, jvm_path = files.hadoop_path(self.spark, path)
        return sql_string_literal(fs.makeQualified(jvm_path).toString())
