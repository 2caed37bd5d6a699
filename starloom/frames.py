"""Helpers for creating, combining and querying DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so evaluating it doesn't start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(tag_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str, **parameters: Any
) -> DataFrame:
    """Run a SQL query against ``tables``, binding ``parameters`` to its ``:name`` markers.

    Table names are scoped to this query, so jobs that share a session can't see each other's tables.
    """
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table_{i}}})" for i, name in enumerate(tables)
    )
    dfs_by_placeholder = {f"table_{i}": df for i, df in enumerate(tables.values())}
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} ({escaped_query}\n)", args=parameters, **dfs_by_placeholder
    )
