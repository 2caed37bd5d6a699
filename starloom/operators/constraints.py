"""Database constraints that Parquet doesn't enforce: not-null columns, primary and foreign keys, string widths."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from starloom.functions import ColumnOrName, all_of


class ValidationSplit(NamedTuple):
    """Rows that satisfy a constraint and rows that violate it."""

    passing: DataFrame
    offending: DataFrame


def split_required(
    rows: DataFrame, *columns: str, **column_exprs: ColumnOrName
) -> ValidationSplit:
    """Split off rows with nulls in required columns, listing those columns in ``missing_columns``.

    Each keyword argument maps a column name to an expression. The column counts as missing where it evaluates to null.
    """
    required = {**{name: name for name in columns}, **column_exprs}
    is_complete = all_of(map(isnotnull, required.values()))
    missing = concat_ws(
        ",", *(when(isnull(required[name]), name) for name in sorted(required))
    )
    return ValidationSplit(
        rows.filter(is_complete),
        rows.filter(~is_complete).withColumn("missing_columns", missing),
    )


def find_duplicate_keys(rows: DataFrame, key: ColumnOrName) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its ``row_count``."""
    keys = rows.select(key).toDF("key_value").filter(isnotnull("key_value"))
    return (
        keys.groupBy("key_value")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each non-null foreign key absent from the dimension as ``missing_id``, with its ``orphan_rows`` count."""
    key_counts = (
        fact.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("orphan_rows"))
    )
    return key_counts.join(
        dimension.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "missing_id")


def truncate_to_widths(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate string columns to their declared widths, measured in code points."""
    return rows.withColumns(
        {name: substring(name, 1, width) for name, width in widths.items()}
    )


def count_width_overflows(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Count the values that exceed each column's width, in code points and in UTF-8 bytes, using a single scan."""
    metrics = [
        struct(
            lit(name).alias("column_name"),
            lit(width).alias("width"),
            count_if(length(name) > width).alias("over_chars"),
            count_if(octet_length(name) > width).alias("over_bytes"),
            F.max(octet_length(name)).cast("bigint").alias("max_bytes"),
        )
        for name, width in widths.items()
    ]
    return rows.agg(array(*metrics).alias("measures")).select(inline("measures"))
