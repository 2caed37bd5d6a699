"""Deduplication by key: keep the first row, the last row, or the row that is already stored.

These use aggregations, so partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order``, preserving any null values in that row."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order``, preserving any null values in that row."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def new_rows_to_insert(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key not in ``existing``, like ``INSERT ... ON CONFLICT DO NOTHING``."""
    return first_per_key(batch, keys, order).join(existing, list(keys), "left_anti")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    ordered_row = struct(
        *order, *(name for name in rows.columns if name not in (*keys, *order))
    )
    deduplicated = rows.groupBy(*keys).agg(agg_func(ordered_row).alias("_row"))
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns)
    )
