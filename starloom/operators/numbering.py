"""Surrogate key generation without a shuffle or a single-partition sort."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from starloom.frames import create_dataframe
from starloom.storage.scratch import materialize

# monotonically_increasing_id puts the row number in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def next_id(parts_newest_first: Iterable[DataFrame], id_col: str) -> int:
    """Return the maximum stored id plus 1, or 0 if there is none. Scanning stops at the newest non-empty part."""
    max_ids = (part.agg(F.max(id_col)).first()[0] for part in parts_newest_first)
    return next((max_id + 1 for max_id in max_ids if max_id is not None), 0)


def with_unique_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add unique ids of at least ``start``, with gaps. This runs no job, but must be the last step before a write."""
    return df.withColumn(id_col, monotonically_increasing_id() + start)


def with_dense_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add consecutive ids beginning at ``start``. Sorted input is numbered in sort order.

    Rows are first materialized with their positions, so a task retry can't make the counts and ids inconsistent.
    Only two numbers per partition are collected and broadcast, which is less than Spark's own scheduling metadata.
    """
    indexed = materialize(with_unique_ids(df, id_col)).withColumn(
        "_task", shiftright(id_col, _ROW_BITS)
    )
    counts = sorted(indexed.groupBy("_task").count().collect())
    start_ids = accumulate((count for _, count in counts), initial=start)
    offsets = [
        (partition, start_id - (partition << _ROW_BITS))
        for (partition, _), start_id in zip(counts, start_ids, strict=False)
    ]
    offsets_df = create_dataframe(
        df.sparkSession, offsets, "_task bigint, _offset bigint"
    )
    with_offsets = indexed.join(broadcast(offsets_df), "_task")
    return with_offsets.withColumn(id_col, col(id_col) + col("_offset")).drop(
        "_task", "_offset"
    )
