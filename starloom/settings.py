"""Session settings that tune partitioning and parallelism. None of them affects job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.starloom.rowsPerTask"
BUCKETS = "spark.starloom.buckets"
INLINE_LIST_ROWS = "spark.starloom.inlineListRows"

_TASKS_PER_BUCKET = 10
_MIN_BUCKETS, _MAX_BUCKETS = 4, 2**16


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across several tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of hash buckets for a keyed table: by default a power of two, at about a million rows each."""
    needed_buckets = (
        1 << (row_count // (_TASKS_PER_BUCKET * rows_per_task(spark))).bit_length()
    )
    return int(
        spark.conf.get(
            BUCKETS, str(min(max(needed_buckets, _MIN_BUCKETS), _MAX_BUCKETS))
        )
    )


def inline_list_rows(spark: SparkSession) -> int:
    """Return the maximum size of a word or term list to inline in an expression. Longer lists use a join."""
    return int(spark.conf.get(INLINE_LIST_ROWS, "1000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
