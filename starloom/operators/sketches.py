"""Two-stage aggregation of mergeable sketches, so no single task has to merge every partial sketch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

TASKS_PER_MERGE = 1024


def sketch_per_key(
    df: DataFrame, keys: Sequence[str], build_expr: str, merge_expr: str
) -> DataFrame:
    """Return each key's exact ``row_count`` and a ``sketch`` of its rows.

    ``build_expr`` is the SQL aggregate that builds a sketch from rows, and ``merge_expr`` merges the ``sketch`` column.
    A hot key occurs in every partition, so partial sketches are merged within batches first, then across batches.
    """
    batched = df.withColumn(
        "_batch", expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")
    )
    partials = batched.groupBy(*keys, "_batch").agg(
        count("*").alias("row_count"), expr(build_expr).alias("sketch")
    )
    # Group by a constant so that empty input with no keys returns no rows, which is safer than an empty sketch.
    grouped = partials.groupBy(*keys, lit(True).alias("_any"))
    return grouped.agg(
        F.sum("row_count").alias("row_count"), expr(merge_expr).alias("sketch")
    ).drop("_any")
