"""Range partitioning of each hot key's ordered rows into evenly sized slices, regardless of skew over time."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    isnotnull,
    posexplode,
    rand,
    sort_array,
    struct,
    when,
)

from starloom import settings
from starloom.functions import optimization_barrier

SLICE = "_slice"

# Maximum number of boundaries to collect and broadcast. Beyond this, slices grow in size instead of number.
MAX_BOUNDARIES = 2**15
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for hot keys. Slice ``n`` holds the rows after boundary ``n``, up to and including the next.

    Boundaries are randomly sampled, as in Spark's range partitioner. They only affect which task processes a row.
    """

    keys: Sequence[str]
    order: Sequence[str]
    by_key: DataFrame
    most_per_key: int
    saw_copies: bool

    def slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, which is null if its key isn't hot."""
        sliced = df.join(broadcast(self.by_key), list(self.keys), "left").withColumns(
            {"_place": struct(*self.order), SLICE: when(isnotnull("_cuts"), 0)}
        )
        # Binary search over the boundaries: each step determines one bit of the slice number.
        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate = f"{SLICE} + {1 << bit}"
            step_expr = (
                f"if(try_element_at(_cuts, {candidate}) < _place, {candidate}, {SLICE})"
            )
            sliced = sliced.withColumn(SLICE, expr(step_expr))
        return sliced.drop("_cuts", "_place").withColumn(
            SLICE, optimization_barrier(SLICE)
        )

    def rows_before_slices(self) -> DataFrame:
        """Return one row per boundary, with the number of the slice that starts right after it."""
        boundaries = self.by_key.select(
            *self.keys, posexplode("_cuts").alias("_earlier_cuts", "_cut")
        )
        return boundaries.select(
            *self.keys, "_cut.*", (col("_earlier_cuts") + 1).alias(SLICE)
        )


def find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_task: int | None = None,
) -> SliceBoundaries | None:
    """Sample slice boundaries for keys with too many rows for one task, or return None if there are no such keys.

    Takes a single scan unless the sample exceeds ``MAX_BOUNDARIES``.
    """
    spark = df.sparkSession
    sort_keys = df.select(*keys, *order)
    fraction = min(
        _SLICES_PER_TASK / (rows_per_task or settings.rows_per_task(spark)), 1.0
    )
    sample = sort_keys.sample(fraction, seed=0).limit(MAX_BOUNDARIES + 1).toArrow()
    if sample.num_rows > MAX_BOUNDARIES:
        # Derive the fraction from the row count, so the single task merging the sample gets only just over the limit.
        fraction = min(1.1 * MAX_BOUNDARIES / sort_keys.count(), 1.0)
        sample = (
            sort_keys.sample(fraction, seed=0)
            .orderBy(rand(1))
            .limit(MAX_BOUNDARIES)
            .toArrow()
        )
    hot_keys = _count_samples(sample, keys).filter(
        pc.field("count_all") > _SLICES_PER_TASK
    )
    if not hot_keys.num_rows:
        return None
    boundaries = _count_samples(
        sample.join(hot_keys, list(keys), join_type="left semi"), sort_keys.columns
    )
    boundaries_df = spark.createDataFrame(
        boundaries.select(sort_keys.columns), sort_keys.schema
    ).coalesce(1)
    by_key = boundaries_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )
    return SliceBoundaries(
        keys,
        order,
        by_key,
        pc.max(hot_keys["count_all"]).as_py(),
        pc.max(boundaries["count_all"]).as_py() > 1,
    )


def _count_samples(sample: pa.Table, columns: Sequence[str]) -> pa.Table:
    return sample.group_by(list(columns)).aggregate([([], "count_all")])
