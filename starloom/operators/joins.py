"""Equi-joins that handle key skew on either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom import settings
from starloom.operators.sizing import fits_broadcast
from starloom.storage.scratch import materialize

# Maximum number of keys to salt. Any other key has less than 1 / MAX_HOT_KEYS of the work and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Expected sampled rows per full salt bucket when estimating key sizes. Errors affect performance, not correctness.
_SAMPLES_PER_SALT = 100
# When each left row has more matches than this, the left salt buckets shrink proportionally.
_MAX_FANOUT = 100

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, keys, how)``, broadcasting ``right`` if it is small and salting hot keys otherwise."""
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how)


def dimension_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension, scanning the facts once and leaving their skew to Spark.

    Falls back to a salted join if the dimension is too large to broadcast and has a key with high fan-out.
    """
    high_fanout_keys = (
        dimension.groupBy(*keys).count().dropna().filter(col("count") > _MAX_FANOUT)
    )
    if fits_broadcast(dimension) or high_fanout_keys.isEmpty():
        return facts.join(dimension, list(keys), how)
    return salted_join(facts, dimension, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lane_rows: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts both sides to spread each hot key over a grid of tasks.

    One pass over the join keys estimates their sizes on both sides. Each side's rows for a hot key are split into
    salt buckets (lanes) of about ``lane_rows`` rows and replicated once per bucket of the other side, so each
    matching pair is still joined exactly once.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"The join type must be one of {_JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    right = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()
    hot_keys = _find_hot_keys(left, right, keys, lane_rows)
    if hot_keys is None:
        return left.join(right, keys, how)

    salted_left = _salt_rows(left, hot_keys, keys, own="left", other="right")
    salted_right = _salt_rows(right, hot_keys, keys, own="right", other="left").drop(
        "_right_lanes"
    )
    joined = salted_left.join(
        salted_right.withColumn("_matched", lit(True)),
        [*keys, "_left_lane", "_right_lane"],
        how,
    )
    if how == "left":
        # A key with multiple right buckets always has matches, so an empty bucket must not emit an unmatched row.
        joined = joined.filter("_matched OR _right_lanes = 1")
    return joined.drop("_left_lane", "_right_lane", "_right_lanes", "_matched")


def colocated_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two tables bucketed by ``keys``, shuffling only the rows with hot keys."""
    keys = list(keys)
    hot_keys = None if fits_broadcast(right) else _find_hot_keys(left, right, keys)
    if hot_keys is None:
        return left.join(right, keys)
    hot_lookup = broadcast(hot_keys.select("_key.*"))
    colocated = left.join(hot_lookup, keys, "left_anti").join(
        right.join(hot_lookup, keys, "left_anti"), keys
    )
    salted = salted_join(
        left.join(hot_lookup, keys, "left_semi"),
        right.join(hot_lookup, keys, "left_semi"),
        keys,
    )
    return colocated.unionByName(salted)


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lane_rows: int | None = None
) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` hot keys (``_key``) with each side's salt bucket count, or None if none exist."""
    spark = left.sparkSession
    lane_rows = lane_rows or settings.rows_per_task(spark)
    max_salts = 4 * settings.shuffle_partitions(spark)
    fraction = min(_SAMPLES_PER_SALT / lane_rows, 1.0)
    join_key = struct(*keys).alias("_key")
    tagged_keys = left.select(join_key, lit(True).alias("is_left")).union(
        right.select(join_key, lit(False))
    )
    left_count = count_if("is_left") / fraction
    right_count = count_if(~col("is_left")) / fraction
    fanout_factor = greatest(least(right_count, lit(lane_rows)) / _MAX_FANOUT, lit(1))

    def build_salt_count_expr(side: str) -> str:
        return f"least(greatest(ceil({side}_work / {lane_rows}), 1), {max_salts}) AS _{side}_lanes"

    top_keys = (
        tagged_keys.sample(fraction, seed=0)
        .groupBy("_key")
        .agg(
            (left_count * fanout_factor).alias("left_work"),
            right_count.alias("right_work"),
        )
        .filter(greatest("left_work", "right_work") > lane_rows)
        .orderBy(greatest("left_work", "right_work").desc())
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key", build_salt_count_expr("left"), build_salt_count_expr("right")
        )
    )
    hot_keys = materialize(top_keys)
    return None if hot_keys.isEmpty() else hot_keys


def _salt_rows(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row one salt for its own side and replicate it across all salts of the other side.

    Salts are derived from row position, so even exact duplicates are spread out. As in Spark's round-robin shuffle,
    hot-key rows are sorted first so that a task recomputed after executor loss assigns the same salts.
    """
    own_salt_count = col(f"_{own}_lanes")
    other_salt_count = col(f"_{other}_lanes")
    return (
        df.withColumn("_key", struct(*keys))
        .join(broadcast(hot_keys), "_key", "left")
        .drop("_key")
        .fillna(1, ["_left_lanes", "_right_lanes"])
        .sortWithinPartitions(
            when(own_salt_count > 1, xxhash64(*df.columns, *map(isnull, df.columns)))
        )
        .withColumn(
            f"_{own}_lane",
            pmod(xxhash64(monotonically_increasing_id()), own_salt_count),
        )
        .withColumn(f"_{other}_lane", explode(sequence(lit(0), other_salt_count - 1)))
        .drop("_left_lanes")
    )
