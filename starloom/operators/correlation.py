"""Tiled computation of the correlation matrix for many daily time series with missing values."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starloom import settings
from starloom.storage.scratch import materialize

_RESULT_SCHEMA = "a string, b string, common bigint, correlation double"


def correlate_series(
    points: DataFrame, min_common_days: int, series_per_block: int = 128
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over the days on which both have a value.

    ``points`` has the columns ``series`` (string), ``day`` (day number) and ``value``.
    Returns a, b (``a < b``), common and correlation, which is null if either series is constant on those days.
    Each series is collected into one row, whose size is bounded by the date range. Each task processes two blocks
    of series and emits only its tile of the matrix, which avoids generating a row per pair and day.
    """
    spark = points.sparkSession
    series = materialize(
        points.groupBy("series").agg(
            collect_list(struct("day", "value")).alias("points")
        )
    )
    num_blocks = max(math.ceil(series.count() / series_per_block), 1)
    tiles = (
        series.withColumn("block", pmod(xxhash64("series"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .selectExpr(
            "series",
            "points",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .repartition(
            min(num_blocks * (num_blocks + 1) // 2, settings.shuffle_partitions(spark)),
            "low",
            "high",
        )
    )

    # Both functions are nested so they are serialized with the tasks and executors don't need this package installed.
    def compute_pearson(
        reference: np.ndarray, others: np.ndarray, common_mask: np.ndarray
    ) -> np.ndarray:
        masked = [
            np.where(common_mask, values, np.nan) for values in (reference, others)
        ]
        has_variance = np.logical_and(
            *(np.nanmax(arr, axis=1) > np.nanmin(arr, axis=1) for arr in masked)
        )
        x, y = (
            np.nan_to_num(arr - np.nanmean(arr, axis=1, keepdims=True))
            for arr in masked
        )
        denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return np.clip(
            (x * y).sum(axis=1) / np.where(has_variance, denominator, np.nan), -1, 1
        )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("series")
        names = tile["series"]
        block_ids = tile["block"].to_numpy()
        point_lists = tile["points"].combine_chunks()
        days, day_idx = np.unique(
            point_lists.flatten().field("day").to_numpy(), return_inverse=True
        )
        values = np.full((len(names), len(days)), np.nan)
        values[point_lists.value_parent_indices().to_numpy(), day_idx] = (
            point_lists.flatten().field("value").to_numpy()
        )
        present = ~np.isnan(values)
        counts = present.astype(float) @ present.T.astype(float)
        in_tile = (block_ids[:, None] != block_ids) | (
            tile["low"][0] == tile["high"][0]
        )
        mask = np.triu(in_tile & (counts >= min_common_days), k=1)
        matrix = np.zeros(counts.shape)
        for row in np.flatnonzero(mask.any(axis=1)):
            matrix[row, mask[row]] = compute_pearson(
                values[row], values[mask[row]], present[row] & present[mask[row]]
            )
        a, b = np.nonzero(mask)
        columns = [
            names.take(a),
            names.take(b),
            counts[a, b].astype("int64"),
            pa.array(matrix[a, b], from_pandas=True),
        ]
        return pa.table(columns, names=["a", "b", "common", "correlation"])

    return tiles.groupBy("low", "high").applyInArrow(correlate_tile, _RESULT_SCHEMA)
