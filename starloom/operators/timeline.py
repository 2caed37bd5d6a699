"""Ordered window functions over skewed keys that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
)

from starloom import settings
from starloom.functions import ColumnOrName
from starloom.functions.numbers import floor_div
from starloom.operators.slicing import SLICE, find_slice_boundaries
from starloom.storage.scratch import materialize

_CARRIED = "_carried"
_MIN_TASK_ROWS = 250


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by non-null keys and sorted by an ordering with no ties.

    Each key's rows are split into consecutive slices. One window runs within each slice, and a second, small window
    over per-slice aggregates carries values across slice boundaries. The results match those of a single window.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_period(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], period: Column
    ) -> Self:
        """Slice by a ``period`` that increases with ``order`` and has few rows, such as the date of a minute bar."""
        return cls(df.withColumn(SLICE, period), keys, order)

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_task: int | None = None,
    ) -> Self:
        """Split any key with too many rows for one task into evenly sized slices."""
        boundaries = find_slice_boundaries(df, keys, order, rows_per_task)
        return cls(boundaries.slice(df) if boundaries else df, keys, order)

    @classmethod
    def linked(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build a balanced, deduplicated timeline with a ``previous`` struct holding the key's prior row, or null.

        Each slice gets a copy of the row preceding it, so this needs a single shuffle and no per-slice aggregates.
        """
        value_cols = [
            *order,
            *(name for name in df.columns if name not in (*keys, *order)),
        ]
        belongs_to_slice = lit(True)
        if boundaries := find_slice_boundaries(df, keys, value_cols):
            # Duplicates always land in the same slice, so deduplicate first when they are frequent to avoid skew.
            df = boundaries.slice(
                df.distinct() if boundaries.saw_copies else df
            ).unionByName(boundaries.rows_before_slices())
            belongs_to_slice = expr(f"previous IS NOT NULL OR coalesce({SLICE}, 0) = 0")
        timeline = cls(df, keys, order)
        row = struct(*value_cols)
        with_previous = df.withColumn("previous", lag(row).over(timeline._inside))
        return replace(
            timeline,
            rows=with_previous.filter(
                belongs_to_slice & ~row.eqNullSafe(col("previous"))
            ),
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal slice column."""
        return self.rows.drop(SLICE)

    def changes_of(self, column: str) -> Self:
        """Filter a timeline built by ``linked`` to the rows where a non-null column changes value."""
        changes = self.rows.filter(
            ~col(column).eqNullSafe(col("previous")[column])
        ).drop("previous")
        return replace(self, rows=materialize(changes) if self._is_sliced else changes)

    def with_next(self, name: str, *columns: str) -> Self:
        """Add a struct of ``columns`` from the key's next row, or null for its last row."""
        values = struct(*columns)
        next_in_slice = lead(values).over(self._inside)
        first_in_next_slice = lead(_CARRIED).over(self._across)
        return self._with(
            name,
            next_in_slice,
            min_by(values, struct(*self.order)),
            first_in_next_slice,
            coalesce,
        )

    def with_running_sum(self, name: str, value: ColumnOrName) -> Self:
        """Add the running sum of a non-null value per key, including the current row."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda slice_sum, prior_sum: slice_sum + coalesce(prior_sum, lit(0)),
        )

    def with_running_max(self, name: str, value: ColumnOrName) -> Self:
        """Add the running maximum per key, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.max, greatest)

    @property
    def _is_sliced(self) -> bool:
        return SLICE in self.rows.columns

    @property
    def _inside(self) -> WindowSpec:
        partition_cols = [*self.keys, SLICE] if self._is_sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _with_running(
        self, name: str, value: ColumnOrName, agg_func: Callable, combine: Callable
    ) -> Self:
        within_slice = agg_func(value).over(
            self._inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        prior_slices = agg_func(_CARRIED).over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with(name, within_slice, agg_func(value), prior_slices, combine)

    def _with(
        self,
        name: str,
        within_slice: Column,
        slice_agg: Column,
        across_slices: Column,
        combine: Callable,
    ) -> Self:
        df = self.rows.withColumn(name, within_slice)
        if not self._is_sliced:
            return replace(self, rows=df)
        slice_keys = [*self.keys, SLICE]
        slice_summaries = (
            self.rows.filter(isnotnull(SLICE))
            .groupBy(*slice_keys)
            .agg(slice_agg.alias(_CARRIED))
        )
        df = df.join(
            slice_summaries.withColumn(_CARRIED, across_slices), slice_keys, "left"
        )
        return replace(
            self,
            rows=df.withColumn(name, combine(col(name), col(_CARRIED))).drop(_CARRIED),
        )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    left_id_col: str,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its ``time_col``.

    ``right`` must be unique on (keys, time_col) and ``left`` on (keys, left_id_col). Both are unioned into one
    timeline, so a left row never matches more than one right row. Keys exceeding a task's share of rows are sliced.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_structs = right.filter(isnotnull(time_col)).select(
        *keys, time_col, struct(time_col, *value_cols).alias("_quote")
    )
    combined = materialize(left.unionByName(right_structs, allowMissingColumns=True))
    spark = combined.sparkSession
    rows_per_partition = max(
        combined.count() // settings.shuffle_partitions(spark), _MIN_TASK_ROWS
    )
    # Right rows have a null left id, so they sort before left rows with the same timestamp.
    timeline = Timeline.balanced(
        combined,
        keys,
        [time_col, left_id_col],
        min(rows_per_partition, settings.rows_per_task(spark)),
    )
    forward_filled = timeline.with_running_max("_latest", "_quote").frame()
    return forward_filled.filter(isnull("_quote")).select(
        *left.columns, *(f"_latest.{name}" for name in value_cols)
    )


def with_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: int,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add a struct with the rolling ``mean`` and ``count`` of a column per key over ``(time_col - span, time_col]``.

    The integer time column is bucketed into blocks of length ``span``. A row's window is a prefix of its block plus a
    suffix of the previous one, so two running sums cover it and no window partition holds more than two blocks.
    """
    replicated = df.withColumn(
        "_is_echo", explode(array(lit(False), lit(True)))
    ).withColumns(
        {
            "_block": floor_div(time_col, span) + col("_is_echo").cast("int"),
            "_offset": pmod(time_col, lit(span)),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_value = when(~col("_is_echo"), col(value_col))
    prev_block_value = when(col("_is_echo"), col(value_col))
    total = F.sum(block_value).over(prefix_window) + coalesce(
        F.sum(prev_block_value).over(suffix_window), lit(0)
    )
    count = F.count(block_value).over(prefix_window) + F.count(prev_block_value).over(
        suffix_window
    )
    with_totals = replicated.withColumns({"_total": total, "_count": count}).filter(
        ~col("_is_echo")
    )
    rolling_stats = struct(
        try_divide("_total", "_count").alias("mean"), col("_count").alias("count")
    )
    return with_totals.select(*df.columns, rolling_stats.alias(name))
