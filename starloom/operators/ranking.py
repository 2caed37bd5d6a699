"""Order statistics per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from starloom import settings
from starloom.frames import union_all
from starloom.functions import ColumnOrName
from starloom.operators.joins import skew_join
from starloom.operators.timeline import Timeline
from starloom.storage.scratch import materialize

_MAX_SALTS = 1024


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order``, numbered from 1 in ``rank_col``.

    For a small ``k``, Spark keeps only each partition's top rows before the shuffle. For a larger ``k``,
    a salted first pass does the same, so a skewed group is never sorted by a single task.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns),
            lit(min(4 * settings.shuffle_partitions(spark), _MAX_SALTS)),
        )
        df = _top_k_by_window(df, [*keys, salt], order, k, rank_col).drop(rank_col)
    return _top_k_by_window(df, keys, order, k, rank_col)


def _top_k_by_window(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def preview_tables(tables: Mapping[str, DataFrame], num_rows: int) -> DataFrame:
    """Return each table's first rows, ordered by all columns, as ``table_name``, ``row_no`` and ``row_json``."""

    def preview_table(name: str, df: DataFrame) -> DataFrame:
        head = (
            df.orderBy(*df.columns)
            .limit(num_rows)
            .agg(sort_array(collect_list(struct("*"))).alias("rows"))
        )
        return head.select(posexplode("rows")).select(
            lit(name).alias("table_name"),
            (col("pos") + 1).alias("row_no"),
            to_json("col", {"ignoreNullFields": "false", "timeZone": "UTC"}).alias(
                "row_json"
            ),
        )

    return union_all(preview_table(name, df) for name, df in tables.items())


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all of a group's values in one task. This uses cumulative counts instead.
    """
    counts = materialize(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_times"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("_times").alias("_total"))
    cumulative = (
        Timeline.balanced(counts, keys, [value_col])
        .with_running_sum("_up_to", "_times")
        .frame()
    )
    middle_rows = skew_join(cumulative, totals, keys).filter(
        "2 * _up_to >= _total AND 2 * (_up_to - _times) <= _total"
    )
    return middle_rows.groupBy(*keys).agg(avg(value_col).alias("median"))
