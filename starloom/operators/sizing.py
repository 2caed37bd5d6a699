"""Size-based broadcast and partitioning decisions. They use optimizer estimates, so they trigger no Spark job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 64 * 2**10
# Maximum average input size per output file.
_INPUT_BYTES_PER_FILE = 64 * 2**20


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _scanned_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_estimated_bytes(scans.apply(index)) for index in range(scans.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive work if the input files are too small to use all cores.

    Input that gives every core a full split is returned unchanged, so the bulk of a large load is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = _scanned_bytes(df)
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = min(input_bytes // _MIN_TASK_BYTES, cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < cores * split_bytes
        else df
    )


def coalesce_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Coalesce ``df`` so that a write produces a few large files instead of one per input partition.

    Targets at least one task per core, and more as the input grows. Each task reads its partitions sequentially.
    Pass ``keys`` to rebalance on when the output is much smaller than the input: the upstream stage then keeps
    its parallelism, and Spark writes only as many files as the output needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * (_scanned_bytes(df) // (cores * _INPUT_BYTES_PER_FILE) + 1)
    output_df = df.hint("rebalance", *keys) if keys else df
    # Spark estimates a source of unknown size at exabytes, which would overflow the partition count.
    return output_df.coalesce(num_partitions) if num_partitions < 2**31 else output_df
