"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_scratch_folders", default=None
)
_folder_by_frame: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique folder in the shared checkpoint directory. By default it is deleted on application exit."""
    folder = files.join(_get_checkpoint_dir(spark), f"starloom-{uuid.uuid4().hex}")
    fs, path = files.hadoop_path(spark, folder)
    fs.mkdirs(path)
    if (scoped_folders := _scoped_folders.get()) is None:
        fs.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so long-running jobs don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, path = files.hadoop_path(spark, scratch_folder)
    fs.delete(path, True)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. ``options`` are passed to the Parquet writer.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = files.join(folder, "rows")
    rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(files.escape_glob(path))
    _folder_by_frame[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _folder_by_frame.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes in this context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
