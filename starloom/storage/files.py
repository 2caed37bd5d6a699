"""Path and marker file helpers that use the Hadoop FileSystem API to support local, HDFS and object-store paths."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory or URL."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally. Spark's readers treat every path as a glob."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches a glob pattern."""
    fs, jvm_path = hadoop_path(spark, join(escape_glob(folder), pattern))
    return bool(fs.globStatus(jvm_path))


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it doesn't exist."""
    fs, jvm_path = hadoop_path(spark, join(escape_glob(folder), pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(jvm_path) or []
    )


class Markers:
    """A directory of empty marker files named ``<entry>.<state>``. Creating a marker is atomic on every file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def mark(self, entry: str | int, state: str) -> None:
        """Record that an entry has reached a state."""
        fs, jvm_path = hadoop_path(self.spark, join(self.folder, f"{entry}.{state}"))
        fs.create(jvm_path, True).close()

    def has(self, entry: str | int, state: str) -> bool:
        """Return whether ``entry`` has a marker for ``state``."""
        return exists(self.spark, join(self.folder, f"{entry}.{state}"))

    def has_any(self, state: str) -> bool:
        """Return whether any entry has a marker for ``state``."""
        return has_glob_match(self.spark, self.folder, f"*.{state}")

    def entries(self, state: str, pattern: str = "*") -> set[str]:
        """Return the entries that match a glob pattern and have a marker for ``state``."""
        return {
            name.removesuffix(f".{state}")
            for name in names(self.spark, self.folder, f"{pattern}.{state}")
        }
