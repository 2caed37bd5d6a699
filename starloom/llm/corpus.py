"""Shared corpus helpers for document deduplication, word splitting and materializing intermediate results."""

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    translate,
)

from starloom.functions import ColumnOrName
from starloom.operators.sizing import repartition_if_small
from starloom.settings import overridden
from starloom.storage import files
from starloom.storage.scratch import materialize

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# A single row can be several megabytes, so the Parquet writer must check the page size after every row.
_STEP_FILES = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the source directory."""
    return spark.read.parquet(files.join(source, f"{name}.parquet"))


def file_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a fully qualified URI that tasks can open with Arrow's file systems."""
    fs, hadoop_path = files.hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents on ``doc_id``, preserving all columns.

    Rows with a null ID are dropped. Among rows with the same ID, the one whose text sorts last is kept.
    Only the IDs are shuffled unless duplicates are found.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    row = struct(*map(column, docs.columns))
    return (
        valid_docs.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicate, and repartition if small. Null text becomes an empty string."""
    deduplicated_docs = deduplicate_documents(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )
    return repartition_if_small(deduplicated_docs.fillna("", "text"))


def split_words(text: ColumnOrName, pattern: str = WORD) -> Column:
    """Split text into words, preserving order; return an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else updated
    )


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with an existing column, ignoring case."""
    return (
        unused_column_name(rows, f"_{name}")
        if name.lower() in map(str.lower, rows.columns)
        else name
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage so it is computed once and survives executor loss."""
    with overridden(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, **_STEP_FILES)
