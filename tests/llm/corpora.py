"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.frames import create_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        parts.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(parts).rstrip(". \n") + "."


def documents(
    spark: SparkSession, texts: dict[int, str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_dataframe(
        spark, texts.items(), "doc_id bigint, text string"
    ).repartition(num_partitions)


def make_dirty_docs(docs: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Duplicate every row, add a copy with a null ID, and add extra columns to test for name collisions."""
    null_id_docs = docs.withColumn("doc_id", lit(None).cast("bigint"))
    extra_columns = {
        name: lit("extra")
        for name in (*conflicting_columns, "odd.name", "count", "row")
    }
    return docs.union(docs).union(null_id_docs).withColumns(extra_columns)


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
