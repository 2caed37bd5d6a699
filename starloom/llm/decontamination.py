"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

The hashes of all benchmark windows are broadcast, so document windows are probed map-side and only the matching
ones are shuffled. Matches are then verified against the window text, so hash collisions cause no false positives.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.frames import union_all
from starloom.llm.corpus import (
    ascii_lower,
    unused_column_name,
    store,
    select_texts,
    deduplicate_documents,
    with_text,
    split_words,
)
from starloom.llm.spans import (
    total_span_length,
    items_outside_spans,
    merge_spans,
    array_or_empty,
)
from starloom.operators.joins import skew_join
from starloom.storage.scratch import release

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
    max_broadcast: int = 2**22,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter; an item without words has no windows.
    Each broadcast holds at most about ``max_broadcast`` hashes; a larger benchmark is probed in several buckets.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as word offsets, the sorted
    ``item_ids`` (an item with a null id matches but isn't listed), and ``contaminated``, which is true if there are
    matches and they cover at least ``min_hit_ratio`` of the words. A null text has no words. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored. Empty input
    returns no rows, and an empty benchmark matches nothing.
    """
    windows = store(_benchmark_windows(benchmark, window_words))
    candidates = store(
        _find_candidate_windows(select_texts(docs), windows, max_broadcast)
    )
    hits = store(
        skew_join(candidates.filter(isnotnull("window")), windows, ["window"]).drop(
            "window", "hash"
        )
    )
    spans = merge_spans(
        hits.selectExpr("doc_id", "start", "start + width AS end").distinct()
    )
    matched_items = hits.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    threshold = Fraction(min_hit_ratio).limit_denominator(10**6)
    n_hit = col("n_hit")
    report = store(
        candidates.groupBy("doc_id")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(spans, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .withColumns(
            {"spans": array_or_empty("spans"), "item_ids": array_or_empty("item_ids")}
        )
        .select(
            "doc_id",
            "n_words",
            total_span_length("spans").alias("n_hit"),
            "spans",
            "item_ids",
        )
        .withColumn(
            "contaminated",
            (n_hit > 0)
            & (n_hit * threshold.denominator >= col("n_words") * threshold.numerator),
        )
    )
    release(windows, candidates, hits)
    return report


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, and remove matched words from the rest.

    Each word is removed with its trailing separators. A ``min_hit_ratio`` of 0 drops every document with a match, and
    a value above 1 drops none. All columns are preserved, and texts without matches are unchanged.
    """
    match_col = unused_column_name(docs, "found")
    matched_docs = find_contamination(
        docs, benchmark, window_words, min_hit_ratio
    ).filter("n_hit > 0")
    matches = matched_docs.select(
        "doc_id", struct("spans", "contaminated").alias(match_col)
    )
    retained_docs = (
        deduplicate_documents(docs)
        .join(matches, "doc_id", "left")
        .filter(f"{match_col}.contaminated IS NOT TRUE")
    )
    text = when(isnull(match_col), col("text")).otherwise(
        _remove_word_spans(col("text"), col(match_col)["spans"])
    )
    return with_text(retained_docs, text).drop(match_col)


def _normalized_words() -> Column:
    return split_words(ascii_lower("text"), f"[^{_SEPARATOR_CHARS}]+").alias("words")


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode into one hashed row per sliding window of ``width`` words; a shorter text yields a single row."""
    starts = sequence(lit(0), greatest(size("words") - col("width"), lit(0)))
    return df.withColumn("start", explode(starts)).withColumn(
        "hash", xxhash64(_window_slice())
    )


def _window_slice() -> Column:
    return F.slice("words", col("start") + 1, "width")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _normalized_words())
    items_with_width = items.withColumn(
        "width", least(size("words"), lit(window_words))
    ).filter("width > 0")
    window_text = array_join(_window_slice(), " ").alias("window")
    return (
        _explode_windows(items_with_width)
        .select("item_id", "width", "hash", window_text)
        .distinct()
    )


def _find_candidate_windows(
    texts: DataFrame, windows: DataFrame, max_broadcast: int
) -> DataFrame:
    """Return each ``window`` whose hash is in the benchmark, keeping at least one row per text to carry ``n_words``."""
    widths, n_hashes = windows.agg(collect_set("width"), count_distinct("hash")).first()
    n_buckets = max(math.ceil(n_hashes / max_broadcast), 1)
    probe_widths = when(size("words") > 0, lit(sorted(widths) or [1])).otherwise(
        lit([1])
    )
    tokenized = texts.select("doc_id", _normalized_words()).withColumn(
        "width", explode(probe_widths)
    )

    def probe_bucket(bucket: int) -> DataFrame:
        bucket_hashes = windows.filter(pmod("hash", lit(n_buckets)) == bucket).select(
            "hash", lit(True).alias("is_known")
        )
        joined = _explode_windows(tokenized).join(
            broadcast(bucket_hashes.distinct()), "hash", "left"
        )
        window_text = when(col("is_known"), array_join(_window_slice(), " ")).alias(
            "window"
        )
        n_words = size("words").alias("n_words")
        return joined.filter("is_known OR start = 0").select(
            "doc_id", n_words, "start", window_text
        )

    return union_all(map(probe_bucket, range(n_buckets)))


def _remove_word_spans(text: Column, spans: Column) -> Column:
    words = items_outside_spans(
        split_words(text, f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*"), spans
    )
    return concat(
        regexp_extract(text, f"^[{_SEPARATOR_CHARS}]*", 0), array_join(words, "")
    )
