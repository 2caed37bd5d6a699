"""Merge the spans that an operator found in a text and remove them, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from starloom.functions import ColumnOrName, as_column
from starloom.llm.corpus import bind_once


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge rows of ``doc_id``, ``start`` and ``end`` (exclusive) into a sorted ``spans`` array per document.

    Overlapping or adjacent spans are combined. The size of each collected array is bounded by the length of one text.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def array_or_empty(items: ColumnOrName) -> Column:
    """Replace a null array, such as one from an outer join, with an empty array."""
    return coalesce(items, F.array())


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _gaps(spans: ColumnOrName, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans in ``0..length``: one gap before each and one after the last."""
    spans = as_column(spans)

    def build_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        return struct(
            start.alias("start"),
            coalesce(get(spans, index)["start"], length).alias("end"),
        )

    return transform(sequence(lit(0), size(spans)), build_gap)


def replace_spans(
    text: ColumnOrName, spans: ColumnOrName, replacement: str = ""
) -> Column:
    """Replace each of a text's sorted, disjoint spans with ``replacement``. Offsets into binary text are in bytes."""

    def extract_gaps(value: Column) -> Column:
        gaps = _gaps(spans, F.length(value))
        return transform(
            gaps,
            lambda gap: value.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )

    return array_join(bind_once(text, extract_gaps), replacement)


def items_outside_spans(items: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the array elements not covered by any of the sorted, disjoint spans."""

    def extract_gaps(array: Column) -> Column:
        gaps = _gaps(spans, size(array))
        return transform(
            gaps,
            lambda gap: F.slice(array, gap["start"] + 1, gap["end"] - gap["start"]),
        )

    return flatten(bind_once(items, extract_gaps))
