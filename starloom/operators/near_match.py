"""Exact edit-distance joins that avoid all-pairs comparison within a block."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from starloom.operators.joins import skew_join
from starloom.storage.scratch import materialize

# A segment is hot if its entry count exceeds both this and the estimated deletion variant count of its longest entry.
_USUAL_ENTRIES = 64


def nearest_within_distance(
    probes: DataFrame,
    entries: DataFrame,
    block_key: str,
    probe_text: str,
    entry_text: str,
    entry_id: str,
    max_distance: int,
) -> DataFrame:
    """Return the ``distance`` and ``entry_id`` of each probe's nearest entry with the same ``block_key``.

    Ties go to the smallest ``entry_id``. Probes with no match within ``max_distance`` are omitted.
    Sequential strings like ``Track 0001`` all share a segment, so ``join_within_distance`` would compare every pair.
    They are matched on deletion variants instead, at a cost per probe that depends only on its length.
    """
    entry_segments = _entry_segments(entries, block_key, entry_text, max_distance)
    threshold = greatest(
        F.pow(F.max(length(entry_text)), max_distance), lit(_USUAL_ENTRIES)
    )
    hot_segments = materialize(
        entry_segments.groupBy("_piece")
        .agg((count("*") > threshold).alias("_crowded"))
        .filter("_crowded")
    )
    if hot_segments.isEmpty():
        pairs = join_within_distance(
            probes, entries, block_key, probe_text, entry_text, max_distance
        )
    else:
        hot_entries = materialize(
            _filter_by_shared_segment(entry_segments, hot_segments)
        )
        probe_segments = _probe_segments(probes, block_key, probe_text, max_distance)
        candidate_probes = materialize(
            _filter_by_shared_segment(
                probe_segments,
                _entry_segments(hot_entries, block_key, entry_text, max_distance),
            )
        )
        variant_index = _min_entry_per_variant(
            hot_entries, block_key, entry_text, entry_id, max_distance
        )
        candidates = _join_candidates(
            _deletion_variants(candidate_probes, probe_text, max_distance),
            variant_index,
            [block_key, "_variant"],
        )
        other_entries = entries.join(hot_entries, [block_key, entry_text], "left_anti")
        pairs = join_within_distance(
            probes, other_entries, block_key, probe_text, entry_text, max_distance
        ).unionByName(
            _measured(candidates, probe_text, entry_text, max_distance),
            allowMissingColumns=True,
        )
    nearest = pairs.groupBy(block_key, probe_text).agg(
        F.min(struct("distance", entry_id)).alias("_nearest")
    )
    return nearest.select(block_key, probe_text, "_nearest.*")


def join_within_distance(
    probes: DataFrame,
    entries: DataFrame,
    block_key: str,
    probe_text: str,
    entry_text: str,
    max_distance: int,
) -> DataFrame:
    """Join probes to entries with the same ``block_key`` whose strings are at most ``max_distance`` edits apart.

    Each entry is split into ``max_distance + 1`` segments, so at least one appears unchanged in a matching probe,
    near its original position (Li, Deng, Wang and Feng: Pass-Join, 2011). Only those candidate pairs are compared.
    The result has a ``distance`` column, and each pair appears once per matching segment.
    """
    entry_segments = _entry_segments(
        entries, block_key, entry_text, max_distance
    ).withColumnRenamed(block_key, "_block")
    candidates = _join_candidates(
        _probe_segments(probes, block_key, probe_text, max_distance),
        entry_segments,
        ["_piece"],
    )
    same_block_pairs = candidates.filter(col(block_key) == col("_block")).drop(
        "_piece", "_block"
    )
    return _measured(same_block_pairs, probe_text, entry_text, max_distance)


def _join_candidates(
    probes: DataFrame, entries: DataFrame, keys: list[str]
) -> DataFrame:
    """Join probes to entries on segments or deletion variants, never broadcasting the probe side.

    Spark estimates the exploded probes at their size before the explode, and would otherwise broadcast them all.
    """
    return skew_join(probes.hint("merge"), entries, keys)


def _measured(
    pairs: DataFrame, probe_text: str, entry_text: str, max_distance: int
) -> DataFrame:
    return pairs.withColumn(
        "distance", levenshtein(probe_text, entry_text, max_distance)
    ).filter("distance >= 0")


def _entry_segments(
    entries: DataFrame, block_key: str, text: str, max_distance: int
) -> DataFrame:
    return _explode_segments(
        entries,
        block_key,
        text,
        max_distance + 1,
        [(index, 0, 0) for index in range(max_distance + 1)],
    )


def _probe_segments(
    probes: DataFrame, block_key: str, text: str, max_distance: int
) -> DataFrame:
    return _explode_segments(
        probes, block_key, text, max_distance + 1, _segment_alignments(max_distance)
    )


def _filter_by_shared_segment(rows: DataFrame, others: DataFrame) -> DataFrame:
    return (
        skew_join(rows, others.select("_piece"), ["_piece"], "left_semi")
        .drop("_piece")
        .distinct()
    )


def _segment_alignments(max_distance: int) -> Iterator[tuple[int, int, int]]:
    """Yield each alignment to check as (segment index, probe length minus entry length, position shift)."""
    for index in range(max_distance + 1):
        edits_after = max_distance - index
        for length_diff in range(-max_distance, max_distance + 1):
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                yield index, length_diff, shift


def _explode_segments(
    rows: DataFrame,
    block_key: str,
    text: str,
    num_segments: int,
    alignments: Iterable[tuple[int, int, int]],
) -> DataFrame:
    """Return one row per string and alignment, with the hash of the corresponding segment in ``_piece``."""
    alignments_sql = ", ".join(
        f"({index}, {length_diff}, {shift})" for index, length_diff, shift in alignments
    )
    exploded = rows.filter(isnotnull(text)).selectExpr(
        "*", f"inline(array({alignments_sql})) AS (_no, _growth, _shift)"
    )
    start, end = (
        f"int(_length * {bound} DIV {num_segments})" for bound in ("_no", "(_no + 1)")
    )
    segment = expr(f"substr(`{text}`, {start} + _shift + 1, {end} - {start})")
    with_length = exploded.withColumn("_length", length(text) - col("_growth"))
    return with_length.select(
        *rows.columns, xxhash64(block_key, "_length", "_no", segment).alias("_piece")
    )


def _deletion_variants(rows: DataFrame, text: str, max_distance: int) -> DataFrame:
    """Return one row for each way to delete up to ``max_distance`` characters.

    ``_variant`` is the resulting string and ``_gaps`` lists the deletion positions. Positions are non-decreasing,
    so each combination is generated once. Position 0 marks an unused deletion.
    """
    variant = col("_variant")
    position = col("_gap")
    rows = rows.withColumns({"_variant": col(text), "_gap": lit(0), "_gaps": array()})
    for _ in range(max_distance):
        exploded = rows.withColumn(
            "_gap",
            explode(
                when(position <= length(variant), sequence(position, length(variant)))
            ),
        )
        next_variant = concat(
            left(variant, position - 1), substr(variant, position + 1)
        )
        rows = exploded.withColumns(
            {"_variant": next_variant, "_gaps": concat("_gaps", array(position))}
        )
    return rows.drop("_gap")


def _min_entry_per_variant(
    entries: DataFrame, block_key: str, text: str, entry_id: str, max_distance: int
) -> DataFrame:
    """Keep the entry with the smallest id for each block, variant and list of deletion positions.

    This is safe because edits at those positions reach that entry at the same cost as any other in its group.
    """
    grouped = _deletion_variants(entries, text, max_distance).groupBy(
        block_key, "_variant", "_gaps"
    )
    return materialize(
        grouped.agg(F.min(struct(entry_id, text)).alias("_least")).select(
            block_key, "_variant", "_least.*"
        )
    )
