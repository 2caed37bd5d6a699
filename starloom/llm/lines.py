"""Line-level deduplication: remove lines that match an earlier line exactly or within a small edit distance.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each can make them equal (Bocek et
al., Fast Similarity Search in Large Dictionaries, 2007). Each line therefore emits the hashes of its deletion
variants, lines are joined on those hashes, and the edit distance of each candidate pair is verified.

A line has about ``length ** k`` variants, so two lossless filters run first. Exact duplicates are collapsed, and
lines that share no segment with another are pruned, since ``k`` edits leave one of ``k + 1`` segments intact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.arrays import GOLDEN_GAMMA, mix64, factorize
from starloom.llm.corpus import WORD, store, select_texts, bind_once
from starloom.llm.packed import PACKED, GatheredArrays, scatter, hash_bucket, map_groups
from starloom.llm.spans import items_outside_spans, array_or_empty
from starloom.operators.joins import skew_join
from starloom.operators.sizing import repartition_if_small
from starloom.storage.scratch import release

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_HASH_BASE_INVERSE = pow(int(GOLDEN_GAMMA), -1, 2**64)


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    variants_per_task: int = 2**20,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines``, keeping only the first occurrence of similar lines.

    Returns one row per document: ``doc_id``, the remaining ``text``, the original line count (``n_lines``), and the
    numbers of exact duplicates (``n_exact``) and near duplicates (``n_near``) removed. A null text is treated as
    empty, which counts as one blank line. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and other columns are ignored. Empty input returns no rows.
    """
    span = struct(col("line_no").alias("start"), (col("line_no") + 1).alias("end"))
    duplicates = find_duplicate_lines(docs, max_edits, min_chars, variants_per_task)
    removed_spans = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans"),
        count_if("is_exact").alias("n_exact"),
    )
    joined = (
        select_texts(docs)
        .join(removed_spans, "doc_id", "left")
        .withColumn("spans", array_or_empty("spans"))
        .fillna(0, "n_exact")
    )
    return joined.select(
        "doc_id",
        array_join(items_outside_spans(_lines(), "spans"), "\n").alias("text"),
        size(_lines()).cast("bigint").alias("n_lines"),
        "n_exact",
        (size("spans") - col("n_exact")).alias("n_near"),
    )


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    variants_per_task: int = 2**20,
) -> DataFrame:
    """Find each line that is within ``max_edits`` of any earlier line, ordering lines by ``doc_id`` and ``line_no``.

    An edit inserts, deletes or substitutes one code point. Every line containing a word is considered, but lines
    shorter than ``min_chars`` are only matched exactly. Returns the line's key (``doc_id`` and the zero-based
    ``line_no``), ``is_exact``, and ``earlier_doc_id`` and ``earlier_line_no``, which identify the first occurrence of
    an exact duplicate or the earliest match of a near duplicate.
    """
    if max_edits < 1:
        raise ValueError(f"max_edits must be at least 1, not {max_edits}")
    texts = select_texts(docs)
    lines = _flag_exact_duplicates(texts, max_edits, min_chars)
    candidates = _find_candidate_lines(texts, lines.filter("NOT is_exact"))
    variants = _find_shared_variants(candidates, max_edits, variants_per_task)
    pairs = store(_candidate_pairs(variants, max_edits))
    near_duplicates = _find_earliest_matches(pairs, candidates, max_edits).withColumn(
        "is_exact", lit(False)
    )
    duplicates = store(
        lines.filter("is_exact").drop("segments").unionByName(near_duplicates)
    )
    release(lines, candidates, variants, pairs)
    return duplicates


def _lines() -> Column:
    return split("text", "\n")


def _earliest_occurrence() -> Column:
    return F.min(
        struct(
            col("doc_id").alias(_EARLIER_LINE_KEY[0]),
            col("line_no").alias(_EARLIER_LINE_KEY[1]),
        )
    ).alias("earliest")


def _flag_exact_duplicates(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Materialize each line's key, ``segments``, ``is_exact`` flag and, if it repeats, its first occurrence."""
    line = col("line")
    segments = when(F.length(line) >= min_chars, _segment_keys(line, max_edits))
    hashed_lines = store(
        texts.select("doc_id", posexplode(_lines()).alias("line_no", "line"))
        .filter(line.rlike(WORD))
        .select(
            *_LINE_KEY, unhex(md5(line)).alias("digest"), segments.alias("segments")
        )
    )
    duplicate_digests = store(
        hashed_lines.groupBy("digest")
        .agg(_earliest_occurrence(), count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "earliest.*")
    )
    is_duplicate = expr(
        "(doc_id <> earlier_doc_id OR line_no <> earlier_line_no) IS TRUE"
    )
    lines = store(
        skew_join(hashed_lines, duplicate_digests, ["digest"], "left")
        .drop("digest")
        .withColumn("is_exact", is_duplicate)
    )
    release(hashed_lines, duplicate_digests)
    return lines


def _segment_keys(line: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share one (Li et al., Pass-Join, 2011).

    The shorter line is split into segments. The longer line emits a substring for every offset to which the edits
    could have shifted the first intact segment. A line too short to split has empty segments, which match all lines
    of a compatible length.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = F.length(line) - length_diff
        width = floor(length / (max_edits + 1)).cast("int")
        for segment in range(max_edits + 1):
            remaining_edits = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining_edits),
                min(segment, length_diff + remaining_edits) + 1,
            ):
                keys.append(
                    xxhash64(
                        length,
                        lit(segment),
                        line.substr(segment * width + shift + 1, width),
                    )
                )
    return array_distinct(array(*keys))


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Materialize the key and ``line`` text of each distinct line that may have a near duplicate."""
    segments = distinct_lines.select(*_LINE_KEY, explode("segments").alias("segment"))
    shared_segments = store(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    line_numbers = store(
        skew_join(segments, shared_segments, ["segment"])
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("at"))
    )

    def select_candidates(lines: Column) -> Column:
        return transform(
            "at",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    candidates = store(
        texts.join(line_numbers, "doc_id").select(
            "doc_id", inline(bind_once(_lines(), select_candidates))
        )
    )
    release(shared_segments, line_numbers)
    return candidates


def _find_shared_variants(
    candidates: DataFrame, max_edits: int, variants_per_task: int
) -> DataFrame:
    """Materialize each ``variant`` shared by multiple lines, with their keys and deletion positions (``gaps``)."""
    estimated_variants = (
        candidates.agg(F.sum(F.pow(F.length("line") + 1, max_edits))).first()[0] or 1
    )
    groups = math.ceil(estimated_variants / variants_per_task)
    emit = partial(_emit_variants, max_edits, groups, variants_per_task)
    schema = "variant bigint, doc_id bigint, line_no int, gaps array<int>"
    shared_variants = map_groups(
        repartition_if_small(candidates).mapInArrow(emit, PACKED),
        groups,
        _filter_shared_variants,
        schema,
    )
    return store(shared_variants.withColumn("gaps", array_remove("gaps", -1)))


def hash_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and gaps of a line's deletion variants, in batches no longer than the line.

    Each variant's polynomial hash is computed from the line's prefix sums in constant time. A gap encodes a
    deletion's position in the variant and the number of prior deletions at that position; -1 marks an unused deletion.
    """
    char_hashes = mix64(np.frombuffer(line.encode("utf-32-le"), "<u4") + 1)
    prefix_sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(
        char_hashes * np.cumprod(np.full(len(line), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    yield prefix_sums[-1:], np.full((1, max_edits), -1, np.int32)
    for n_deletions in range(1, max_edits + 1):
        for prior_positions in combinations(range(len(line) - 1), n_deletions - 1):
            last_positions = np.arange(
                prior_positions[-1] + 1 if prior_positions else 0, len(line)
            )
            positions = [
                *(np.full(len(last_positions), pos) for pos in prior_positions),
                last_positions,
            ]
            hashes = prefix_sums[positions[0]]
            gaps = np.full((len(last_positions), max_edits), -1, np.int32)
            for i, (pos, end) in enumerate(
                zip(positions, [*positions[1:], len(line)], strict=True)
            ):
                hashes += (prefix_sums[end] - prefix_sums[pos + 1]) * np.uint64(
                    pow(_HASH_BASE_INVERSE, i + 1, 2**64)
                )
                n_prior_gaps = sum(positions[j] - j == pos - i for j in range(i))
                gaps[:, i] = (pos - i) * max_edits + n_prior_gaps
            yield hashes, gaps


def _emit_variants(
    max_edits: int, groups: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    def scatter_buffer(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, *payload = map(np.concatenate, zip(*buffer, strict=True))
        hashes = mix64(hashes)
        order = np.argsort(hashes)
        return scatter(
            "variants",
            0,
            hash_bucket(hashes[order], groups),
            *(values[order] for values in (hashes, *payload)),
        )

    buffer, n_buffered = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        for hashes, gaps in hash_deletion_variants(row["line"], max_edits):
            line_key = np.full(len(hashes), row["doc_id"], np.int64), np.full(
                len(hashes), row["line_no"], np.int32
            )
            buffer.append((hashes, *line_key, *gaps.T))
            if (n_buffered := n_buffered + len(hashes)) >= limit:
                yield scatter_buffer(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield scatter_buffer(buffer)


def _filter_shared_variants(
    _: int, variants: GatheredArrays
) -> Iterator[pa.RecordBatch]:
    hashes, doc_id, line_no, *gaps = variants.arrays
    unique_idx, inverse = factorize(hashes)
    is_other_line = (doc_id != doc_id[unique_idx][inverse]) | (
        line_no != line_no[unique_idx][inverse]
    )
    shared_idx = np.flatnonzero(np.bincount(inverse, is_other_line)[inverse])
    gap_lists = pa.FixedSizeListArray.from_arrays(
        np.column_stack(gaps)[shared_idx].ravel(), len(gaps)
    )
    columns = {
        "variant": hashes[shared_idx].view(np.int64),
        "doc_id": doc_id[shared_idx],
        "line_no": line_no[shared_idx],
    }
    yield pa.record_batch({**columns, "gaps": gap_lists.cast(pa.list_(pa.int32()))})


def _candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Self-join on ``variant`` to get candidate pairs. The right side needs only the first line per variant and gaps.

    Each gap counts as one edit, and a gap present in both lines is a single substitution.
    """
    earliest_lines = variants.groupBy("variant", col("gaps").alias("earlier_gaps")).agg(
        _earliest_occurrence()
    )
    return (
        skew_join(
            variants,
            earliest_lines.select("variant", "earlier_gaps", "earliest.*"),
            ["variant"],
        )
        .filter(
            "earlier_doc_id < doc_id OR earlier_doc_id = doc_id AND earlier_line_no < line_no"
        )
        .filter(size(array_union("gaps", "earlier_gaps")) <= max_edits)
        .select(*_LINE_KEY, *_EARLIER_LINE_KEY)
        .distinct()
    )


def _find_earliest_matches(
    pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_pairs = zip(
                batch["line"].to_pylist(),
                batch["earlier_line"].to_pylist(),
                strict=True,
            )
            is_match = pa.array(
                [within_edit_distance(*pair, max_edits) for pair in line_pairs],
                pa.bool_(),
            )
            yield batch.select([*_LINE_KEY, *_EARLIER_LINE_KEY]).filter(is_match)

    pairs_with_text = skew_join(
        pairs, candidates.toDF(*_EARLIER_LINE_KEY, "earlier_line"), _EARLIER_LINE_KEY
    ).join(candidates, _LINE_KEY)
    matches = pairs_with_text.mapInArrow(verify_pairs, pairs.schema)
    return (
        matches.groupBy(*_LINE_KEY)
        .agg(F.min(struct(*_EARLIER_LINE_KEY)).alias("first"))
        .select(*_LINE_KEY, "first.*")
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the string lengths."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )
